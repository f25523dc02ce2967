"""Small corpora for the operators, made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, start int, spans string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Null, empty and blank texts, copies, near copies, a repeated row, a null
    id, a very long text, shared passages, and text beyond ASCII."""
    base, other = words(1, 300), words(2, 200)
    near = [*base]
    near[150] = "changed"
    return [
        (1, None),
        (2, ""),
        (3, "  \n\t "),
        (4, " ".join(base)),
        (5, " ".join(near)),
        (6, " ".join(base)),
        (7, " ".join([*other, *base[:60]])),
        (8, "Ünïcode ßtraße 日本語 é́ " * 20),
        (9, " ".join(words(3, 40_000))),
        (10, "a  b   c \n d's"),
        (11, "Te " * 3000),
        (12, " ".join(words(4, 50))),
        (12, " ".join(words(4, 50))),
        (None, "no id"),
        (None, "no id"),
        (13, "x"),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 1, 0, "x") for i, t in texts], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)
