"""DuckDB statements of what the queries return, used to test them.

Each ``sql/<query>.sql`` states one query over the raw tables registered as
views (``billing_export``, ``price_export``, ``region_catalog``,
``monthly_budgets``). Report statements read a relation ``gross_ledger``,
which ``sql/gross_ledger.sql`` defines from the raw tables; it is prepended
as a common table expression (``old_ledger`` too, where it is read). ``$AS_OF``-style tokens take the run settings.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from importlib import resources

from ..settings import RunSettings

SQL_PACKAGE = "costlake.plans.sql"
LEDGER_SQL = "gross_ledger.sql"

# Snapshot that prices ``old_ledger``, the ledger before a change of prices.
OLD_PRICE_DATE = dt.date(2025, 6, 15)


def _read(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(name).read_text(encoding="utf-8")


def _names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(SQL_PACKAGE).iterdir()
        if p.name.endswith(".sql") and p.name != LEDGER_SQL
    )


def _fill(sql: str, settings: RunSettings) -> str:
    def d(x: dt.date) -> str:
        return f"DATE '{x.isoformat()}'"

    return (
        sql.replace("$AS_OF", d(settings.as_of))
        .replace("$PRICE_DATE", d(settings.price_date))
        .replace("$ACCOUNT_ID", settings.account_id.replace("'", "''"))
        .replace("$PROVIDER", settings.provider.replace("'", "''"))
        .replace("$API_DOMAIN", settings.api_domain.replace(".", "\\."))
    )


def _strip(sql: str) -> str:
    return sql.strip().rstrip(";").strip()


def ledger_sql(settings: RunSettings | None = None) -> str:
    """The gross ledger as one DuckDB statement."""
    return _fill(_strip(_read(LEDGER_SQL)), settings or RunSettings())


def with_ledger(sql: str, settings: RunSettings | None = None) -> str:
    """Prefix ``sql`` with the ``gross_ledger`` CTE when it reads the ledger."""
    settings = settings or RunSettings()
    body = _fill(_strip(sql), settings)
    if "gross_ledger" not in body:
        return body
    cte = f"gross_ledger AS (\n{ledger_sql(settings)}\n)"
    if "old_ledger" in body:
        cte += f",\nold_ledger AS (\n{ledger_sql(dataclasses.replace(settings, price_date=OLD_PRICE_DATE))}\n)"
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.lstrip().startswith("--")]
    head = "\n".join(ln for ln in lines if not ln.lstrip().startswith("--")).lstrip()
    prefix = "\n".join(comments + [""]) if comments else ""
    if head[:4].upper() == "WITH":
        return f"{prefix}WITH {cte},\n{head[4:].lstrip()}"
    return f"{prefix}WITH {cte}\n{head}"


def oracle_queries(settings: RunSettings | None = None) -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables."""
    return {name: with_ledger(_read(f"{name}.sql"), settings) for name in _names()}
