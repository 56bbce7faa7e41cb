"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark plans.

Each SQL file is named after the result it computes. It can select from the input tables, reference
other files by name, and call the parsing macros in ``SQL_MACROS``. ``as_of(name, 'date')``
evaluates a file for that run date, using only the rows that had landed by then. Free-text and
elapsed-time columns are omitted.
"""

from __future__ import annotations

import re
from pathlib import Path

from lotcheck.sheets import SHEET_NAMES

_SQL_DIR = Path(__file__).parent

_STRIPPED = r"regexp_replace(@, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"
_NUMBER = (
    f"TRY_CAST(regexp_extract(replace({_STRIPPED}, ',', '.'),"
    r" '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18,6))"
)
_YEAR_FIRST_DATE = (
    rf"regexp_replace({_STRIPPED}, '^(\d\d?)/(\d\d?)/(\d{{4}})($|[ T])', '\3-\1-\2\4')"
)

SQL_MACROS = {
    "stripped": _STRIPPED,
    "is_missing": f"coalesce(lower({_STRIPPED}) IN ('', 'nan', 'none', 'nat'), true)",
    "as_number": _NUMBER,
    "as_count": f"CASE WHEN {_NUMBER} % 1 = 0 THEN {_NUMBER}::BIGINT END",
    "as_date": r"TRY_CAST(regexp_extract(left(@, 10), '^\d{4}-\d\d?-\d\d?$') AS DATE)",
    "as_time": f"try_strptime(replace(regexp_extract({_YEAR_FIRST_DATE},"
    r" '^\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d(:\d\d)?)?$'), 'T', ' '),"
    " ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])",
}


def names() -> set[str]:
    """Return the names of all SQL files, without the extension."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_query(name: str, **overrides: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs.

    Each keyword argument overrides the SQL file of the same name, such as ``settings``.
    """
    known_names, ctes = names(), {}

    def add_cte(cte_name: str) -> None:
        sql = overrides.get(cte_name) or (_SQL_DIR / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if source in known_names - {cte_name, *ctes}:
                add_cte(source)
        sql = re.sub(
            rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)",
            lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
            sql,
        )
        ctes[cte_name] = re.sub(
            r"as_of\((\w+), '(.+?)'\)",
            lambda match: _build_as_of_query(*match.groups()),
            sql,
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _build_as_of_query(name: str, day: str) -> str:
    settings_sql = (
        f"SELECT * REPLACE (DATE '{day}' AS run_date) FROM ({build_query('settings')})"
    )
    snapshot_ctes = (
        f"{sheet} AS (FROM main.{sheet} WHERE landed_at::DATE <= '{day}')"
        for sheet in SHEET_NAMES
    )
    return f"(WITH {', '.join(snapshot_ctes)}\nFROM ({build_query(name, settings=settings_sql)}))"
