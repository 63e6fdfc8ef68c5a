"""Brute-force DuckDB SQL reference implementations of selected corpus queries over the ``documents`` view."""

from importlib.resources import files

from cellmeter.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from cellmeter.llm.quality import INSULTS


def _load_sql(name: str, **tables: list[tuple[str, ...]]) -> str:
    """Load ``name.sql``, replacing each ``{{table}}`` placeholder with a VALUES clause of that table's rows."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for table, rows in tables.items():
        quoted_rows = (", ".join(f"$${value}$$" for value in row) for row in rows)
        sql = sql.replace(
            "{{" + table + "}}",
            "VALUES " + ", ".join(f"({row})" for row in quoted_rows),
        )
    return sql


QUALITY_VERDICTS = _load_sql(
    "quality_verdicts", insults=[(word.decode(),) for word in sorted(INSULTS)]
)
LICENSE_SCAN = _load_sql(
    "license_scan", phrases=list(LICENSE_PHRASES), templates=list(LICENSE_TEMPLATES)
)
TEMPLATE_LINE_DEDUP = _load_sql("template_line_dedup")
NEAR_DUPLICATE_GROUPS = _load_sql("near_duplicate_groups")
