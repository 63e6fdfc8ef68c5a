"""In-memory test database that runs in the Spark JVM using the bundled Derby jars."""

import uuid

from pyspark.sql import SparkSession

from cellmeter.sources import Layout
from cellmeter.sources.database import Database

COLUMN_TYPES = {"string": "VARCHAR(255)", "binary": "BLOB", "float": "REAL"}


def create_database(*layouts: Layout, constraint: str | None = None) -> str:
    """Create a database with empty tables, as a DBA would provision them, and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for layout in layouts:
        columns = [
            _column_definition(field.name, field.dataType.simpleString())
            for field in layout.schema
        ]
        definition = ", ".join(filter(None, [*columns, constraint]))
        Database(SparkSession.active(), url, {}).commit(
            f"CREATE TABLE {layout.name} ({definition})"
        )
    return url


def list_tables(url: str) -> set[str]:
    """Return the lowercase names of the user tables in a database."""
    tables_df = (
        SparkSession.active().read.jdbc(url, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    )
    return {row["TABLENAME"].lower() for row in tables_df.collect()}


def _column_definition(name: str, dtype: str) -> str:
    if name == "id":
        return '"id" INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY'
    return f'"{name}" {COLUMN_TYPES.get(dtype, dtype)}'
