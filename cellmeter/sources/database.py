"""SQL operations that Spark's JDBC data source does not support: transactions, deletes and table metadata queries.

They run over JDBC in Spark's JVM, so no separate database client is needed. No row data passes through this module.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

# This SQLSTATE class covers "table not found", among other errors.
UNKNOWN_OBJECT_SQLSTATE_CLASS = "42"


class Database:
    """Client for the database at a JDBC URL. Each call opens and closes its own connection."""

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        self.url = url
        self.options = dict(options)
        self._jvm = spark._jvm

    def commit(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows matching ``condition``."""
        with self._query(
            f"SELECT COUNT(*) FROM {table} WHERE {condition}"
        ) as result_set:
            result_set.next()
            return result_set.getLong(1)

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._connect() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    UNKNOWN_OBJECT_SQLSTATE_CLASS
                ):
                    return False
                raise
        return True

    def widths(self, table: str, columns: Iterable[str]) -> dict[str, int]:
        """Return the maximum length of each given string column, omitting columns without a limit."""
        with self._query(f"SELECT * FROM {table} WHERE 1 = 0") as result_set:
            widths = {
                name: result_set.getMetaData().getPrecision(result_set.findColumn(name))
                for name in columns
            }
        return {name: width for name, width in widths.items() if width > 0}

    def column_type(self, data_type: DataType) -> str:
        """Map a Spark data type to a column type using Spark's JDBC dialect for this database."""
        sql = self._jvm.org.apache.spark.sql
        jvm_type = sql.types.DataType.fromJson(data_type.json())
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            jvm_type, dialect
        ).databaseTypeDefinition()

    @contextmanager
    def _query(self, statement: str) -> Iterator[JavaObject]:
        with self._connect() as connection:
            yield connection.createStatement().executeQuery(statement)

    def _connect(self) -> closing[JavaObject]:
        properties = self._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        if "driver" in self.options:
            # Drivers added with --packages or --jars are not visible to DriverManager until Spark registers them.
            self._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        return closing(
            self._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )
