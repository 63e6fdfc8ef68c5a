"""JDBC-backed tables in a relational database such as PostgreSQL.

Spark's JDBC writer commits each task separately and cannot delete rows. Executors therefore write to a staging
table in parallel, and a single transaction loads it into the target. Readers never see a partially written day,
and a failed run leaves the target unchanged.

A target may have two auxiliary tables. ``<target>_batches`` records committed micro-batches.
``<target>_rejects`` stores rows with text too long for the target, which would otherwise block a job permanently.
Rejected rows have no id but are included in every read, overwrite and delete, so totals remain complete.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellmeter.schemas import TEXT_WIDTHS
from cellmeter.sources.database import Database
from cellmeter.sources.layouts import DatePartitioning, TimestampDayPartitioning, Layout
from cellmeter.sources.table import Table
from cellmeter.workspace import cached

log = logging.getLogger(__name__)

# numPartitions also caps the number of concurrent connections per read or write.
DEFAULT_OPTIONS = {"numPartitions": "8", "fetchsize": "10000", "batchsize": "10000"}

# 1-minute login and 10-minute socket timeouts. Defaults use PostgreSQL's option names and units; some drivers differ.
DEFAULT_TIMEOUTS = {"loginTimeout": "60", "socketTimeout": "600"}
DIALECT_TIMEOUTS = {
    "mysql": {"connectTimeout": "60000", "socketTimeout": "600000"},
    "mariadb": {"connectTimeout": "60000", "socketTimeout": "600000"},
    "sqlserver": {"loginTimeout": "60", "socketTimeout": "600000"},
}

# Session configs with this prefix, e.g. spark.cellmeter.jdbc.user, set JDBC options for all tables.
CONF_PREFIX = "spark.cellmeter.jdbc."

# Surrogate key, generated by the database unless it is part of the layout's key.
GENERATED_COLUMN = "id"

# Some databases stage Spark strings as LOBs, which must be cast to VARCHAR for comparison.
COMPARABLE_WIDTH = 32_000

STAGING_ATTEMPTS = 3


class JdbcTable(Table):
    """A table accessed over JDBC. ``options`` are Spark JDBC options, such as user and password.

    The table name comes from the layout unless the ``dbtable`` option overrides it. Timestamps without a
    time zone are read and written in the JVM time zone, which should therefore be UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        layout: Layout,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, layout)
        session_options = {
            name.removeprefix(CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(CONF_PREFIX)
        }
        timeouts = DIALECT_TIMEOUTS.get(url.split(":")[1], DEFAULT_TIMEOUTS)
        jdbc_options = {
            **DEFAULT_OPTIONS,
            **timeouts,
            **session_options,
            **(options or {}),
        }
        self._table = jdbc_options.pop("dbtable", layout.stored_name(spark))
        self._rejects = f"{self._table}_rejects"
        self._content = [
            name for name in layout.schema.names if name != GENERATED_COLUMN
        ]
        self._written = (
            layout.schema.names if GENERATED_COLUMN in layout.key else self._content
        )
        self._database = Database(spark, url, jdbc_options)
        self._has_days = isinstance(
            layout.division, DatePartitioning | TimestampDayPartitioning
        )
        self._text_columns = [
            field.name
            for field in layout.schema
            if isinstance(field.dataType, StringType)
        ]

    def create(self) -> None:
        if self._database.has(self._table):
            return
        layout = self.layout
        type_overrides = {
            name: f"VARCHAR({width})"
            for name, width in TEXT_WIDTHS.items()
            if layout.primary_key
        }
        type_overrides[GENERATED_COLUMN] = "BIGINT GENERATED BY DEFAULT AS IDENTITY"
        constraints = (
            [f"PRIMARY KEY ({_quote_columns([layout.primary_key])})"]
            if layout.primary_key
            else []
        )
        constraints += (
            [f"UNIQUE ({_quote_columns(layout.unique)})"] if layout.unique else []
        )
        self._create_table(
            self._table, layout.schema.names, type_overrides, constraints
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        df = self.layout.conform(
            self._reader(self._table).options(**self._strides(partitions)).load()
        )
        if self._database.has(self._rejects):
            # Disable predicate pushdown for this small table: not every database can compare unbounded text.
            rejects_df = (
                self._reader(self._rejects).option("pushDownPredicate", False).load()
            )
            df = self.layout.conform(
                df.unionByName(rejects_df, allowMissingColumns=True)
            )
        return (
            df
            if partitions is None
            else df.where(self.layout.division.holds(partitions))
        )

    def last_day(self) -> dt.date | None:
        return max(self._first_and_last_day(), default=None) if self._has_days else None

    def append(self, df: DataFrame) -> None:
        with self._staged(df) as staging:
            self._database.commit(*self._moves(staging))
        if GENERATED_COLUMN in self._written:
            self._continue_ids()

    def append_batch(self, df: DataFrame, batch_id: str, row_count: int) -> None:
        batches_table = f"{self._table}_batches"
        escaped_id = batch_id.replace("'", "''")
        if not self._database.has(batches_table):
            self._database.commit(
                f"CREATE TABLE {batches_table} (batch VARCHAR(100) PRIMARY KEY)"
            )
        if not self._database.count(batches_table, f"batch = '{escaped_id}'"):
            with self._staged(df) as staging:
                self._database.commit(
                    f"INSERT INTO {batches_table} VALUES ('{escaped_id}')",
                    *self._moves(staging),
                )

    def replace_parts(self, df: DataFrame) -> None:
        if not self._has_days:
            raise ValueError(
                f"{self.layout.name} is not divided into days that could be replaced"
            )
        with cached(df), self._staged(df) as staging:
            predicates = [self._on_day(day) for day in self.layout.parts_of(df)]
            deletes = [
                f"DELETE FROM {table} WHERE {predicate}"
                for table in self._holders()
                for predicate in predicates
            ]
            self._database.commit(*deletes, *self._moves(staging))

    def upsert(self, df: DataFrame) -> None:
        with self._staged(df) as staging:
            self._database.commit(
                *self._deletes_of_keys_in(staging), *self._moves(staging)
            )

    def delete(self, df: DataFrame) -> None:
        with self._staged(
            df.select(*self.layout.key).to(self.layout.schema)
        ) as staging:
            self._database.commit(*self._deletes_of_keys_in(staging))

    def _holders(self) -> list[str]:
        """Return the names of the target table and, if it exists, its rejects table."""
        return (
            [self._table, self._rejects]
            if self._database.has(self._rejects)
            else [self._table]
        )

    def _continue_ids(self) -> None:
        """Restart the identity sequence above the maximum id after inserting rows with explicit ids."""
        (max_id,) = (
            self.read().agg(F.greatest(F.max(GENERATED_COLUMN), F.lit(0))).first()
        )
        if self._database.url.startswith("jdbc:postgresql:"):
            # Unlike the standard RESTART WITH, setval also works for legacy serial columns.
            sequence = f"pg_get_serial_sequence('{self._table}', '{GENERATED_COLUMN}')"
            self._database.commit(
                f"DO $$ BEGIN PERFORM setval({sequence}, {max_id + 1}, false); END $$"
            )
        else:
            self._database.commit(
                f'ALTER TABLE {self._table} ALTER "{GENERATED_COLUMN}" RESTART WITH {max_id + 1}'
            )

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self._database.url, dbtable=table, **self._database.options
        )

    def _strides(self, days: Collection | None) -> dict[str, str]:
        """Return JDBC partitioning options that parallelize a read by time range."""
        if not self._has_days:
            return {}
        dates = self._first_and_last_day() if days is None else list(filter(None, days))
        if not dates or dt.date.max in dates:
            return {}
        return {
            "partitionColumn": self.layout.division.column,
            "lowerBound": f"{min(dates)}",
            "upperBound": f"{max(dates) + dt.timedelta(days=1)}",
        }

    def _first_and_last_day(self) -> list[dt.date]:
        column = f'"{self.layout.division.column}"'
        bounds_query = " UNION ALL ".join(
            f"SELECT {agg}({column}) AS {column} FROM {table}"
            for table in self._holders()
            for agg in ("MIN", "MAX")
        )
        return list(
            filter(
                None,
                self.layout.parts_of(self._reader(f"({bounds_query}) AS ends").load()),
            )
        )

    def _create_table(
        self,
        table: str,
        columns: Iterable[str],
        type_overrides: Mapping[str, str],
        constraints: Iterable[str] = (),
    ) -> None:
        schema = self.layout.schema
        types = {
            name: type_overrides.get(name)
            or self._database.column_type(schema[name].dataType)
            for name in columns
        }
        definitions = [
            *(f'"{name}" {sql_type}' for name, sql_type in types.items()),
            *constraints,
        ]
        self._database.commit(f"CREATE TABLE {table} ({', '.join(definitions)})")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit."""
        self.create()
        staging = f"{self._table}_staging_{uuid.uuid4().hex[:12]}"
        try:
            self._fill(staging, df)
            yield staging
        finally:
            if self._database.has(staging):
                self._database.commit(f"DROP TABLE {staging}")

    def _fill(self, staging: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch.

        If an executor is lost just after a task commits, Spark reruns the task and duplicates its rows.
        """
        with cached(df):
            expected_count = df.count()
            output_df = self.layout.conform(df).select(*self._written)
            for _ in range(STAGING_ATTEMPTS):
                output_df.write.jdbc(
                    self._database.url, staging, "overwrite", self._database.options
                )
                if self._database.count(staging) == expected_count:
                    return
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows; {self._table} is unchanged"
        )

    def _moves(self, staging: str) -> list[str]:
        """Build the INSERT statements that load staged rows into the target, or the rejects table if oversized."""
        widths = self._database.widths(self._table, self._text_columns)
        too_long = " OR ".join(
            f'COALESCE(LENGTH("{name}"), 0) > {width}' for name, width in widths.items()
        )
        reject_count = self._database.count(staging, too_long) if widths else 0
        if not reject_count:
            return [_build_insert_select(self._written, staging, self._table)]
        log.warning(
            "%d rows have text too long for %s and go to %s",
            reject_count,
            self._table,
            self._rejects,
        )
        if not self._database.has(self._rejects):
            self._create_table(self._rejects, self._content, {})
        return [
            _build_insert_select(
                self._written, staging, self._table, f"NOT ({too_long})"
            ),
            _build_insert_select(self._content, staging, self._rejects, too_long),
        ]

    def _on_day(self, day: dt.date | None) -> str:
        """Build a SQL predicate for one day that can use an index on the time column."""
        column = f'"{self.layout.division.column}"'
        if day is None:
            return f"{column} IS NULL"
        if isinstance(self.layout.division, DatePartitioning):
            return f"{column} = '{day}'"
        return f"{column} BETWEEN '{day} 00:00:00' AND '{day} 23:59:59.999999'"

    def _deletes_of_keys_in(self, staging: str) -> list[str]:
        return [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {self._same_key(table, staging)})"
            for table in self._holders()
        ]

    def _same_key(self, table: str, staging: str) -> str:
        """Build a null-safe SQL join condition on the key columns.

        The first column is never null, so it uses plain equality, which lets the database run an equi-join.
        """
        widths = self._database.widths(table, self._text_columns)
        conditions = []
        for name in self.layout.key:
            target_col = f'{table}."{name}"'
            staging_col = f'{staging}."{name}"'
            if name in self._text_columns:
                staging_col = f"CAST({staging_col} AS VARCHAR({COMPARABLE_WIDTH}))"
            if widths.get(name, 0) > COMPARABLE_WIDTH:
                target_col = f"CAST({target_col} AS VARCHAR({COMPARABLE_WIDTH}))"
            both_null = (
                f" OR ({target_col} IS NULL AND {staging_col} IS NULL)"
                if conditions
                else ""
            )
            conditions.append(f"({target_col} = {staging_col}{both_null})")
        return " AND ".join(conditions)


def _build_insert_select(
    columns: Iterable[str], source: str, target: str, condition: str = "1 = 1"
) -> str:
    return f"INSERT INTO {target} ({_quote_columns(columns)}) SELECT {_quote_columns(columns)} FROM {source} WHERE {condition}"


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
