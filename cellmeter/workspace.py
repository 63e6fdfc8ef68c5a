"""Materialize intermediate results in shared storage that all executors can access and that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.filesystem import HadoopDirectory

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

MaterializeFn = Callable[[DataFrame], DataFrame]


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and then gets a temporary folder that lasts as long
    as the process. On a cluster that would scatter files over the executors' own disks, so it is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cellmeter-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def generate_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics, so
    downstream joins only broadcast the table if it is small. The table is kept until the application ends.
    """
    spark = rows.sparkSession
    return _written(
        rows, HadoopDirectory(spark, get_shared_folder(spark)).add_temporary(purpose)
    )


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    with HadoopDirectory(spark, get_shared_folder(spark)).temporary(purpose) as folder:
        yield lambda rows: _written(rows, folder)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    # Shuffle files are not reused once the table is written, so clean them up immediately to free disk space.
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Scan a materialized or cached DataFrame and add a broadcast hint if it fits. Larger ones use a shuffle join."""
    (size_bytes,) = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions, unpersisting on exit unless it was already cached."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
