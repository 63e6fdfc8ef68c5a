"""Helpers for running vectorised kernels over a corpus and joining the results back to the documents."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellmeter.llm.kernels.ragged import iter_chunks, to_arrow

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_MAX_DOC_ID = 2**63 - 1

Kernel = Callable[[pa.RecordBatch], Mapping[str, np.ndarray | pa.Array]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_rank() -> Column:
    """Return the document sort key: ``doc_id``, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def doc_key() -> Column:
    """Return a hash of id and text that distinguishes documents even when their ids are null or duplicated."""
    return F.xxhash64(doc_rank(), text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_key``, ``doc_rank`` and ``text`` columns for every document."""
    return docs.select(
        doc_key().alias("doc_key"),
        doc_rank().alias("doc_rank"),
        text_or_empty().alias("text"),
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of ``texts`` of about ``chunk_bytes`` bytes each, without splitting any text."""
    return iter_chunks(pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel``, which returns arrays keyed by column name, to each Arrow record batch."""
    return _map_in_arrow(df, kernel, schema, lambda batch: [slice(None)])


def map_texts(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like ``map_batches``, but split each batch into chunks of about ``chunk_bytes`` bytes of ``text``."""
    return _map_in_arrow(
        df, kernel, schema, lambda batch: iter_text_chunks(batch["text"], chunk_bytes)
    )


def _map_in_arrow(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    split_batch: Callable[..., Iterable[slice]],
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                result = kernel(batch[chunk])
                columns = (result[name] for name in arrow_schema.names)
                arrays = [
                    to_arrow(column) if isinstance(column, np.ndarray) else column
                    for column in columns
                ]
                yield pa.record_batch(arrays, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return df.mapInArrow(apply_kernel, schema)


def apply_text_cuts(
    text: Column, cuts: Column, edit_fn: Callable[[pa.Array, pa.Array], pa.Array]
) -> Column:
    """Apply ``edit_fn`` to the texts and their ``cuts`` in an Arrow UDF. Texts with null ``cuts`` stay in the JVM."""

    @F.arrow_udf("string")
    def edit_texts(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                edit_fn(texts[chunk], positions[chunk])
                for chunk in iter_text_chunks(texts)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on the result does not make Spark evaluate it twice.
    result = edit_texts.asNondeterministic()(
        F.when(cuts.isNotNull(), text.cast("string")), cuts
    )
    return F.when(cuts.isNull(), text).otherwise(result)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to the documents on ``doc_key`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the document's single result row as a struct, or null if there is none. Texts are
    shuffled only if they are used downstream.
    """
    join_key = unique_column_name(docs, "own_key")
    result_col = unique_column_name(docs, "finding")
    packed = results.select(
        F.col("doc_key").alias(join_key),
        F.struct(*results.drop("doc_key").columns).alias(result_col),
    )
    # Force a sort-merge join: results grow with the corpus and expand to many times their stored size,
    # so they must not be broadcast.
    joined = docs.withColumn(join_key, doc_key()).join(
        packed.hint("merge"), join_key, "left"
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        join_key, result_col
    )
