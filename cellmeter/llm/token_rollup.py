"""Incrementally maintained token totals by source, language and tokenizer version.

Only the documents in a batch are tokenized. Each change is recorded as delta rows: positive for a new count, negative
for the count it replaces or deletes. The totals after a batch are the previous totals plus the batch's deltas::

    path/batch-0000000000000000007/changes    delta rows for batch 7
    path/batch-0000000000000000007/totals     cumulative totals as of batch 7

Each batch is written to a staging directory and committed atomically by renaming it.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.filesystem import HadoopDirectory
from cellmeter.llm.corpus import map_texts, text_or_empty
from cellmeter.llm.tokenizer import Tokenizer
from cellmeter.workspace import MaterializeFn, broadcast_if_small, scratch

GROUP_KEY = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
_CHANGES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


class TokenRollup:
    """Token totals stored at ``path``. Requires a single writer at a time and a file system with atomic renames."""

    def __init__(self, spark: SparkSession, path: str, tokenizers: Sequence[Tokenizer]):
        if not tokenizers:
            raise ValueError("at least one tokenizer is needed")
        self._spark, self._path = spark, path.rstrip("/")
        self._folder = HadoopDirectory(spark, path)
        self._tokenizers = list(
            {tokenizer.version: tokenizer for tokenizer in tokenizers}.values()
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch id, or None if no batch has been committed."""
        name = self._folder.last("batch-*")
        return int(name.removeprefix("batch-")) if name else None

    def commit(
        self,
        batch: int,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently. Return True if it was applied, or False if its id was already committed.

        Batch ids must increase, as in streaming micro-batches. ``upserts`` are documents with ``source`` and
        ``lang``; each replaces all counts for its ``doc_id``, including those from tokenizers no longer in use.
        ``deletes`` need only ``doc_id`` and are applied first; unknown ids are ignored. Rows that share an id are
        deduplicated using a content hash as the tiebreaker. Rows with a null id are counted but cannot be updated.
        Null text has no tokens, and a null source or language forms its own group.
        """
        if self._folder.has(_format_batch_name(batch)):
            return False
        if batch < (self.last_batch() or 0):
            raise ValueError(f"batch {batch} is out of order")

        def write_batch(staging_dir: str) -> None:
            with scratch(self._spark, "token-counts") as materialize_fn:
                self._signed_rows(upserts, deletes, materialize_fn).write.parquet(
                    f"{staging_dir}/changes"
                )
            deltas = self._spark.read.schema(_TOTALS_SCHEMA).parquet(
                f"{staging_dir}/changes"
            )
            _aggregate_deltas(
                self.totals().unionByName(deltas), *GROUP_KEY
            ).write.parquet(f"{staging_dir}/totals")

        self._folder.add_once(_format_batch_name(batch), write_batch)
        return True

    def totals(self, batch: int | None = None) -> DataFrame:
        """Return ``documents`` and ``tokens`` for each non-empty group as of ``batch`` (the latest by default)."""
        batch = self.last_batch() if batch is None else batch
        paths = (
            []
            if batch is None
            else [f"{self._path}/{_format_batch_name(batch)}/totals"]
        )
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)

    def document_counts(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return the current counts per document, optionally filtered to the ``doc_id`` values in ``doc_ids``."""
        paths = [] if self.last_batch() is None else [f"{self._path}/batch-*/changes"]
        changes = self._spark.read.schema(_CHANGES_SCHEMA).parquet(*paths)
        return _aggregate_deltas(
            (
                changes
                if doc_ids is None
                else changes.join(doc_ids, "doc_id", "left_semi")
            ),
            "doc_id",
            *GROUP_KEY,
        )

    def _signed_rows(
        self,
        upserts: DataFrame | None,
        deletes: DataFrame | None,
        materialize_fn: MaterializeFn,
    ) -> DataFrame:
        empty_df = self._spark.read.schema(_CHANGES_SCHEMA).parquet()
        new_counts = (
            empty_df
            if upserts is None
            else materialize_fn(_count_doc_tokens(upserts, self._tokenizers))
        )
        deleted_ids = (empty_df if deletes is None else deletes).select(
            F.col("doc_id").cast("long")
        )
        affected_ids = broadcast_if_small(
            materialize_fn(new_counts.select("doc_id").union(deleted_ids).distinct())
        )
        negated_counts = {name: -F.col(name) for name in ("documents", "tokens")}
        return new_counts.unionByName(
            self.document_counts(affected_ids).withColumns(negated_counts)
        )


def _count_doc_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens and return one positive delta row per document and tokenizer."""

    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = np.column_stack(
            [np.diff(tokenizer.encode(batch["text"])[1]) for tokenizer in tokenizers]
        )
        return {
            **{name: batch[name] for name in ("doc_id", "digest", "source", "lang")},
            "counts": counts,
        }

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("digest"),
        *(F.col(name).cast("string").alias(name) for name in ("source", "lang")),
        text_or_empty().alias("text"),
    )
    token_counts = map_texts(
        texts,
        count_tokens,
        "doc_id long, digest long, source string, lang string, counts array<long>",
    )
    content = F.struct("digest", "source", "lang", "counts")
    has_null_id = F.col("doc_id").isNull()
    deduplicated = token_counts.groupBy("doc_id", F.when(has_null_id, content)).agg(
        F.max(content).alias("content"),
        F.when(has_null_id, F.count("*")).otherwise(1).alias("documents"),
    )
    versions = F.lit([tokenizer.version for tokenizer in tokenizers])
    counts_by_version = F.explode(
        F.map_from_arrays(versions, F.col("content.counts"))
    ).alias("tokenizer", "tokens")
    deltas = deduplicated.select(
        "doc_id", "content.source", "content.lang", "documents", counts_by_version
    )
    return deltas.withColumn("tokens", F.col("tokens") * F.col("documents"))


def _aggregate_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    totals = deltas.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return totals.where(F.col("documents") != 0)


def _format_batch_name(batch: int) -> str:
    return f"batch-{batch:019d}"
