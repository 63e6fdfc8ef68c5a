"""Near-duplicate document detection using MinHash LSH with tensored bands.

Classic banding computes separate minhashes for every hash table. Here each document gets a few half keys, and every
pair of them forms the key for one table (Andoni and Indyk, 2006), so m half keys cover m(m-1)/2 tables. At a
similarity of 0.8, 63 minhashes cover 210 tables that would otherwise require 1,260.
"""

from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.components import remap_nodes
from cellmeter.llm.corpus import (
    doc_key,
    doc_rank,
    map_texts,
    text_or_empty,
    join_doc_results,
)
from cellmeter.llm.kernels.ragged import to_lists
from cellmeter.llm.kernels.shingles import ShingleSets
from cellmeter.llm.kernels.texts import TextBuffer
from cellmeter.llm.key_filter import BloomFilter
from cellmeter.llm.linking import cluster_by_similarity
from cellmeter.llm.repeats import select_duplicate_rows
from cellmeter.workspace import MaterializeFn, materialize, scratch


@dataclass(frozen=True)
class TensoredMinHashConfig:
    """What makes two documents near duplicates, and how rarely a pair at the very threshold may be missed."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5
    minhashes_per_half: int = 3

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"no such similarity: {self}")

    @property
    def halves(self) -> int:
        """Minimum number of half keys that satisfies ``miss_rate``. A pair is missed if fewer than two match."""
        match_prob = self.threshold**self.minhashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - match_prob) ** (m - 1) * (1 - match_prob + m * match_prob)
            <= self.miss_rate
        )

    def sets(self, column: pa.Array) -> ShingleSets:
        """Return the shingle set of each text, after lowercasing ASCII letters."""
        texts = TextBuffer(column, lower_ascii=True)
        bounds = texts.words.bounds
        return ShingleSets.of(
            texts.word_hashes, bounds[:-1], bounds[1:], self.shingle_words
        )


def group_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHashConfig = TensoredMinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to the documents.

    Two documents are linked if their full shingle sets meet the Jaccard threshold. ``component_id`` is the smallest
    id in a document's connected component, and ``kept`` marks the document with that id. A text shorter than a
    shingle counts as one shingle; a null or blank text has none and is never linked. Different texts that share an
    id are ordered by a hash, and duplicate rows get the same result.
    """

    def build_columns(group: Column) -> dict[str, Column]:
        return {name: group[name] for name in ("n_shingles", "component_id", "kept")}

    return join_doc_results(
        docs, _compute_duplicate_groups(docs, minhash), build_columns
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: TensoredMinHashConfig = TensoredMinHashConfig()
) -> DataFrame:
    """Return the first document of each ``group_near_duplicates`` group, with duplicate rows removed."""
    kept_keys = (
        _compute_duplicate_groups(docs, minhash)
        .where("kept")
        .select("doc_key")
        .hint("merge")
    )
    kept_docs = docs.select(
        doc_key().alias("doc_key"), F.struct("*").alias("row")
    ).join(kept_keys, "doc_key", "left_semi")
    return kept_docs.dropDuplicates(["doc_key"]).select("row.*")


def _compute_duplicate_groups(
    docs: DataFrame, minhash: TensoredMinHashConfig
) -> DataFrame:
    """Compute ``n_shingles``, ``component_id`` and ``kept`` for each distinct ``doc_key``."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        doc_key().alias("doc_key"),
        text_or_empty().alias("text"),
    )
    with scratch(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(texts, minhash))
        lsh_keys = _build_lsh_keys(sketches, store)
        components = cluster_by_similarity(
            lsh_keys,
            lambda node_filter: _build_shingle_sets(texts, minhash, node_filter),
            minhash.threshold,
            store,
        )
        initial_component = F.when(F.col("size") > 0, F.col("node")).otherwise(
            F.col("doc_key")
        )
        members = sketches.select(
            "doc_id", "doc_key", "size", initial_component.alias("component")
        ).distinct()
        members = store(remap_nodes(members, "component", components))
        first_doc = F.min(F.struct(doc_rank(), "doc_key", "doc_id")).alias("first")
        result = members.join(
            store(members.groupBy("component").agg(first_doc)), "component"
        ).select(
            "doc_key",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("doc_key") == F.col("first.doc_key")).alias("kept"),
        )
        return materialize(result, "near-duplicate-groups")


def _compute_sketches(texts: DataFrame, minhash: TensoredMinHashConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = minhash.sets(batch["text"])
        half_keys = shingle_sets.band_keys(minhash.halves, minhash.minhashes_per_half)
        id_columns = {name: batch[name] for name in ("doc_id", "doc_key")}
        return {
            **id_columns,
            "node": shingle_sets.fingerprints(),
            "size": shingle_sets.sizes(),
            "halves": half_keys,
        }

    return map_texts(
        texts,
        sketch_batch,
        "doc_id long, doc_key long, node long, size long, halves array<long>",
    )


def _build_lsh_keys(sketches: DataFrame, store: MaterializeFn) -> DataFrame:
    """Build each node's key for each LSH table, skipping keys with a half that no other node shares."""
    nodes = store(
        sketches.where(F.col("size") > 0)
        .select("node", "size", "halves")
        .dropDuplicates(["node"])
    )
    half_keys = nodes.select("node", "size", F.explode("halves").alias("half"))
    shared_halves = select_duplicate_rows(half_keys, "half", store).groupBy(
        "node", "size"
    )
    shared_halves = store(
        shared_halves.agg(F.sort_array(F.collect_list("half")).alias("halves")).where(
            F.size("halves") > 1
        )
    )
    # Each half key's hash includes its index, so matching pairs always belong to the same table.
    left_halves = shared_halves.select(
        "*", F.posexplode("halves").alias("earlier", "left")
    )
    pairs = left_halves.select(
        "node",
        "size",
        "left",
        F.explode(F.slice("halves", 1, F.col("earlier"))).alias("right"),
    )
    return pairs.select(F.xxhash64("left", "right").alias("key"), "node", "size")


def _build_shingle_sets(
    texts: DataFrame, minhash: TensoredMinHashConfig, node_filter: BloomFilter
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = minhash.sets(batch["text"])
        shingle_sets = shingle_sets.where(
            node_filter.passes(shingle_sets.fingerprints())
        )
        return {
            "node": shingle_sets.fingerprints(),
            "shingles": to_lists(*shingle_sets),
        }

    return map_texts(
        texts.select("text"), shingle_batch, "node long, shingles array<long>"
    )
