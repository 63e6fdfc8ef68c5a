"""Cross-document deduplication of paragraphs and passages.

Paragraphs are bucketed with MinHash LSH bands tuned for recall. Candidates are verified on their full shingle sets,
and each connected component of similar paragraphs is kept only in its first document. Paragraph similarity misses
a passage quoted inside an otherwise different paragraph, so a second pass searches for long verbatim matches.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.components import remap_nodes
from cellmeter.llm.corpus import (
    apply_text_cuts,
    select_keyed_texts,
    map_texts,
    join_doc_results,
)
from cellmeter.llm.kernels.ragged import counts_to_offsets, parent_indices, to_lists
from cellmeter.llm.kernels.shingles import ShingleSets
from cellmeter.llm.kernels.texts import Spans, TextBuffer
from cellmeter.llm.key_filter import BloomFilter
from cellmeter.llm.linking import cluster_by_similarity
from cellmeter.llm.verbatim import VerbatimMatchConfig, find_verbatim_duplicates
from cellmeter.workspace import MaterializeFn, materialize, scratch


@dataclass(frozen=True)
class ParagraphMinHashConfig:
    """What makes paragraphs near duplicates.

    A paragraph has at least ``min_words`` words. It is one line, or else all the shorter lines that follow each other
    up to a blank line, a long one or the end of the text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 20
    recall: float = 0.999
    max_minhashes: int = 64

    @property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, rows per band) that meets the target recall at the similarity threshold."""
        for rows_per_band in range(self.max_minhashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if miss_prob ** (self.max_minhashes // rows_per_band) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise ValueError(f"too few minhashes for this recall: {self}")

    def paragraphs(self, column: pa.Array) -> tuple[TextBuffer, Spans, ShingleSets]:
        """Parse a batch of texts and return the buffer, the paragraphs as word spans, and their shingle sets."""
        texts = TextBuffer(column, lower_ascii=True)
        spans = _merge_short_lines(texts.line_words, self.min_words)
        spans = spans.where(spans.ends - spans.starts >= max(self.min_words, 1))
        return (
            texts,
            spans,
            ShingleSets.of(
                texts.word_hashes, spans.starts, spans.ends, self.shingle_words
            ),
        )


def drop_repeated_passages(
    docs: DataFrame,
    minhash: ParagraphMinHashConfig = ParagraphMinHashConfig(),
    runs: VerbatimMatchConfig | None = VerbatimMatchConfig(),
) -> DataFrame:
    """Remove passages from ``text`` that occur in a document with a smaller id; add ``repeats`` and ``removed_words``.

    ``repeats`` lists the removed spans: ``first_word`` and ``end_word`` in the original text (zero-based, end
    exclusive) and the ``source_id`` of an earlier document containing at least part of the span. Matching ignores
    ASCII case. Passages repeated only within one document are kept, even if its row is duplicated. Null text stays
    null, and text with all its words removed becomes blank. With ``runs=None``, only whole paragraphs are removed.
    """
    texts = select_keyed_texts(docs)
    with scratch(docs.sparkSession, "passages") as materialize_spans:
        with scratch(docs.sparkSession, "paragraphs") as materialize_fn:
            spans = materialize_spans(
                _find_similar_paragraphs(texts, minhash, materialize_fn)
            )
        if runs:
            with scratch(docs.sparkSession, "verbatim-runs") as materialize_fn:
                spans = spans.unionByName(
                    materialize_spans(
                        find_verbatim_duplicates(texts, runs, materialize_fn)
                    )
                )
        results = materialize(_merge_spans(spans), "repeats")

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": apply_text_cuts(
                F.col("text"), result["repeats"], _remove_word_spans
            ),
            "repeats": F.coalesce(result["repeats"], F.array()),
            "removed_words": F.coalesce(result["removed_words"], F.lit(0)),
        }

    return join_doc_results(docs, results, build_output_columns)


def _merge_short_lines(lines: Spans, min_words: int) -> Spans:
    """Merge the word spans of consecutive short lines within each text. Merging stops at blank lines."""
    word_counts = lines.ends - lines.starts
    is_short = (word_counts > 0) & (word_counts < min_words)
    is_continuation = is_short & np.roll(is_short, 1)
    is_continuation[lines.bounds[:-1]] = False
    return lines.where(~is_continuation)._replace(
        ends=lines.ends[~np.roll(is_continuation, -1)]
    )


def _find_similar_paragraphs(
    texts: DataFrame, minhash: ParagraphMinHashConfig, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return the spans of paragraphs whose connected component first occurs in another document."""

    def compute_shingle_sets(node_filter: BloomFilter) -> DataFrame:
        def shingle_batch(batch: pa.RecordBatch) -> dict:
            shingle_sets = minhash.paragraphs(batch["text"])[2]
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

    sketches = materialize_fn(_compute_sketches(texts, minhash))
    band_keys = sketches.select(F.explode("bands").alias("key"), "node", "size")
    components = cluster_by_similarity(
        band_keys, compute_shingle_sets, minhash.threshold, materialize_fn
    )
    paragraphs = sketches.drop("size", "bands").withColumnRenamed("node", "component")
    paragraphs = materialize_fn(remap_nodes(paragraphs, "component", components))
    first_doc = F.min(F.struct("doc_rank", "doc_key")).alias("first")
    component_stats = paragraphs.groupBy("component").agg(
        first_doc, F.count("*").alias("members")
    )
    duplicate_components = materialize_fn(
        component_stats.where(F.col("members") > 1).select("component", "first")
    )
    duplicates = paragraphs.join(duplicate_components, "component").where(
        F.col("doc_key") != F.col("first.doc_key")
    )
    return duplicates.select(
        "doc_key", "first_word", "end_word", F.col("first.doc_rank").alias("source_id")
    )


def _compute_sketches(texts: DataFrame, minhash: ParagraphMinHashConfig) -> DataFrame:
    n_bands, rows_per_band = minhash.banding

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        parsed, spans, shingle_sets = minhash.paragraphs(batch["text"])
        doc_indices = spans.owners()
        return {
            **{name: batch[name].take(doc_indices) for name in ("doc_key", "doc_rank")},
            "first_word": spans.starts - parsed.words.bounds[doc_indices],
            "end_word": spans.ends - parsed.words.bounds[doc_indices],
            "node": shingle_sets.fingerprints(),
            "size": shingle_sets.sizes(),
            "bands": shingle_sets.band_keys(n_bands, rows_per_band),
        }

    schema = "doc_key long, doc_rank long, first_word int, end_word int, node long, size int, bands array<long>"
    return map_texts(texts, sketch_batch, schema)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted list per document."""
    doc_window = Window.partitionBy("doc_key").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("first_word") > prev_max_end),
        F.col("first_word"),
    )
    merged_spans = (
        spans.withColumn("opens", group_start)
        .withColumn("opens", F.max("opens").over(doc_window))
        .groupBy("doc_key", F.col("opens").alias("first_word"))
        .agg(F.max("end_word").alias("end_word"), F.min("source_id").alias("source_id"))
    )
    return merged_spans.groupBy("doc_key").agg(
        F.sort_array(
            F.collect_list(F.struct("first_word", "end_word", "source_id"))
        ).alias("repeats"),
        F.sum(F.col("end_word") - F.col("first_word")).alias("removed_words"),
    )


def _remove_word_spans(column: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each span along with the whitespace on one side of it.

    The side with fewer line breaks is removed, or the inner side if the span starts or ends the text.
    """
    texts = TextBuffer(column)
    spans = repeats.flatten()
    words = texts.words
    doc_indices = parent_indices(
        counts_to_offsets(repeats.value_lengths().fill_null(0).to_numpy())
    )
    first_word, end_word = (
        spans.field(name).to_numpy() + words.bounds[doc_indices]
        for name in ("first_word", "end_word")
    )
    at_text_start = first_word == words.bounds[doc_indices]
    at_text_end = end_word == words.bounds[doc_indices + 1]
    span_start = words.starts[first_word]
    span_end = words.ends[end_word - 1]
    prev_end = np.where(
        at_text_start, texts.bounds[doc_indices], words.ends[first_word - 1]
    )
    next_start = words.starts.take(end_word, mode="clip")

    def count_line_breaks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return np.searchsorted(texts.lines.ends, end, "right") - np.searchsorted(
            texts.lines.ends, start, "right"
        )

    trim_left = at_text_end | (
        ~at_text_start
        & (
            count_line_breaks(prev_end, span_start)
            < count_line_breaks(span_end, next_start)
        )
    )
    return texts.without(
        np.where(trim_left, prev_end, span_start),
        np.where(trim_left, span_end, next_start),
    )
