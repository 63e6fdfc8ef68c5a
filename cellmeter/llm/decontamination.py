"""Detect documents that contain a benchmark item, verbatim or with different numbers, names and units.

Items and documents are normalised to templates, and their token windows (n-grams) are joined by hash::

    Ann drives 12 km to Bob, and Bob drives 5 km      <name> drives <number> <unit> to <name> and <name> drives ...
    Eve drives 7 miles to Tom, and Tom drives 9 miles

Matching windows with the same relative offset form an alignment. An alignment counts only if its slots are
consistent: as above, the item's slot values must map one-to-one to the document's.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.corpus import (
    doc_key,
    select_keyed_texts,
    map_texts,
    unique_column_name,
    text_or_empty,
    join_doc_results,
)
from cellmeter.llm.kernels.canonical import WORD, Canonicaliser, Tokens
from cellmeter.llm.kernels.hashing import hash_runs
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from cellmeter.llm.key_filter import BloomFilter, build_bloom_filter
from cellmeter.workspace import broadcast_if_small, materialize, scratch


@dataclass(frozen=True)
class TemplateMatchConfig:
    """Thresholds for matching a document to a benchmark item.

    The consistent alignments must cover ``min_coverage`` of the item's tokens, or one of them must have
    ``min_identical`` unchanged tokens. Items shorter than a window must match in full, and items with fewer than
    ``min_item_tokens`` are skipped as too short to identify. A window with fewer than ``min_fixed_words`` non-slot
    words only matches verbatim.
    """

    window: int = 8
    min_coverage: float = 0.6
    min_identical: int = 13
    min_consistency: float = 0.8
    min_item_tokens: int = 5
    min_fixed_words: int = 3


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Flag documents that contain an item from ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``contaminated`` (whether any item matched), ``item_ids`` (sorted ids of the matched items), ``coverage``
    (the highest fraction of an item covered) and ``reparameterised`` (whether any match has changed slot values).
    Matching ignores case, punctuation and line breaks. Null or empty texts on either side never match, so an empty
    benchmark flags nothing. An item with a null id still flags a document but is omitted from ``item_ids``.
    """
    return join_doc_results(
        docs, _find_contaminated_docs(docs, benchmark, config), _contamination_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: TemplateMatchConfig = TemplateMatchConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    contaminated_keys = _find_contaminated_docs(docs, benchmark, config).select(
        F.col("doc_key").alias(unique_column_name(docs, "leaked"))
    )
    return docs.join(
        broadcast_if_small(contaminated_keys),
        doc_key() == contaminated_keys[0],
        "left_anti",
    )


def _contamination_columns(leak: Column) -> dict[str, Column]:
    return {
        "contaminated": leak.isNotNull(),
        "item_ids": F.coalesce(leak["item_ids"], F.array()),
        "coverage": F.coalesce(leak["coverage"], F.lit(0.0)),
        "reparameterised": F.coalesce(leak["reparameterised"], F.lit(False)),
    }


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: TemplateMatchConfig
) -> DataFrame:
    """Return one row per contaminated document, keyed by ``doc_key``."""
    canonicaliser = Canonicaliser()
    items = benchmark.select(
        "item_id",
        F.xxhash64(text_or_empty()).alias("item"),
        text_or_empty().alias("text"),
    )
    with scratch(docs.sparkSession, "decontamination") as stage:
        item_windows = stage(
            _build_item_windows(
                items.select("item", "text").distinct(), canonicaliser, config
            )
        )
        widths = [
            width
            for (width,) in item_windows.select(F.array_size("kinds"))
            .distinct()
            .collect()
        ]
        doc_windows = _build_document_windows(
            select_keyed_texts(docs),
            canonicaliser,
            widths,
            build_bloom_filter(item_windows.select("window")),
        )
        matches = _match_items(
            doc_windows.join(broadcast_if_small(item_windows), "window"), config
        )
        matches_with_ids = matches.join(
            broadcast_if_small(stage(items.select("item", "item_id").distinct())),
            "item",
        )
        contaminated = matches_with_ids.groupBy("doc_key").agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
        return materialize(contaminated, "leaks")


def _build_item_windows(
    items: DataFrame, canonicaliser: Canonicaliser, config: TemplateMatchConfig
) -> DataFrame:
    """Hash each item window both as a template and verbatim, since casing affects which tokens count as names."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        tokens = canonicaliser.tokens(batch["text"])
        sizes = np.diff(tokens.bounds)
        counts = np.where(
            sizes < max(config.min_item_tokens, 1),
            0,
            np.maximum(sizes - config.window + 1, 1),
        )
        item_idx, starts = parent_indices(counts_to_offsets(counts)), concat_ranges(
            tokens.bounds[:-1], counts
        )
        ends = np.minimum(starts + config.window, tokens.bounds[item_idx + 1])
        verbatim, template = (
            hash_runs(view, starts, ends) for view in (tokens.values, tokens.template())
        )
        words_before = counts_to_offsets(tokens.kinds == WORD)
        use_template = (template != verbatim) & (
            words_before[ends] - words_before[starts] >= config.min_fixed_words
        )
        item_idx, starts, ends = (
            np.append(array, array[use_template]) for array in (item_idx, starts, ends)
        )
        return {
            "window": np.append(verbatim, template[use_template]),
            "item": batch["item"].take(item_idx),
            "item_tokens": sizes[item_idx],
            "item_place": starts - tokens.bounds[item_idx],
            "kinds": _slices_to_lists(tokens.kinds, starts, ends),
            "expected": _slices_to_lists(tokens.values, starts, ends),
        }

    schema = "window long, item long, item_tokens int, item_place int, kinds array<tinyint>, expected array<long>"
    return map_texts(items, extract_windows, schema)


def _build_document_windows(
    texts: DataFrame,
    canonicaliser: Canonicaliser,
    widths: Collection[int],
    bloom_filter: BloomFilter,
) -> DataFrame:
    """Return the document windows that pass the Bloom filter, with their token values in ``found``."""

    def find_candidates(tokens: Tokens, view: np.ndarray, width: int) -> np.ndarray:
        hashes = hash_runs(view, slice(-width), slice(width, None))
        starts = np.flatnonzero(bloom_filter.passes(hashes))
        doc_idx = np.searchsorted(tokens.bounds, starts, "right") - 1
        hits = np.stack(
            [hashes[starts].view(np.int64), doc_idx, starts, starts + width]
        )
        return hits[:, starts + width <= tokens.bounds[doc_idx + 1]]

    def extract_windows(batch: pa.RecordBatch) -> dict:
        tokens = canonicaliser.tokens(batch["text"])
        hits = [
            find_candidates(tokens, view, width)
            for view in (tokens.values, tokens.template())
            for width in widths
        ]
        hashes, doc_idx, starts, ends = np.unique(
            np.hstack([np.zeros((4, 0), np.int64), *hits]), axis=1
        )
        return {
            "window": hashes,
            "doc_key": batch["doc_key"].take(doc_idx),
            "doc_place": starts - tokens.bounds[doc_idx],
            "found": _slices_to_lists(tokens.values, starts, ends),
        }

    return map_texts(
        texts,
        extract_windows,
        "window long, doc_key long, doc_place int, found array<long>",
    )


def _match_items(hits: DataFrame, config: TemplateMatchConfig) -> DataFrame:
    """Return the matching document-item pairs with their ``coverage``."""

    def build_token(kind: Column, index: Column) -> Column:
        values = (F.get(side, index).alias(side) for side in ("expected", "found"))
        return F.struct(
            (F.col("item_place") + index).alias("place"), kind.alias("kind"), *values
        )

    shift = (F.col("doc_place") - F.col("item_place")).alias("shift")
    alignments = (
        hits.repartition("doc_key", "item")
        .groupBy("doc_key", "item", "item_tokens", shift)
        .agg(
            F.flatten(F.collect_list(F.transform("kinds", build_token))).alias("tokens")
        )
        .withColumn("slots", F.filter("tokens", lambda token: token["kind"] != WORD))
    )
    pair_count = _count_distinct(
        F.transform("slots", lambda slot: F.xxhash64(slot["expected"], slot["found"]))
    )
    min_cardinality = F.least(
        _count_distinct(F.col("slots.expected")), _count_distinct(F.col("slots.found"))
    )
    unchanged = F.filter("tokens", lambda token: token["expected"] == token["found"])
    covered_count = _count_distinct(
        F.flatten(F.collect_set(F.array_distinct("tokens.place")))
    )
    scored = (
        alignments.where(min_cardinality >= config.min_consistency * pair_count - 1e-9)
        .groupBy("doc_key", "item", "item_tokens")
        .agg(
            (covered_count / F.col("item_tokens")).alias("coverage"),
            F.max(_count_distinct(unchanged["place"])).alias("identical"),
            F.max(F.array_size(unchanged) < F.array_size("tokens")).alias(
                "reparameterised"
            ),
        )
    )
    return scored.where(
        (F.col("coverage") >= config.min_coverage)
        | (F.col("identical") >= config.min_identical)
    )


def _count_distinct(values: Column) -> Column:
    return F.array_size(F.array_distinct(values))


def _slices_to_lists(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return to_lists(
        values[concat_ranges(starts, ends - starts)], counts_to_offsets(ends - starts)
    )
