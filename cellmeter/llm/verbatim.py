"""Find long runs of words that occur verbatim in multiple documents, at any offset within a paragraph.

Each run of ``words`` words is anchored by its window of ``anchor_words`` words with the smallest hash
(winnowing; Schleimer et al., 2003). Identical runs have identical anchors, and adjacent runs usually share one, so
only a fraction of the windows is shuffled. The context around each duplicate anchor then determines which runs match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.corpus import map_texts
from cellmeter.llm.kernels.hashing import hash_runs
from cellmeter.llm.kernels.ragged import (
    parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from cellmeter.llm.kernels.texts import TextBuffer
from cellmeter.llm.repeats import select_duplicate_rows
from cellmeter.workspace import MaterializeFn, scratch

# Context words are compared by 16-bit digests, so collisions overextend about one removed span in 65,000.
_DIGEST_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class VerbatimMatchConfig:
    """Settings for matching runs of at least ``words`` words. ``anchor_words`` affects only performance."""

    words: int = 50
    anchor_words: int = 36

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.words:
            raise ValueError(f"an anchor must fit into a run: {self}")

    def anchors(self, texts: TextBuffer) -> dict[str, np.ndarray]:
        """Return each ``anchor`` hash, its first ``word``, and how many words its runs extend ``left`` and ``right``.

        Periodic text yields consecutive identical anchors with identical runs. These are merged into one entry,
        whose ``extent`` is the distance in words from the first to the last.
        """
        word_offsets = texts.words.bounds
        context_words = self.words - self.anchor_words
        window_hashes = hash_runs(
            texts.word_hashes, slice(-self.anchor_words), slice(self.anchor_words, None)
        )
        # Pack the position into the low 32 bits of each hash, so the minimum carries its index and ties break leftmost.
        packed_hashes = window_hashes >> 32 << 32 | np.arange(
            len(window_hashes), dtype=np.uint64
        )
        run_starts = concat_ranges(
            word_offsets[:-1], np.maximum(np.diff(word_offsets) - self.words + 1, 0)
        )
        min_positions = (
            _sliding_minimum(packed_hashes, context_words + 1)[run_starts] % 2**32
        ).astype(np.int64)
        boundaries = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1))
        anchor_starts = min_positions[boundaries[:-1]]
        first_run = run_starts[boundaries[:-1]]
        last_run = run_starts[boundaries[1:] - 1]
        span_hashes = hash_runs(texts.word_hashes, first_run, last_run + self.words)
        is_new = np.ones(len(anchor_starts), bool)
        is_new[1:] = (span_hashes[1:] != span_hashes[:-1]) | (
            first_run[1:] != last_run[:-1] + 1
        )
        fields = {
            "anchor": window_hashes[anchor_starts],
            "word": anchor_starts,
            "left": anchor_starts - first_run,
            "right": last_run + context_words - anchor_starts,
        }
        extent = anchor_starts[np.roll(is_new, -1)] - anchor_starts[is_new]
        return {name: values[is_new] for name, values in fields.items()} | {
            "extent": extent
        }


def find_verbatim_duplicates(
    texts: DataFrame, config: VerbatimMatchConfig, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return possibly overlapping spans (``first_word``, ``end_word``) found in the earlier document ``source_id``."""
    with scratch(texts.sparkSession, "anchors") as materialize_temp:
        occurrences = materialize_fn(
            _find_duplicate_anchors(texts, config, materialize_temp)
        )
    first_occurrences = occurrences.groupBy("anchor").agg(
        F.min(F.struct("doc_rank", "doc_key", "before", "after")).alias("first"),
        (F.min("doc_key") != F.max("doc_key")).alias("shared"),
    )
    # An occurrence has one run per ``lead``, the number of words in the run that precede the anchor.
    context_words = config.words - config.anchor_words
    comparisons = materialize_fn(
        occurrences.join(materialize_fn(first_occurrences.where("shared")), "anchor")
        .withColumns(
            {
                "most_lead": _count_matching_words("before"),
                "least_lead": context_words - _count_matching_words("after"),
            }
        )
        .withColumn("first", F.col("first").dropFields("before", "after"))
    )
    direct_matches = comparisons.where(F.col("least_lead") <= F.col("most_lead"))
    matches = direct_matches.unionByName(
        _match_remaining_runs(comparisons, context_words, materialize_fn),
        allowMissingColumns=True,
    )
    return matches.where(F.col("doc_key") != F.col("first.doc_key")).select(
        "doc_key",
        (F.col("word") - F.col("most_lead")).alias("first_word"),
        (F.col("word") + F.col("extent") - F.col("least_lead") + config.words).alias(
            "end_word"
        ),
        F.col("first.doc_rank").alias("source_id"),
    )


def _find_duplicate_anchors(
    texts: DataFrame, config: VerbatimMatchConfig, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return the occurrences of duplicate anchors, with digests of the context words ``before`` and ``after``."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        parsed = TextBuffer(batch["text"], lower_ascii=True)
        anchor_fields = config.anchors(parsed)
        word_offsets = parsed.words.bounds
        anchor_offsets = np.searchsorted(anchor_fields["word"], word_offsets)
        anchor_fields["word"] -= word_offsets[parent_indices(anchor_offsets)]
        return {
            **{name: batch[name] for name in ("doc_key", "doc_rank")},
            **{
                name: to_lists(values, anchor_offsets)
                for name, values in anchor_fields.items()
            },
            "digests": to_binary(
                parsed.word_hashes.astype(_DIGEST_DTYPE), word_offsets
            ),
        }

    def slice_digests(first_word: Column, n_words: Column) -> Column:
        return F.substring(
            "digests",
            1 + first_word * _DIGEST_DTYPE.itemsize,
            n_words * _DIGEST_DTYPE.itemsize,
        )

    def with_context(occurrence: Column) -> Column:
        anchor_start = occurrence["word"]
        left_words = occurrence["left"]
        before = slice_digests(anchor_start - left_words, left_words)
        after = slice_digests(anchor_start + config.anchor_words, occurrence["right"])
        return (
            occurrence.withField("before", before)
            .withField("after", after)
            .dropFields("left", "right")
        )

    array_fields = {
        "anchor": "long",
        "word": "int",
        "left": "int",
        "right": "int",
        "extent": "int",
    }
    schema = "".join(
        f"{name} array<{element_type}>, " for name, element_type in array_fields.items()
    )
    sketches = materialize_fn(
        map_texts(
            texts, sketch_batch, schema + "doc_key long, doc_rank long, digests binary"
        )
    )
    anchors = sketches.select("doc_key", F.inline(F.arrays_zip(*array_fields)))
    occurrences = F.collect_set(F.struct(*array_fields)).alias("places")
    duplicates_by_doc = materialize_fn(
        select_duplicate_rows(anchors, "anchor", materialize_fn)
        .repartition("doc_key")
        .groupBy("doc_key")
        .agg(occurrences)
    )
    candidate_docs = sketches.drop(*array_fields).join(
        duplicates_by_doc.hint("merge"), "doc_key"
    )
    return candidate_docs.select(
        "doc_key", "doc_rank", F.inline(F.transform("places", with_context))
    )


def _match_remaining_runs(
    comparisons: DataFrame, context_words: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Find duplicates among the runs that are absent from their anchor's first occurrence.

    These runs lie at passage boundaries and can only match each other.
    """
    lead = F.col("lead")
    min_lead = context_words - _count_context_words("after")
    max_lead = _count_context_words("before")
    unmatched = comparisons.where(
        (F.col("least_lead") > min_lead) | (F.col("most_lead") < max_lead)
    ).drop("first")
    unmatched = materialize_fn(
        _with_first_occurrence(
            unmatched.withColumn("stretch", F.xxhash64("anchor", "before", "after")),
            "stretch",
            materialize_fn,
        )
    )
    # Among identical spans (anchor plus context), explode only those in the first document into individual runs.
    is_first = F.col("doc_key") == F.col("first.doc_key")
    span_matches = unmatched.where(~is_first).withColumns(
        {"most_lead": max_lead, "least_lead": min_lead}
    )

    context = _truncate_context("before", lead), _truncate_context(
        "after", context_words - lead
    )
    runs = (
        unmatched.where(is_first)
        .withColumn("lead", F.explode(F.sequence(min_lead, max_lead)))
        .where(~lead.between(F.col("least_lead"), F.col("most_lead")))
        .select(
            "doc_key",
            "doc_rank",
            "word",
            "extent",
            "lead",
            F.xxhash64("anchor", lead, *context).alias("run"),
        )
    )
    run_matches = _with_first_occurrence(
        materialize_fn(select_duplicate_rows(runs, "run", materialize_fn)),
        "run",
        materialize_fn,
    )
    return span_matches.unionByName(
        run_matches.withColumns({"most_lead": lead, "least_lead": lead}),
        allowMissingColumns=True,
    )


def _with_first_occurrence(
    occurrences: DataFrame, key_col: str, materialize_fn: MaterializeFn
) -> DataFrame:
    return occurrences.join(
        materialize_fn(
            occurrences.groupBy(key_col).agg(
                F.min(F.struct("doc_rank", "doc_key")).alias("first")
            )
        ),
        key_col,
    )


def _truncate_context(context_col: str, n_words: Column) -> Column:
    """Truncate the context to the ``n_words`` words nearest the anchor."""
    n_bytes = n_words * _DIGEST_DTYPE.itemsize
    return F.substring(
        context_col, -n_bytes if context_col.endswith("before") else F.lit(1), n_bytes
    )


def _count_context_words(context_col: str) -> Column:
    return (F.length(context_col) / _DIGEST_DTYPE.itemsize).cast("int")


def _count_matching_words(context_col: str) -> Column:
    """Count the consecutive context words, moving outward from the anchor, that match the first occurrence."""
    first_context_col = f"first.{context_col}"
    length = _count_context_words(context_col)
    matching_lengths = F.filter(
        F.sequence(F.lit(0), length),
        lambda n: _truncate_context(context_col, n)
        == _truncate_context(first_context_col, n),
    )
    return F.when(F.col(context_col) == F.col(first_context_col), length).otherwise(
        F.array_max(matching_lengths)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values in log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
