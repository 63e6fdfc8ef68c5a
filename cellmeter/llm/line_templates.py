"""Boilerplate removal: drop lines that match a template recurring across documents.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al., "Drain", 2017). Tokens containing a
digit, ``@`` or ``/`` are masked as wildcards. The first tree level is the token count and the following levels are
the leading tokens. Within a leaf, positions where a line differs from similar lines also become wildcards::

    Posted by Ann on 2024-03-01 in the news        Posted by <*> on <*> in the news
    Posted by Bob on 2024-05-17 in the news

Log parsers compare each line with the templates seen so far, which is order-dependent and confines each leaf to
one task. This module counts tokens by position instead, so a leaf of any size is distributed across all tasks.
As in any such tree, a variable field among the leading tokens is recognised only if it is masked.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.corpus import (
    apply_text_cuts,
    select_keyed_texts,
    map_texts,
    unique_column_name,
    join_doc_results,
)
from cellmeter.llm.kernels.hashing import hash_runs, mix64
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    from_lists,
    concat_ranges,
    to_lists,
)
from cellmeter.llm.kernels.texts import TextBuffer
from cellmeter.llm.key_filter import build_bloom_filter
from cellmeter.llm.near_duplicates import group_near_duplicates
from cellmeter.llm.repeats import find_duplicate_keys
from cellmeter.workspace import MaterializeFn, materialize, scratch

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    ``similarity`` is the minimum fraction of a line's tokens that must match its template.
    ``min_documents`` counts distinct texts, so exact duplicates do not turn a page into boilerplate.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each recurring ``template`` and the number of distinct texts containing it, as ``documents``."""
    with scratch(docs.sparkSession, "line-templates") as store:
        _, shape_templates, recurring = _parse_templates(docs, tree, store, near=False)
        templates = shape_templates.groupBy("template_id").agg(
            F.first("template").alias("template")
        )
        return materialize(
            recurring.join(templates, "template_id").select("template", "documents"),
            "templates",
        )


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    *,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and count them in ``removed_lines``.

    With ``keep_first``, each template is retained in the lowest-id document containing it and in that document's
    exact duplicates, so no content is lost from the corpus entirely. Lines are split on line feeds. Blank lines are
    always preserved, null text stays null, and a text with all its lines removed becomes empty.
    """
    is_exempt = (
        F.col("text_id") == F.col("first.text_id") if keep_first else F.lit(False)
    )
    return _apply_line_removals(
        docs,
        _find_lines_to_remove(docs, tree, is_exempt, near=False),
        counter="removed_lines",
    )


def strip_boilerplate(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """``drop_template_lines`` as a step before the removal of near duplicates.

    The documents that ``group_near_duplicates`` puts with a template's first one, before any cut, keep it too. They
    would else be cut down to their edited lines, and no longer be recognised as copies. No column is added, and a
    document that would become blank is left out.
    """
    is_exempt = F.col("group_id") == F.col("first.group_id")
    count_col = unique_column_name(docs, "removed_lines")
    stripped = _apply_line_removals(
        docs, _find_lines_to_remove(docs, tree, is_exempt, near=True), counter=count_col
    )
    return stripped.where((F.col(count_col) == 0) | F.col("text").rlike(r"\S")).drop(
        count_col
    )


def _find_lines_to_remove(
    docs: DataFrame, tree: TemplateTreeConfig, is_exempt: Column, *, near: bool
) -> DataFrame:
    """Return the line numbers to remove from each document, as ``lines``."""
    with scratch(docs.sparkSession, "line-templates") as store:
        occurrences, _, recurring = _parse_templates(docs, tree, store, near=near)
        to_remove = occurrences.join(recurring, "template_id").where(~is_exempt)
        line_numbers = F.array_sort(F.collect_set("line")).alias("lines")
        return materialize(
            to_remove.groupBy("doc_key").agg(line_numbers), "template-lines"
        )


def _apply_line_removals(
    docs: DataFrame, removals: DataFrame, counter: str
) -> DataFrame:
    def build_columns(removal: Column) -> dict[str, Column]:
        removed_count = (
            F.when(removal.isNull(), 0)
            .otherwise(F.array_size(removal["lines"]))
            .cast("long")
        )
        return {
            "text": apply_text_cuts(F.col("text"), removal["lines"], _remove_lines),
            counter: removed_count,
        }

    return join_doc_results(docs, removals, build_columns)


def _parse_templates(
    docs: DataFrame, tree: TemplateTreeConfig, store: MaterializeFn, *, near: bool
) -> tuple[DataFrame, ...]:
    """Return the template per line, the template per distinct masked line, and the recurring templates.

    Lines from identical texts share a ``group_id``. With ``near``, so do lines from near duplicates.
    """
    lines = store(
        _select_lines_in_frequent_leaves(
            select_keyed_texts(docs).withColumn("text_id", F.xxhash64("text")),
            tree,
            store,
        )
    )
    shape_templates = store(_infer_templates(lines, tree, store))
    occurrences = store(
        lines.drop("leaf", "tokens")
        .join(shape_templates.drop("template"), "shape")
        .drop("shape")
    )
    if near:
        occurrences = store(
            occurrences.join(store(_near_duplicate_groups(docs)), "doc_key")
        )
    else:
        occurrences = occurrences.withColumn("group_id", F.col("text_id"))
    recurring = (
        occurrences.groupBy("template_id", "text_id", "group_id")
        .agg(F.min("doc_rank").alias("doc_rank"))
        .groupBy("template_id")
        .agg(
            F.count("*").alias("documents"),
            F.min(F.struct("doc_rank", "text_id", "group_id")).alias("first"),
        )
        .where(F.col("documents") >= tree.min_documents)
    )
    return occurrences, shape_templates, store(recurring)


def _near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return the near-duplicate ``group_id`` for each distinct ``doc_key``."""
    # Identify groups by document key, since ids may be null or shared by unrelated texts.
    grouped = group_near_duplicates(
        select_keyed_texts(docs).select(F.col("doc_key").alias("doc_id"), "text")
    )
    return grouped.select(
        F.col("doc_id").alias("doc_key"), F.col("component_id").alias("group_id")
    ).distinct()


class _ParsedLines:
    """The non-blank lines in a batch of texts, each mapped to its parse tree leaf."""

    def __init__(self, column: pa.Array, leading_tokens: int):
        self.texts = texts = TextBuffer(column)
        lines = texts.line_words
        self.index = np.flatnonzero(lines.ends > lines.starts)
        self.starts, self.ends = lines.starts[self.index], lines.ends[self.index]
        token_counts = self.ends - self.starts

        # "/" immediately precedes the digits in ASCII, so one range check covers both.
        marker_positions = np.flatnonzero(
            (texts.data - np.uint8(ord("/")) <= 10) | (texts.data == ord("@"))
        )
        self.masked = np.zeros(len(texts.words.starts), bool)
        self.masked[
            np.searchsorted(texts.words.starts, marker_positions, "right") - 1
        ] = True
        # If every token in a line would be masked, treat the line as data and leave it unmasked.
        masked_offsets = counts_to_offsets(self.masked)
        self.masked &= np.repeat(
            masked_offsets[self.ends] - masked_offsets[self.starts] < token_counts,
            token_counts,
        )

        self.hashes = np.where(self.masked, np.uint64(1), texts.word_hashes)
        prefix_hashes = hash_runs(
            self.hashes,
            self.starts,
            np.minimum(self.starts + leading_tokens, self.ends),
        )
        self.leaves = mix64(prefix_hashes + token_counts.astype(np.uint64))


def _select_lines_in_frequent_leaves(
    texts: DataFrame, tree: TemplateTreeConfig, store: MaterializeFn
) -> DataFrame:
    """Return the masked tokens of lines whose leaf is large enough to contain a recurring template."""

    def compute_leaves(batch: pa.RecordBatch) -> dict:
        return {"leaf": _ParsedLines(batch["text"], tree.leading_tokens).leaves}

    frequent_leaves = store(
        find_duplicate_keys(
            map_texts(texts.select("text"), compute_leaves, "leaf long"),
            "leaf",
            tree.min_documents,
        )
    )
    leaf_filter = build_bloom_filter(frequent_leaves)

    def extract_lines(batch: pa.RecordBatch) -> dict:
        parsed = _ParsedLines(batch["text"], tree.leading_tokens)
        is_candidate = leaf_filter.passes(parsed.leaves)
        words = parsed.texts.words
        lines = parsed.texts.lines
        line_idx = parsed.index[is_candidate]
        starts = parsed.starts[is_candidate]
        ends = parsed.ends[is_candidate]
        doc_idx = lines.owners()[line_idx]
        token_idx = concat_ranges(starts, ends - starts)
        tokens = pc.if_else(
            parsed.masked[token_idx],
            WILDCARD,
            parsed.texts.strings(words.starts[token_idx], words.ends[token_idx]),
        )
        return {
            **{
                name: batch[name].take(doc_idx)
                for name in ("doc_key", "doc_rank", "text_id")
            },
            "line": line_idx - lines.bounds[doc_idx],
            "leaf": parsed.leaves[is_candidate],
            "shape": hash_runs(parsed.hashes, starts, ends),
            "tokens": to_lists(tokens, counts_to_offsets(ends - starts)),
        }

    doc_schema = "doc_key long, doc_rank long, text_id long"
    lines = map_texts(
        texts,
        extract_lines,
        f"{doc_schema}, line int, leaf long, shape long, tokens array<string>",
    )
    return lines.join(frequent_leaves.hint("merge"), "leaf", "left_semi")


def _infer_templates(
    lines: DataFrame, tree: TemplateTreeConfig, store: MaterializeFn
) -> DataFrame:
    """Infer a ``template`` for each distinct masked line (``shape``) that is similar to enough other lines.

    A token's support is its frequency at that position within the leaf. A line's support is the highest support
    reached by the required fraction of its tokens. Tokens with support below half the line's, or below
    ``min_documents``, become wildcards.
    """
    weights = lines.groupBy("shape").agg(F.count_distinct("text_id").alias("weight"))
    shapes = store(
        lines.select("shape", "leaf", "tokens")
        .dropDuplicates(["shape"])
        .join(weights, "shape")
    )
    cells = shapes.select(
        "shape", "leaf", "weight", F.posexplode("tokens").alias("position", "token")
    )
    cells = cells.select(
        "shape",
        "weight",
        "position",
        F.xxhash64("leaf", "position", "token").alias("cell"),
    )
    support_counts = cells.groupBy("cell").agg(F.sum("weight").alias("support"))
    frequent_cells = cells.join(
        store(support_counts.where(F.col("support") >= tree.min_documents)), "cell"
    )
    ranked = frequent_cells.groupBy("shape").agg(
        F.sort_array(F.collect_list(F.struct("support", "position")), asc=False).alias(
            "ranked"
        )
    )

    token_count = F.array_size("tokens")
    min_matches = F.greatest(
        F.ceil(token_count * tree.similarity - 1e-9), F.lit(1)
    ).cast("int")
    scored_shapes = shapes.join(ranked, "shape").withColumn(
        "support", F.get("ranked", min_matches - 1)["support"]
    )
    fixed_positions = F.filter(
        "ranked", lambda cell: 2 * cell["support"] >= F.col("support")
    )["position"]
    wildcard_positions = F.array_except(
        F.sequence(F.lit(0), token_count - 1), fixed_positions
    )
    template_tokens = F.concat(
        F.transform(
            fixed_positions,
            lambda pos: F.struct(pos.alias("at"), F.get("tokens", pos).alias("token")),
        ),
        F.transform(
            wildcard_positions,
            lambda pos: F.struct(pos.alias("at"), F.lit(WILDCARD).alias("token")),
        ),
    )
    templates = scored_shapes.where(F.col("support").isNotNull()).select(
        "shape",
        F.array_join(F.sort_array(template_tokens)["token"], " ").alias("template"),
    )
    return templates.withColumn("template_id", F.xxhash64("template"))


def _remove_lines(column: pa.Array, numbers: pa.Array) -> pa.Array:
    texts, (numbers, bounds) = TextBuffer(column), from_lists(numbers)
    line_idx = numbers + np.repeat(texts.lines.bounds[:-1], np.diff(bounds))
    return texts.without(texts.lines.starts[line_idx], texts.lines.ends[line_idx])
