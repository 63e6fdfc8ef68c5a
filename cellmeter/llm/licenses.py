"""Detect licence notices in documents with an exact set-similarity join in Spark SQL.

Templates and text blocks are sets of tokens, where a token is a word bigram. A block matches a template if it
contains a given fraction of the template's tokens. Blocks are twice as long as the longest template and overlap by
half, so every notice falls entirely within some block, regardless of line breaks.

The join follows PPJoin (Xiao et al., 2008). With all sets sorted by ascending corpus frequency, any pair with enough
overlap must share a token in their prefixes. Only the prefixes are joined, and the length and positional filters
prune pairs that cannot reach the required overlap. None of the filters causes false negatives.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.keys import all_of
from cellmeter.llm.corpus import doc_key, text_or_empty, join_doc_results
from cellmeter.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from cellmeter.operators.literals import create_literal_df
from cellmeter.workspace import MaterializeFn, broadcast_if_small, materialize, scratch

CONTAINMENT_THRESHOLD = 0.8

# Matches runs of non-alphanumeric ASCII characters. The range includes A-Z, so lowercase the text first.
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowercased, _WORD_SEPARATOR_PATTERN), "")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Annotate each document with the licences detected by phrase or template matching.

    ``phrases`` are (label, lowercase phrase) pairs. ``n_base`` counts the phrase matches, ``first_word`` and
    ``last_word`` are the word positions of the first and last match, and ``n_words`` is the text's word count.
    ``base_labels`` lists the matched phrase labels, and ``labels`` adds those of the matched ``templates``
    (``label``, ``text``). Both are sorted and comma-separated.

    ``score`` is 1 if a phrase matches, otherwise the highest containment of a matched template, otherwise 0. A null
    or empty text has no words, no matches and empty labels. Templates with fewer than two words never match.
    """
    with scratch(docs.sparkSession, "licenses") as store:
        template_hits = _match_templates(docs, templates, containment, store).groupBy(
            "doc_key"
        )
        template_hits = template_hits.agg(
            F.collect_set("label").alias("quoted"),
            F.max("containment").alias("containment"),
        )
        phrase_hits = _words(docs).select(
            "doc_key",
            F.array_size("words").alias("n_words"),
            _find_phrase_positions(phrases).alias("places"),
        )
        results = materialize(
            phrase_hits.dropDuplicates(["doc_key"]).join(
                template_hits, "doc_key", "left"
            ),
            "licenses",
        )

    def build_columns(result: Column) -> dict[str, Column]:
        matches = result["places"]
        return {
            "n_words": result["n_words"].cast("long"),
            "n_base": F.array_size(matches).cast("long"),
            "first_word": F.array_min(matches["word"]).cast("long"),
            "last_word": F.array_max(matches["word"]).cast("long"),
            "base_labels": _format_labels(matches["label"]),
            "labels": _format_labels(
                F.concat(matches["label"], F.coalesce(result["quoted"], F.array()))
            ),
            "score": F.when(F.array_size(matches) > 0, 1.0).otherwise(
                F.coalesce(result["containment"], F.lit(0.0))
            ),
        }

    return join_doc_results(docs, results, build_columns)


def find_matching_blocks(
    docs: DataFrame,
    templates: DataFrame | None = None,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return one row per block-template match: ``doc_id``, the block's ``first_word``, ``label``, ``containment``."""
    with scratch(docs.sparkSession, "licenses") as store:
        return materialize(
            _match_templates(docs, templates, containment, store).drop("doc_key"),
            "license-blocks",
        )


def _match_templates(
    docs: DataFrame,
    templates: DataFrame | None,
    containment: float,
    store: MaterializeFn,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    if templates is None:
        templates = create_literal_df(
            docs.sparkSession, LICENSE_TEMPLATES, "label string, text string"
        )
    template_id = F.xxhash64("label", "text").alias("template")
    template_words = templates.select(
        template_id, "label", split_words(text_or_empty()).alias("words")
    )
    template_tokens = store(_explode_tokens(template_words))
    (max_position,) = template_tokens.agg(F.max("place")).first()
    vocabulary = store(template_tokens.select("token").distinct())

    # Tokens that appear in no template cannot contribute to an overlap, so filter them out during the scan.
    doc_tokens = store(
        _explode_tokens(_words(docs)).join(broadcast_if_small(vocabulary), "token")
    )
    counts = doc_tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    frequencies = broadcast_if_small(
        store(vocabulary.join(counts, "token", "left").fillna(0))
    )

    template_sets = _build_ordered_token_sets(
        template_tokens.join(frequencies, "token"),
        ("template", "label"),
        "template_tokens",
    )
    min_overlap = F.ceil(F.array_size("template_tokens") * containment - 1e-9).cast(
        "int"
    )
    template_sets = store(
        template_sets.withColumn("needed", F.greatest(min_overlap, F.lit(1)))
    )
    block_tokens = _assign_blocks(
        doc_tokens.join(frequencies, "token"), stride=(max_position or 0) + 2
    )
    return _containment_join(
        _build_ordered_token_sets(
            block_tokens, ("doc_key", "doc_id", "first_word"), "tokens"
        ),
        template_sets,
    )


def _containment_join(blocks: DataFrame, templates: DataFrame) -> DataFrame:
    block_size = F.array_size("tokens")
    min_overlap = F.col("needed")
    (global_min_overlap,) = templates.agg(F.coalesce(F.min("needed"), F.lit(1))).first()
    index = templates.select(
        "template",
        "needed",
        F.array_size("template_tokens").alias("template_size"),
        F.posexplode(_prefix("template_tokens", min_overlap)).alias(
            "template_position", "token"
        ),
    )
    probes = blocks.where(block_size >= global_min_overlap).select(
        "*",
        F.posexplode(_prefix("tokens", F.lit(global_min_overlap))).alias(
            "position", "token"
        ),
    )
    # Apply the length filter and narrow the block's prefix to this template's required overlap.
    prefix_hits = probes.join(broadcast_if_small(index), "token").where(
        block_size - F.col("position") >= min_overlap
    )

    # Positional filter: the overlap is at most the prefix matches plus the tokens remaining after the last match.
    max_remaining = (
        F.least(
            block_size - F.col("position"),
            F.col("template_size") - F.col("template_position"),
        )
        - 1
    )
    candidates = (
        prefix_hits.groupBy(
            "doc_key", "doc_id", "first_word", "tokens", "template", "needed"
        )
        .agg((F.count("*") + F.min(max_remaining)).alias("best_overlap"))
        .where(F.col("best_overlap") >= min_overlap)
    )
    overlap = F.array_size(F.array_intersect("tokens", "template_tokens"))
    verified = candidates.join(
        broadcast_if_small(templates.drop("needed")), "template"
    ).where(overlap >= min_overlap)
    containment = overlap / F.array_size("template_tokens")
    return verified.select(
        "doc_key", "doc_id", "first_word", "label", containment.alias("containment")
    )


def _words(docs: DataFrame) -> DataFrame:
    return docs.select(
        doc_key().alias("doc_key"),
        F.col("doc_id").cast("long"),
        split_words(text_or_empty()).alias("words"),
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per bigram ``token``, with the position of its first word in ``place``."""
    next_words = F.slice("words", 2, F.array_size("words")).alias("following")
    bigrams = df.select(
        "*", F.posexplode(F.arrays_zip("words", next_words)).alias("place", "pair")
    ).drop("words")
    token = F.concat_ws(" ", "pair.words", "pair.following")
    return (
        bigrams.where(F.col("pair.following").isNotNull())
        .withColumn("token", token)
        .drop("pair")
    )


def _assign_blocks(tokens: DataFrame, stride: int) -> DataFrame:
    """Emit each token once per block that contains it. Blocks are identified by start position, ``first_word``."""
    start = F.col("place") - F.col("place") % stride
    return tokens.withColumn(
        "first_word", F.explode(F.array(start - stride, start))
    ).where(F.col("first_word") >= 0)


def _build_ordered_token_sets(
    tokens: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Collect the distinct tokens for each key, sorted by ascending frequency."""
    return tokens.groupBy(*key_cols).agg(
        F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"].alias(
            output_col
        )
    )


def _prefix(tokens_col: str, min_overlap: Column) -> Column:
    """Return the shortest prefix of a token set that intersects every subset of ``min_overlap`` tokens."""
    return F.slice(tokens_col, 1, F.array_size(tokens_col) - min_overlap + 1)


def _find_phrase_positions(phrases: Sequence[tuple[str, str]]) -> Column:
    """Return an array with the start position (``word``) and ``label`` of each phrase match in ``words``."""
    no_matches = F.array().cast("array<struct<word int, label string>>")

    def find_matches(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return all_of(
                F.get("words", start + offset) == word
                for offset, word in enumerate(phrase)
            )

        starts = F.filter(F.sequence(F.lit(0), F.array_size("words") - 1), matches_at)
        matches = F.transform(
            starts,
            lambda start: F.struct(start.alias("word"), F.lit(label).alias("label")),
        )
        return F.when(
            all_of(F.array_contains("words", word) for word in phrase), matches
        ).otherwise(no_matches)

    return F.concat(
        no_matches, *(find_matches(label, phrase.split()) for label, phrase in phrases)
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
