"""Quality filters for documents, evaluated as a cascade that short-circuits on the first rejection.

Rule order affects the cost of evaluation, not which documents are kept. Each rule is profiled on a sample, and
rules are ordered greedily by the number of remaining documents they reject per second.
"""

import time
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.corpus import doc_key, map_texts, unique_column_name, text_or_empty

SAMPLE_SIZE = 2_000
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Characters that are common in markup, code and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

# Common English insults.
INSULTS = frozenset(
    b"""asshole assholes bastard bitch clown clowns creep cretin dimwit disgusting dumb dumbass fool fools garbage
    idiot idiotic idiots imbecile jackass jerk loser losers moron moronic morons nitwit pathetic scum scumbag
    stupid trash ugly useless worthless""".split()
)

_PUNCTUATION = b"""!"'(),.:;?"""
_NOT_LETTERS = bytes(byte for byte in range(0x80) if not bytes([byte]).isalpha())
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Document:
    """UTF-8 encoded text with lazily computed quality metrics."""

    def __init__(self, text: bytes):
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in words."""
        return len(self.text.translate(None, b" \t\n\v\f\r" + _CONTINUATION_BYTES))

    @cached_property
    def n_letters(self) -> int:
        """Number of ASCII letters and non-ASCII code points."""
        return len(self.text.translate(None, _NOT_LETTERS + _CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        """Number of characters that belong to ``SYMBOLS``."""
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_capital_words(self) -> int:
        """Number of words whose ASCII letters are all uppercase."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_insults(self) -> int:
        """Number of words that match ``INSULTS``, ignoring case and punctuation."""
        return sum(
            map(
                INSULTS.__contains__,
                self.text.lower().translate(None, _PUNCTUATION).split(),
            )
        )

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated n-grams of length ``REPEAT_WINDOW``, including first occurrences."""
        shifted_words = (
            islice(self.words, offset, None) for offset in range(REPEAT_WINDOW)
        )
        ngram_hashes = np.fromiter(
            map(hash, zip(*shifted_words, strict=False)), np.int64
        )
        sorted_hashes = np.sort(ngram_hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        gaps = np.diff(np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes)))
        return REPEAT_WINDOW + int(np.minimum(gaps, REPEAT_WINDOW).sum())


class QualityRule(NamedTuple):
    """A named predicate for rejecting documents. Any rule may run first, so it must handle arbitrary text."""

    name: str
    rejects: Callable[[Document], bool]


QUALITY_RULES = (
    QualityRule(
        "repeated_passages",
        lambda doc: 100 * doc.n_repeat_words > MAX_REPEAT_PERCENT * doc.n_words,
    ),
    QualityRule("too_short", lambda doc: doc.n_words < MIN_WORDS),
    QualityRule("symbols", lambda doc: 10 * doc.n_symbols > doc.n_words),
    QualityRule("shouting", lambda doc: 2 * doc.n_capital_words > doc.n_words),
    QualityRule("few_letters", lambda doc: 2 * doc.n_letters < doc.word_chars),
    QualityRule(
        "word_length",
        lambda doc: not 2 * doc.n_words <= doc.word_chars <= 15 * doc.n_words,
    ),
    QualityRule(
        "repeated_lines", lambda doc: 2 * doc.n_dup_lines > doc.text.count(b"\n") + 1
    ),
    QualityRule(
        "abusive", lambda doc: doc.n_insults >= 2 and 100 * doc.n_insults >= doc.n_words
    ),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    sample_size: int = SAMPLE_SIZE,
) -> list[QualityRule]:
    """Order the rules for low evaluation cost, profiling up to ``sample_size`` documents from across the table.

    A rule is credited only with documents that no earlier rule rejects, so overlapping rules do not all rank
    early. Rules with no additional rejections are ordered by cost. An empty sample leaves the order unchanged.
    """

    def profile_rules(batch: pa.RecordBatch) -> dict:
        timings = np.zeros((batch.num_rows, len(rules)))
        rejections = np.zeros(timings.shape, bool)
        for doc_index, text in enumerate(_as_bytes(batch["text"])):
            for rule_index, rule in enumerate(rules):
                doc = Document(text)
                start_time = time.perf_counter()
                rejections[doc_index, rule_index] = rule.rejects(doc)
                timings[doc_index, rule_index] = time.perf_counter() - start_time
        return {"seconds": timings, "rejects": rejections}

    stride = -(-docs.count() // sample_size) or 1
    sample = (
        docs.where(F.pmod(doc_key(), F.lit(stride)) == 0)
        .select(text_or_empty().alias("text"))
        .limit(sample_size)
    )
    profiles = map_texts(
        sample, profile_rules, "seconds array<double>, rejects array<boolean>"
    ).collect()
    shape = (len(profiles), len(rules))
    timings = np.array([profile.seconds for profile in profiles], float).reshape(shape)
    rejections = np.array([profile.rejects for profile in profiles], bool).reshape(
        shape
    )
    return [rules[index] for index in find_cheapest_order(timings, rejections)]


def find_cheapest_order(timings: np.ndarray, rejections: np.ndarray) -> list[int]:
    """Greedily order rule indices by rejections per second. Both inputs have shape (documents, rules)."""
    remaining_rules = list(range(timings.shape[1]))
    order = []
    is_passing = np.ones(len(timings), bool)
    while remaining_rules:
        cost = np.maximum(timings[is_passing].sum(axis=0), 1e-12)
        n_rejected = rejections[is_passing].sum(axis=0)
        remaining_rules.sort(
            key=list(zip(-n_rejected / cost, cost, strict=True)).__getitem__
        )
        order.append(remaining_rules.pop(0))
        is_passing &= ~rejections[:, order[-1]]
    return order


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    report: Sequence[str] = (),
) -> DataFrame:
    """Add ``kept`` (true if the document passes every rule) and ``rejected_by`` (the rejecting rule, if any).

    If several rules would reject a document, the one reported depends on their timings. The ``Document`` metrics
    listed in ``report`` are added for every document; others are computed only when a rule needs them. Null or
    blank text has no words, so the default rules reject it.
    """
    verdict_col = unique_column_name(docs, "verdict")
    evaluated = docs.withColumn(
        verdict_col, evaluate_rules(order_rules(docs, rules), report)
    )
    columns = {field: F.col(verdict_col)[field] for field in (*report, "rejected_by")}
    return evaluated.withColumns(
        {**columns, "kept": columns["rejected_by"].isNull()}
    ).drop(verdict_col)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Return the rows that ``judge_quality`` would mark as kept, without adding columns."""
    return docs.where(evaluate_rules(order_rules(docs, rules))["rejected_by"].isNull())


def evaluate_rules(
    ordered_rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> Column:
    """Return a struct column with ``rejected_by``, the first rule to reject ``text``, and the metrics in ``report``."""
    result_type = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in report)]
    )

    def evaluate_document(text: bytes) -> tuple:
        doc = Document(text)
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(doc)), None
        )
        return rejected_by, *(getattr(doc, name) for name in report)

    @F.arrow_udf(
        ", ".join(["rejected_by string", *(f"{name} long" for name in report)])
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_document(text) for text in _as_bytes(texts)], result_type
        )

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return evaluate_batch.asNondeterministic()(text_or_empty())


def _as_bytes(texts: pa.Array) -> map:
    return map(pa.LargeBinaryScalar.as_py, texts.cast(pa.large_binary()))
