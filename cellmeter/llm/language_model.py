"""Train a hidden Markov model (HMM) on a corpus with Baum-Welch, and compute the exact likelihood of each text.

A text is tokenized into ASCII-lowercased words followed by one end token. A state emits a symbol, and a
symbol emits a word::

    P(word | state) = P(symbol | state) * P(word | symbol)

The most frequent words get dedicated symbols, and the rest are hashed to shared symbols by prefix and suffix. This
bounds the size of the HMM so that it can be broadcast, while the full corpus vocabulary stays in a DataFrame.
"""

import io
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.corpus import (
    select_keyed_texts,
    map_batches,
    map_texts,
    text_or_empty,
    join_doc_results,
)
from cellmeter.llm.kernels.hashing import mix64
from cellmeter.llm.kernels.markov import Chain
from cellmeter.llm.kernels.ragged import (
    counts_to_offsets,
    from_binary,
    iter_chunks,
    concat_ranges,
    segment_sums,
    to_binary,
    to_lists,
)
from cellmeter.llm.kernels.texts import TextBuffer
from cellmeter.workspace import materialize, scratch

PSEUDO_COUNT = 0.1

HASHED_SYMBOLS = 1 << 12
DEDICATED_SYMBOLS = 1 << 12
MIN_COUNT_FOR_DEDICATED_SYMBOL = 20

# Broadcast the counts of up to this many frequent words (5 MB in total). The rest are looked up with a join.
BROADCAST_WORDS = 1 << 18

# Training stores a forward vector per token, so longer texts are split into several sequences. Scoring never splits.
TRAINING_SEQUENCE_TOKENS = 512

_TRAINING_CHUNK_TOKENS = 1 << 18
_CHUNK_BYTES = 1 << 22
_END_TOKEN = 0


class Lexicon(NamedTuple):
    """The frequent ``words`` with their ``counts`` and ``symbols``, plus the smoothed total count per symbol."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    symbol_mass: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each token. The count is 0 for tokens not in the lexicon."""
        indices = (
            pc.index_in(pa.array(tokens), pa.array(self.words)).fill_null(-1).to_numpy()
        )
        symbols = np.where(
            indices < 0, tokens % HASHED_SYMBOLS, np.append(self.symbols, 0)[indices]
        )
        return symbols.astype(np.uint16), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a materialized DataFrame of each hashed ``word`` and its ``count``."""

    chain: Chain
    lexicon: Lexicon
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text, along with supporting metrics.

        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``base_score`` is the unigram log10
        probability, based on word counts alone. Every shared symbol reserves a pseudo-count for out-of-vocabulary
        words, so all scores are finite. A null or blank text is scored as just the end token.
        """
        with scratch(docs.sparkSession, "likelihoods") as store:
            partial_scores = store(
                _score_without_rare_words(docs, self.chain, self.lexicon)
            )
            rare_words = partial_scores.select(
                "doc_key", F.explode("rare").alias("word")
            ).join(self.vocabulary, "word")
            corrections = rare_words.select(
                "doc_key",
                F.lit(1).alias("n_known"),
                F.log10(1 + F.col("count") / PSEUDO_COUNT).alias("log_counts"),
            )
            score_terms = partial_scores.drop("rare").unionByName(
                corrections, allowMissingColumns=True
            )
            sum_exprs = (
                F.sum(name).alias(name)
                for name in ("n_tokens", "n_known", "log_counts", "log_rest")
            )
            results = materialize(
                score_terms.groupBy("doc_key").agg(*sum_exprs), "likelihoods"
            )
        log_total = math.log10(
            self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)
        )

        def build_columns(result: Column) -> dict[str, Column]:
            return {
                "n_tokens": result["n_tokens"],
                "n_known": result["n_known"],
                "base_score": result["log_counts"] - result["n_tokens"] * log_total,
                "score": result["log_counts"] + result["log_rest"],
            }

        return join_doc_results(docs, results, build_columns)

    def save(self, path: str) -> None:
        """Write the model to a new directory so that other applications can load it for scoring."""
        arrays = self.chain._asdict() | self.lexicon._asdict()
        buffer = io.BytesIO()
        np.savez(buffer, totals=[self.train_tokens, self.distinct_tokens], **arrays)
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        parameters = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"arrays": [buffer.getvalue()]})
        )
        parameters.write.parquet(f"{path}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        arrays = np.load(
            io.BytesIO(spark.read.parquet(f"{path}/parameters").first()["arrays"])
        )
        chain, lexicon = (
            tuple_cls(*(arrays[name] for name in tuple_cls._fields))
            for tuple_cls in (Chain, Lexicon)
        )
        return cls(
            chain,
            lexicon,
            spark.read.parquet(f"{path}/vocabulary"),
            *arrays["totals"].tolist(),
        )


def train_language_model(
    docs: DataFrame, states: int = 8, iterations: int = 6, seed: int = 0
) -> LanguageModel:
    """Build the vocabulary, then run ``iterations`` Baum-Welch passes over the full corpus.

    Rows are not deduplicated. If the corpus is empty, all symbols are equally likely.
    """
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = materialize(_count_words(texts), "vocabulary")
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct word frequencies.
    histogram = sorted(
        vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    lexicon = _build_lexicon(vocabulary, histogram)
    chain = _initialise_chain(lexicon, states, seed)
    with scratch(docs.sparkSession, "symbols") as store:
        sequences = store(_encode_symbol_sequences(texts, lexicon))
        for _ in range(iterations):
            chain = _run_baum_welch_step(chain, sequences, lexicon)
    n_tokens = sum(count * n for count, n in histogram)
    n_distinct = sum(n for _, n in histogram)
    return LanguageModel(chain, lexicon, vocabulary, n_tokens, n_distinct)


def tokenize_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat token array and per-text offsets. A token's lowest bits encode its shared symbol."""
    texts = TextBuffer(column, lower_ascii=True)
    starts, ends, offsets = texts.words
    affixes = np.zeros((len(starts), 8), np.uint8)
    for byte_index, positions in enumerate(
        (starts, np.minimum(starts + 1, ends - 1), ends - 1)
    ):
        affixes[:, byte_index] = texts.data[positions]
    words = texts.word_hashes * HASHED_SYMBOLS + (
        mix64(affixes.view("<u8").ravel()) & (HASHED_SYMBOLS - 1)
    )
    return np.insert(
        words.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        words, counts = np.unique(tokenize_texts(batch["text"])[0], return_counts=True)
        return {"word": words, "count": counts}

    partial_counts = map_texts(
        texts, count_batch, "word long, count long", _CHUNK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(vocabulary: DataFrame, histogram: list[tuple[int, int]]) -> Lexicon:
    """Build the frequent-word lexicon. ``histogram`` holds (frequency, number of words) pairs in descending order."""
    frequencies, words_per_frequency = np.array(histogram, np.int64).reshape(-1, 2).T
    max_rare_count = frequencies[np.cumsum(words_per_frequency) > BROADCAST_WORDS].max(
        initial=0
    )
    frequent = vocabulary.where(F.col("count") > int(max_rare_count)).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    words = frequent["word"].to_numpy()
    counts = frequent["count"].to_numpy()

    token_counts, distinct_counts = np.zeros((2, HASHED_SYMBOLS), np.int64)
    by_symbol = vocabulary.groupBy(F.pmod("word", F.lit(HASHED_SYMBOLS))).agg(
        F.sum("count"), F.count("*")
    )
    for symbol, n_tokens, n_distinct in by_symbol.collect():
        token_counts[symbol], distinct_counts[symbol] = n_tokens, n_distinct

    symbols = words % HASHED_SYMBOLS
    dedicated = np.flatnonzero(
        counts[:DEDICATED_SYMBOLS] >= MIN_COUNT_FOR_DEDICATED_SYMBOL
    )
    np.subtract.at(token_counts, symbols[dedicated], counts[dedicated])
    np.subtract.at(distinct_counts, symbols[dedicated], 1)
    symbols[dedicated] = HASHED_SYMBOLS + dedicated
    mass = np.concatenate(
        [
            token_counts + PSEUDO_COUNT * (distinct_counts + 1),
            counts[dedicated] + PSEUDO_COUNT,
        ]
    )
    return Lexicon(words, counts, symbols.astype(np.uint16), mass)


def _initialise_chain(lexicon: Lexicon, states: int, seed: int) -> Chain:
    """Initialise with strong self-transitions and randomised emissions, so states specialise in different passages."""
    noise = np.random.default_rng(seed).lognormal(
        sigma=0.5, size=(len(lexicon.symbol_mass), states)
    )
    return Chain(
        np.ones(states),
        np.eye(states) + 0.05 / states,
        lexicon.symbol_mass[:, None] * noise,
    ).normalised()


def _encode_symbol_sequences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    lexicon_bc = _broadcast(texts, lexicon)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokens, offsets = tokenize_texts(batch["text"])
        n_sequences = -(-np.diff(offsets) // TRAINING_SEQUENCE_TOKENS)
        starts = np.repeat(
            offsets[:-1], n_sequences
        ) + TRAINING_SEQUENCE_TOKENS * concat_ranges(0, n_sequences)
        return {
            "symbols": to_binary(
                Lexicon(*lexicon_bc.value).look_up(tokens)[0],
                np.append(starts, len(tokens)),
            )
        }

    return map_texts(texts, encode_batch, "symbols binary", _CHUNK_BYTES)


def _run_baum_welch_step(chain: Chain, sequences: DataFrame, lexicon: Lexicon) -> Chain:
    """Run one Baum-Welch iteration: compute expected counts per batch, sum them in Spark and re-estimate the HMM."""
    chain_bc = _broadcast(sequences, chain)
    states = len(chain.start)

    def compute_expected_counts(batch: pa.RecordBatch) -> dict:
        column = batch["symbols"]
        local_chain = Chain(*chain_bc.value)
        chunks = iter_chunks(
            pc.binary_length(column).to_numpy() // 2, _TRAINING_CHUNK_TOKENS
        )
        counts = sum(
            local_chain.expected_counts(*from_binary(column[chunk], np.uint16)).flat()
            for chunk in chunks
        )
        return {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}

    totals = (
        map_batches(sequences, compute_expected_counts, "cell int, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    flat_counts = np.zeros_like(chain.flat())
    flat_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    counts = Chain.from_flat(flat_counts, states)
    # Smooth emissions with the corpus-wide distribution, so that a single unusual word cannot rule out a state.
    background = (0.01 * lexicon.symbol_mass + np.minimum(lexicon.symbol_mass, states))[
        :, None
    ] / states
    return Chain(
        counts.start + 1, counts.transition + PSEUDO_COUNT, counts.emission + background
    ).normalised()


def _score_without_rare_words(
    docs: DataFrame, chain: Chain, lexicon: Lexicon
) -> DataFrame:
    """Compute partial scores per document. Words outside the lexicon are treated as unknown and listed in ``rare``."""
    chain_bc = _broadcast(docs, chain)
    lexicon_bc = _broadcast(docs, lexicon)

    def score_batch(batch: pa.RecordBatch) -> dict:
        local_lexicon = Lexicon(*lexicon_bc.value)
        tokens, offsets = tokenize_texts(batch["text"])
        symbols, counts = local_lexicon.look_up(tokens)
        rare_offsets = counts_to_offsets(counts == 0)[offsets]
        log_likelihoods = Chain(*chain_bc.value).log10_likelihoods(symbols, offsets)
        return {
            "doc_key": batch["doc_key"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": segment_sums(np.log10(counts + PSEUDO_COUNT), offsets),
            "log_rest": log_likelihoods
            - segment_sums(np.log10(local_lexicon.symbol_mass)[symbols], offsets),
            "rare": to_lists(tokens[counts == 0], rare_offsets),
        }

    schema = "doc_key long, n_tokens long, n_known long, log_counts double, log_rest double, rare array<long>"
    return map_texts(
        select_keyed_texts(docs), score_batch, schema, _CHUNK_BYTES
    ).dropDuplicates(["doc_key"])


def _broadcast(rows: DataFrame, arrays: Chain | Lexicon) -> Broadcast:
    """Broadcast ``arrays`` as a plain tuple, so executors can unpickle it without this package installed."""
    return rows.sparkSession.sparkContext.broadcast(tuple(arrays))
