import collections
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cellmeter.llm import language_model
from cellmeter.llm.language_model import (
    LanguageModel,
    tokenize_texts,
    train_language_model,
)
from tests.compare import assert_same, collect_records
from tests.llm.corpora import column, make_corpus, random_text


def make_two_language_texts(count: int, seed: int) -> list[str]:
    """Generate texts that are each sampled from one of two vocabularies."""
    rng = random.Random(seed)
    vocabularies = [random_text(40, language).split() for language in "ab"]
    weights = [1 / rank for rank in range(1, 41)]
    return [
        " ".join(rng.choices(vocabularies[n % 2], weights, k=rng.randrange(20, 700)))
        for n in range(count)
    ]


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("broadcast_words", [language_model.BROADCAST_WORDS, 10])
def test_scores_match_unigram_counts_and_unscaled_forward_algorithm(
    monkeypatch, broadcast_words
):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", broadcast_words)
    train_texts = [*make_two_language_texts(20, 0), "Rare WORDS É", None]
    texts = [text[:300] for text in make_two_language_texts(3, 1)] + [
        "rare words é unheard rare",
        "",
        None,
    ]
    model = train_language_model(make_corpus(train_texts), states=3, iterations=1)
    counts = collections.Counter(itertools.chain(*map(tokens, train_texts)))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    for text, row in zip(
        texts, collect_records(model.score(make_corpus(texts)), "doc_id"), strict=True
    ):
        smoothed = np.array([counts[token] + 0.1 for token in tokens(text)])
        symbols = model.lexicon.look_up(
            tokenize_texts(pa.array([text], pa.string()))[0]
        )[0]
        forward = model.chain.start
        for symbol, weight in zip(
            symbols, smoothed / model.lexicon.symbol_mass[symbols], strict=True
        ):
            forward = (
                forward * model.chain.emission[symbol] * weight @ model.chain.transition
            )
        assert (row["n_tokens"], row["n_known"]) == (
            len(smoothed),
            (smoothed > 1).sum(),
        )
        assert row["base_score"] == pytest.approx(
            np.log10(smoothed / (counts.total() + 0.1 * (len(counts) + 1))).sum()
        )
        assert row["score"] == pytest.approx(math.log10(forward.sum()))


def test_symbol_mass_sums_smoothed_counts_including_unknown_word():
    model = train_language_model(
        make_corpus([*make_two_language_texts(6, 0), random_text(3_000, 0)]),
        iterations=0,
    )
    vocabulary = model.vocabulary.toArrow()
    mass = np.bincount(
        model.lexicon.look_up(vocabulary["word"].to_numpy())[0],
        vocabulary["count"].to_numpy() + 0.1,
    )
    mass[: language_model.HASHED_SYMBOLS] += 0.1
    assert model.lexicon.symbol_mass == pytest.approx(mass)


def test_training_improves_held_out_likelihood_until_states_separate_languages():
    train_docs = make_corpus(make_two_language_texts(60, 0))
    held_out_docs = make_corpus(make_two_language_texts(10, 1))
    gains = []
    for iterations in (0, 1, 6):
        rows = collect_records(
            train_language_model(train_docs, states=4, iterations=iterations).score(
                held_out_docs
            )
        )
        gains.append(
            sum(row["score"] - row["base_score"] for row in rows)
            / sum(row["n_tokens"] for row in rows)
        )
    assert gains == sorted(gains)
    assert 0.9 * math.log10(2) < gains[-1] < 1.02 * math.log10(2)


def test_model_is_independent_of_partitioning():
    docs = make_corpus(make_two_language_texts(12, 0))
    single_partition, multi_partition = (
        train_language_model(docs.repartition(n), iterations=2).chain.flat()
        for n in (1, 5)
    )
    np.testing.assert_allclose(single_partition, multi_partition, rtol=1e-9)


def test_save_and_load_preserves_scores(spark, tmp_path):
    model = train_language_model(
        make_corpus(make_two_language_texts(6, 0)), iterations=1
    )
    docs = make_corpus(make_two_language_texts(2, 1))
    model.save(str(tmp_path))
    assert_same(LanguageModel.load(spark, str(tmp_path)).score(docs), model.score(docs))


def test_model_trained_on_empty_corpus_returns_finite_scores():
    scored = train_language_model(make_corpus([]), iterations=1).score(
        make_corpus(["some words", None])
    )
    assert all(-math.inf < score < 0 for score in column(scored, "score"))
