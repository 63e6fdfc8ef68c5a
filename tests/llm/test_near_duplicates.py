import random

import pytest

from cellmeter.llm import linking, loners
from cellmeter.llm.near_duplicates import (
    TensoredMinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import values
from tests.llm.corpora import (
    column,
    make_corpus,
    jaccard_cluster_labels,
    random_text,
    shingles,
    replace_words,
)


def make_near_duplicates(
    num_texts: int, num_words: int, max_edits: int, seed: int
) -> list[str]:
    """Generate texts by editing earlier ones, so that similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [random_text(num_words, seed)]
    for i in range(1, num_texts):
        positions = rng.sample(range(num_words), rng.randint(0, max_edits))
        texts.append(replace_words(rng.choice(texts[:12]), positions, (seed, i)))
    return texts


@pytest.mark.parametrize("block_nodes", [linking.BLOCK_NODES, 3])
def test_groups_match_brute_force(monkeypatch, block_nodes):
    monkeypatch.setattr(linking, "BLOCK_NODES", block_nodes)
    texts = make_near_duplicates(200, 150, 6, seed=0) + [
        text
        for seed in range(1, 80)
        for text in make_near_duplicates(5, 20 + 3 * seed, 4, seed)
    ]
    texts += [None, "", " ", "Two words", "two\tWORDS", "two words more", "É", "é"]
    random.Random(0).shuffle(texts)
    shingle_sets = [shingles(text, 5) for text in texts]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(jaccard_cluster_labels(shingle_sets))
    ]
    assert values(group_near_duplicates(make_corpus(texts)).drop("text")) == expected


def test_skewed_cluster_is_grouped_in_one_linear_pass(monkeypatch):
    monkeypatch.setattr(linking, "_stray_seats", None)
    original = random_text(200, "hot")
    texts = [
        random_text(30, n) if n % 3 else replace_words(original, [n % 200], n)
        for n in range(6_000)
    ]
    assert column(group_near_duplicates(make_corpus(texts)), "component_id") == [
        n if n % 3 else 0 for n in range(6_000)
    ]


def test_pages_sharing_only_a_long_passage_are_pruned_before_second_pass(monkeypatch):
    def record_candidates(candidates, store, original_fn=linking._stray_seats):
        second_pass_nodes.extend(values(candidates.select("node").distinct()))
        return original_fn(candidates, store)

    second_pass_nodes = []
    monkeypatch.setattr(linking, "_stray_seats", record_candidates)
    monkeypatch.setattr(loners, "SHINGLES_PER_BUCKET", 20_000)
    texts = [f"{random_text(70, 'shared')} {random_text(25, i)}" for i in range(2_000)]
    texts += [f"{text} more" for text in texts[:20]]
    assert column(group_near_duplicates(make_corpus(texts)), "component_id") == [
        *range(2_000),
        *range(20),
    ]
    assert 0 < len(second_pass_nodes) <= 40


def test_threshold_is_inclusive_and_grouping_is_transitive():
    texts = [random_text(num_shingles + 4, 0) for num_shingles in (100, 80, 64, 51)]
    assert column(group_near_duplicates(make_corpus(texts)), "component_id") == [
        0,
        0,
        0,
        3,
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids():
    text = random_text(80, 0)
    docs = make_corpus(
        [text, text, f"{text} more", text, "other", "alone"],
        ids=[5, 5, None, 9, 5, None],
    )
    assert values(drop_near_duplicates(docs)) == [
        (None, "alone"),
        *sorted([(5, "other"), (5, text)]),
    ]


def test_tensoring_reuses_minhashes_across_lsh_tables():
    config = TensoredMinHashConfig()
    assert (
        config.halves * config.minhashes_per_half,
        config.halves * (config.halves - 1) // 2,
    ) == (63, 210)
    assert TensoredMinHashConfig(threshold=1).halves == 2
