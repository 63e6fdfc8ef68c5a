import collections

import numpy as np
import pytest

from cellmeter.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.compare import get_physical_plan, values
from tests.llm.corpora import make_corpus


@pytest.mark.parametrize(("rows", "shards"), [(1003, 4), (1003, 16), (5, 16), (40, 1)])
def test_shards_have_exact_sizes_and_contiguous_slots(rows, shards):
    docs = make_corpus(["same"] * rows, ids=[i % 700 for i in range(rows)])
    shuffled = shuffle_into_shards(docs, shards, rows_per_partition=30)
    assert values(shuffled, "shard", "slot") == sorted(
        (i % shards, i // shards) for i in range(rows)
    )
    assert values(shuffled, "doc_id", "text") == values(docs)


def test_communication_matrix_has_exact_marginals_and_hypergeometric_cells():
    source_sizes = [50, 0, 30, 20]
    target_sizes = [10, 60, 0, 30]
    samples = np.array(
        [
            sample_communication_matrix(source_sizes, target_sizes, seed)
            for seed in range(2000)
        ]
    )
    assert (samples.sum(axis=2) == source_sizes).all() and (
        samples.sum(axis=1) == target_sizes
    ).all()
    mean = np.outer(source_sizes, target_sizes) / 100
    variance = (
        mean
        * np.outer(100 - np.array(source_sizes), 100 - np.array(target_sizes))
        / (100 * 99)
    )
    assert samples.mean(axis=0) == pytest.approx(mean, abs=0.2) and samples.var(
        axis=0
    ) == pytest.approx(variance, rel=0.12)


def test_communication_matrix_scales_to_tens_of_billions_of_rows():
    matrix = sample_communication_matrix([10**10] * 3, [15 * 10**9] * 2, seed=0)
    assert (
        matrix.sum(axis=0).tolist() == [15 * 10**9] * 2
        and 0 < abs(matrix - 5 * 10**9).max() < 10**6
    )


def test_shuffle_order_is_random_seeded_and_independent_of_partitioning():
    docs = make_corpus([""] * 4000)

    def get_shuffled_positions(df, seed: int) -> np.ndarray:
        shuffled = shuffle_into_shards(df, 4, seed, rows_per_partition=200)
        return np.array(
            [
                shard * 1000 + slot
                for _, shard, slot in values(shuffled, "doc_id", "shard", "slot")
            ]
        )

    positions = get_shuffled_positions(docs, 1)
    reseeded_positions = get_shuffled_positions(docs, 2)
    assert (get_shuffled_positions(docs.repartition(7), 1) == positions).all()
    for other_positions in (np.arange(4000), np.roll(positions, 1), reseeded_positions):
        observed_counts = np.array(
            list(
                collections.Counter(
                    zip(positions // 400, other_positions // 400)
                ).values()
            )
        )
        # The critical value is the 99.9th percentile of chi-squared with 81 degrees of freedom.
        assert (
            len(observed_counts) == 100
            and ((observed_counts - 40) ** 2 / 40).sum() < 126
        )


def test_sharding_uses_two_jvm_only_exchanges_and_round_trips_through_parquet(
    spark, tmp_path
):
    shuffled = shuffle_into_shards(make_corpus([f"text {i}" for i in range(50)]), 3)
    assert get_physical_plan(shuffled).count(
        ") Exchange"
    ) == 2 and "Python" not in get_physical_plan(shuffled)
    write_shards(shuffled, str(tmp_path / "shards"))
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *shuffled.columns
    ) == values(shuffled)
