import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import key_filter
from cellmeter.llm.components import connected_components
from cellmeter.workspace import scratch
from tests.compare import values
from tests.llm.corpora import connected_component_labels


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, node) for node in range(201, 700)
    ]
    edges += [tuple(rng.sample(range(700, 1000), 2)) for _ in range(140)]
    table = pa.table(dict(zip(("node", "other"), zip(*edges, *edges, (170, 170)))))
    with scratch(spark, "test") as store:
        actual = dict(
            values(
                connected_components(spark.createDataFrame(table), store),
                "node",
                "component",
            )
        )
    expected = connected_component_labels(1000, edges)
    assert actual.keys() == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[label] and actual[expected[node]] == label
        for node, label in actual.items()
    )


# `strangers` is the maximum allowed false positive rate.
@pytest.mark.parametrize(
    ("max_words", "strangers"), [(key_filter.MAX_WORDS, 0.01), (128, 1.0), (4, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words, strangers
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    keys = spark.range(20_000).select(F.xxhash64("id"))
    matches = key_filter.build_bloom_filter(keys.limit(5_000)).passes(
        keys.toArrow()[0].to_numpy()
    )
    assert matches[:5_000].all() and matches[5_000:].mean() <= strangers
