"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_text(num_words: int, seed: object) -> str:
    """Generate a deterministic sequence of lowercase words that is specific to the seed."""
    rng = random.Random(repr(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], seed: object) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = random_text(1, (seed, position))
    return " ".join(words)


def make_corpus(
    texts: Sequence[str | None], ids: Sequence | None = None, id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of documents, with sequential IDs from 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return SparkSession.active().createDataFrame(
        pa.table({id_column: ids, "text": pa.array(texts, pa.string())})
    )


def make_benchmark(*texts: str | None) -> DataFrame:
    return make_corpus(texts, id_column="item_id")


def column(df: DataFrame, name: str) -> list:
    """Collect a column as a list, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def connected_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return [find_root(node) for node in range(num_nodes)]


def jaccard_cluster_labels(sets: Sequence[frozenset]) -> list[int]:
    """Compare all pairs and return ``connected_component_labels`` for edges with Jaccard similarity >= 0.8."""
    pairs = (
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if not sets[i].isdisjoint(sets[j])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return connected_component_labels(len(sets), edges)
