import collections
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

from cellmeter.filesystem import HadoopDirectory
from cellmeter.llm.token_rollup import TokenRollup
from cellmeter.llm.tokenizer import Tokenizer
from tests.compare import values
from tests.llm.corpora import random_text


def make_documents(*rows: tuple) -> DataFrame:
    return SparkSession.active().createDataFrame(
        list(rows), "doc_id long, source string, lang string, text string"
    )


@pytest.fixture
def rollup(spark, tmp_path, tokenizer) -> TokenRollup:
    return TokenRollup(spark, str(tmp_path / "rollup"), [tokenizer])


def test_incremental_totals_match_full_recount_after_each_batch(spark, rollup, ids_of):
    rng, current_docs = random.Random(0), {}
    for batch in range(4):
        deleted_ids = rng.sample(range(40), 8)
        rows = [
            (
                doc_id,
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                random_text(doc_id % 9, batch) or None,
            )
            for doc_id in rng.sample(range(30), 12)
        ]
        current_docs = {
            doc_id: row
            for doc_id, row in current_docs.items()
            if doc_id not in deleted_ids
        } | {row[0]: row for row in rows}
        assert rollup.commit(
            batch,
            make_documents(*rows),
            make_documents(*((doc_id, None, None, None) for doc_id in deleted_ids * 2)),
        )

        token_counts = collections.defaultdict(list)
        for _, source, lang, text in current_docs.values():
            token_counts[source, lang].append(len(ids_of(text)))
        totals = values(rollup.totals(), "source", "lang", "documents", "tokens")
        assert collections.Counter(totals) == {
            (*group, len(counts), sum(counts)): 1
            for group, counts in token_counts.items()
        }


def test_commit_is_atomic_and_idempotent(rollup, monkeypatch):
    rollup.commit(1, make_documents((1, "a", "en", "one two")))
    second_batch_df = make_documents((2, "a", "en", "three"), (None, "a", "en", "four"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopDirectory, "rename", lambda *_: 1 / 0)
        rollup.commit(5, second_batch_df)
    assert values(rollup.totals(), "documents", "tokens") == [(1, 2)]

    assert [
        rollup.commit(5, second_batch_df),
        rollup.commit(5, second_batch_df),
        rollup.commit(1, second_batch_df),
    ] == [True, False, False]
    assert values(rollup.totals(), "documents", "tokens") == [(3, 4)]
    assert values(rollup.totals(batch=1), "documents", "tokens") == [(1, 2)]
    with pytest.raises(ValueError, match="out of order"):
        rollup.commit(3, second_batch_df)


def test_recounted_documents_move_to_new_tokenizer_version(
    spark, tmp_path, rollup, tokenizer, ids_of
):
    text = random_text(9, 0)
    new_tokenizer = Tokenizer(spark, "word_bpe_49k.json")
    rollup.commit(1, make_documents((1, "a", "en", text), (2, "a", "en", text)))
    TokenRollup(spark, str(tmp_path / "rollup"), [new_tokenizer]).commit(
        2, make_documents((2, "a", "en", text))
    )
    assert values(rollup.totals(), "tokenizer", "documents", "tokens") == [
        (tokenizer.version, 1, len(ids_of(text))),
        (new_tokenizer.version, 1, len(ids_of(text, "word_bpe_49k.json"))),
    ]


def test_handles_empty_batches_duplicate_and_null_ids_long_texts_and_column_collisions(
    rollup, ids_of
):
    assert rollup.totals().isEmpty()
    rollup.commit(0, make_documents())
    assert rollup.totals().isEmpty()
    long_text = random_text(100_000, 0)
    edge_cases_df = make_documents(
        *[(1, "a", "en", "one"), (1, "a", "en", "two"), (None, None, None, long_text)]
        * 2,
        (2, "b", "", ""),
    )
    rollup.commit(
        1,
        edge_cases_df.selectExpr(
            "*", "7 AS tokens", "'x' AS tokenizer", "0 AS documents"
        ),
    )
    assert values(rollup.totals(), "source", "documents", "tokens") == [
        (None, 2, 2 * len(ids_of(long_text))),
        ("a", 1, 1),
        ("b", 1, 0),
    ]
