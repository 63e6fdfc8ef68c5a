"""End-to-end tests for the queries and the pipeline on full tables."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from cellmeter.llm import queries, sql
from cellmeter.llm.__main__ import main
from tests.compare import assert_same, collect_records, run_sql, values
from tests.llm.corpora import make_benchmark, make_corpus, random_text, replace_words

STATEMENTS = {
    queries.quality_verdicts: sql.QUALITY_VERDICTS,
    queries.template_line_dedup: sql.TEMPLATE_LINE_DEDUP,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.license_scan: sql.LICENSE_SCAN,
}


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(values(queries.read_documents(spark, data_dir), "doc_id", "text"))


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_sql_with_auto_broadcast_disabled(
    spark, configure, data_dir, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same(query(spark, data_dir), run_sql(STATEMENTS[query], data_dir))


def test_sharding_preserves_texts(spark, data_dir, texts):
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert (
        values(queries.shuffled_shards(spark, data_dir), "doc_id", "size", "text_crc32")
        == expected
    )


def test_model_outperforms_unigram_baseline_on_held_out_split(spark, data_dir, texts):
    rows = collect_records(queries.language_model_scores(spark, data_dir), "doc_id")
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in texts
    ]
    assert {row["train_tokens"] for row in rows} == {
        sum(row["n_tokens"] for row in rows if not row["held_out"])
    }
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.95
    )


def test_passage_dedup_removes_all_long_spans_seen_in_earlier_documents(
    spark, data_dir, texts
):
    first_doc_by_50gram, first_doc_by_5gram = {}, {}
    for row in collect_records(queries.passage_dedup(spark, data_dir), "doc_id"):
        doc_id, words = row["doc_id"], texts[row["doc_id"]].encode().lower().split()

        def find_duplicate_positions(width: int, first_doc_by_ngram: dict) -> set[int]:
            starts = range(len(words) - width + 1)
            duplicate_starts = [
                pos
                for pos in starts
                if first_doc_by_ngram.setdefault(
                    hash(tuple(words[pos : pos + width])), doc_id
                )
                < doc_id
            ]
            return {pos + offset for pos in duplicate_starts for offset in range(width)}

        removed_positions = {
            pos
            for span in row["repeats"]
            for pos in range(span["first_word"], span["end_word"])
        }
        assert find_duplicate_positions(50, first_doc_by_50gram) <= removed_positions
        assert len(
            find_duplicate_positions(5, first_doc_by_5gram) & removed_positions
        ) >= 0.7 * len(removed_positions)
        assert row["text"].encode().lower().split() == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir, texts):
    items = values(
        spark.read.parquet(f"{data_dir}/benchmark.parquet"), "item_id", "text"
    )
    expected = [
        (doc_id, [item_id for item_id, item in items if item.upper() in text.upper()])
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        values(queries.benchmark_contamination(spark, data_dir), "doc_id", "item_ids")
        == expected
    )


def test_sample_is_packed_into_minimum_number_of_sequences(
    spark, data_dir, texts, ids_of
):
    token_ids = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts.items()
    }
    rows = collect_records(queries.packed_pieces(spark, data_dir))
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        row["ids_crc32"]
        == zlib.crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in rows
    )
    assert sum(row["length"] for row in rows) == total_tokens
    assert len({row["sequence_id"] for row in rows}) == -(-total_tokens // 2048)


def test_cli_writes_training_sequences_and_lists_jobs(spark, tmp_path, ids_of, capsys):
    make_corpus(["one two"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(
        [
            "training_sequences",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "sequences"),
        ]
    )
    expected = np.array([*ids_of("one two"), 0], "<u4").tobytes()
    assert values(spark.read.parquet(str(tmp_path / "sequences"))) == [
        (0, expected, [0], [0])
    ]
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out


def test_pipeline_applies_every_stage(spark, tmp_path, ids_of):
    bodies = [random_text(200, i) for i in range(6)]
    item = random_text(30, "item")
    pages = [
        f"Page {i} of the made-up archive\n{body}" for i, body in enumerate(bodies)
    ]
    texts_to_drop = [
        "too short",
        pages[2],
        replace_words(bodies[3], [50], 0),
        f"{random_text(99, 'leak')} {item}",
    ]
    make_corpus([*pages, *texts_to_drop]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_benchmark(item).write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = [
        (doc_id, len(ids_of(text)) + 1)
        for doc_id, text in enumerate([pages[0], *bodies[1:]])
    ]
    assert (
        values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length")
        == expected
    )
