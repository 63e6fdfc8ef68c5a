"""Test all operators and stages on nulls, empty and very long texts, duplicate rows, column conflicts and empty tables."""

import collections

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellmeter.llm.decontamination import flag_contaminated
from cellmeter.llm.language_model import train_language_model
from cellmeter.llm.licenses import scan_licenses
from cellmeter.llm.line_templates import drop_template_lines
from cellmeter.llm.near_duplicates import group_near_duplicates
from cellmeter.llm.passages import drop_repeated_passages
from cellmeter.llm.quality import judge_quality
from cellmeter.llm.sharding import shuffle_into_shards
from tests.compare import collect_records, values
from tests.llm.corpora import make_benchmark, make_corpus, random_text

BENCHMARK_ITEM = random_text(25, "item")
PLAIN_TEXT = random_text(60, "plain")
LONG_TEXT = f"{random_text(150_000, 'long')} {PLAIN_TEXT} {BENCHMARK_ITEM} MIT license"
LONG_WORD = "x" * 200_000
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, PLAIN_TEXT),
    (4, PLAIN_TEXT),
    (4, "tie"),
    (None, PLAIN_TEXT),
    (5, LONG_TEXT),
    (6, LONG_WORD),
]

# Column names the operators use internally, plus one containing a dot. They hold maps, which Spark cannot compare.
CONFLICTING_COLUMNS = [
    "doc_key",
    "own_key",
    "Finding",
    "verdict",
    "row",
    "node",
    "ticket",
    "target",
    "words",
    "leaked",
    "a.b",
]

# Operator name -> (operator, output column, expected values of that column for ROWS).
OPERATORS = {
    "quality": (
        judge_quality,
        "kept",
        [False, False, False, True, True, False, True, True, False],
    ),
    "lines": (drop_template_lines, "removed_lines", [0] * 9),
    "near duplicates": (
        group_near_duplicates,
        "component_id",
        [1, 2, 3, 4, 4, 4, 4, 5, 6],
    ),
    "passages": (
        drop_repeated_passages,
        "removed_words",
        [0, 0, 0, 0, 0, 0, 60, 60, 0],
    ),
    "contamination": (
        lambda docs: flag_contaminated(docs, make_benchmark(BENCHMARK_ITEM, None)),
        "coverage",
        [0] * 7 + [1, 0],
    ),
    "licenses": (scan_licenses, "first_word", [None] * 7 + [150_085, None]),
    "language model": (
        lambda docs: train_language_model(docs, iterations=1).score(docs),
        "n_known",
        [1, 1, 1, 61, 61, 2, 61, 150_088, 2],
    ),
    "sharding": (lambda docs: shuffle_into_shards(docs, 16), "slot", [0] * 9),
}

# Indices into ROWS that each filtering stage keeps. Rows 3 and 4 are identical, so both appear as index 3.
KEPT_ROWS = {
    "quality_rules": [3, 3, 6, 7],
    "line_dedup": [0, 1, 2, 3, 3, 5, 6, 7, 8],
    "near_dedup": [0, 1, 2, 3, 5, 7, 8],
    "decontamination": [0, 1, 2, 3, 3, 5, 6, 8],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("odd-corpus")
    indexed_docs = make_corpus([text for _, text in ROWS], id_column="number")
    extra_columns = {
        name: F.create_map(F.lit(name), "number") for name in CONFLICTING_COLUMNS
    }
    null_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.lit(None).cast("long"),
    }
    ids = F.get(F.lit([doc_id for doc_id, _ in ROWS]), F.col("number").cast("int"))
    indexed_docs.withColumns(
        {"doc_id": ids, **null_columns, **extra_columns}
    ).write.parquet(str(path / "documents.parquet"))
    make_benchmark(BENCHMARK_ITEM, None).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_result_per_row_and_preserves_other_columns(docs, name):
    operator, output_column, expected = OPERATORS[name]
    rows = collect_records(
        operator(docs.withColumn(output_column, F.lit("stale"))), "number"
    )
    assert [row[output_column] for row in rows] == expected
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert all(
        row[column_name] == [(column_name, row["number"])]
        for row in rows
        for column_name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [0, 2])
def test_operator_handles_empty_table_or_empty_texts(docs, name, rows):
    operator, output_column, expected = OPERATORS[name]
    assert [
        row[output_column]
        for row in collect_records(
            operator(docs.where(F.col("number") < rows)), "number"
        )
    ] == expected[:rows]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filtering_stage_preserves_schema_and_keeps_expected_rows(
    spark, docs, folder, name, stage
):
    filtered_docs = stage(spark, docs, folder)
    assert filtered_docs.dtypes == docs.dtypes
    assert (
        sorted(map(ROWS.index, values(filtered_docs, "doc_id", "text")))
        == KEPT_ROWS[name]
    )


def test_packing_stage_preserves_token_counts(spark, docs, folder, ids_of):
    expected = collections.Counter()
    for doc_id, text in ROWS:
        expected[doc_id] += len(ids_of(text)) + 1
    assert (
        dict(
            values(
                corpus_pipeline.packing(spark, docs, folder)
                .groupBy("doc_id")
                .sum("length")
            )
        )
        == expected
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_corpus([]).write.parquet(str(tmp_path / "documents.parquet"))
    make_benchmark().write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
