"""Queries that run each corpus operator with production settings on the ``documents`` and ``benchmark`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.corpus import read_table, text_or_empty
from cellmeter.llm.decontamination import flag_contaminated
from cellmeter.llm.language_model import train_language_model
from cellmeter.llm.licenses import scan_licenses
from cellmeter.llm.line_templates import drop_template_lines
from cellmeter.llm.near_duplicates import TensoredMinHashConfig, group_near_duplicates
from cellmeter.llm.packing import pack_pieces, assemble_sequences, tokenize_into_pieces
from cellmeter.llm.passages import drop_repeated_passages
from cellmeter.llm.quality import MAX_REPEAT_PERCENT, MIN_WORDS, judge_quality
from cellmeter.llm.sharding import shuffle_into_shards
from cellmeter.llm.tokenizer import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without boilerplate lines, and the number of lines removed."""
    return drop_template_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "removed_lines"
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard, slot, text size and text checksum after a uniform shuffle."""
    return shuffle_into_shards(read_documents(spark, data_dir), shards).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    evaluated = judge_quality(read_documents(spark, data_dir), report=metrics)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), TensoredMinHashConfig(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on 90% of the corpus; the rest is ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False)
    )
    model = train_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages against earlier documents, returning the text and the removed spans."""
    cleaned = drop_repeated_passages(read_documents(spark, data_dir))
    has_repeats = (F.col("removed_words") > 0).alias("has_repeats")
    return cleaned.select("doc_id", has_repeats, "removed_words", "repeats", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the matching benchmark item ids and their coverage."""
    flagged = flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "coverage", "reparameterised"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids and source documents of each packed sequence."""
    return assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(
                read_documents(spark, data_dir),
                Tokenizer(spark, TOKENIZER_FILE, tokenizer_dir),
            )
        )
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, Tokenizer(docs.sparkSession, TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
