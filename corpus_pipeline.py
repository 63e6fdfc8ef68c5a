"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads a materialized table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.corpus import read_table
from cellmeter.llm.decontamination import drop_contaminated
from cellmeter.llm.line_templates import strip_boilerplate
from cellmeter.llm.near_duplicates import drop_near_duplicates
from cellmeter.llm.quality import drop_low_quality
from cellmeter.llm.queries import build_packing_plan
from cellmeter.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are preserved."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and recompute ``n_chars``. Documents containing only boilerplate are dropped.

    Duplicate documents keep their shared text for the next stage to detect. Null, blank and duplicate rows are kept.
    """
    clean_df = strip_boilerplate(docs)
    return (
        clean_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else clean_df
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id. Texts without words form no groups."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a folder. Their results are written under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
