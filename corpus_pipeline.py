"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns and keep `n_chars` in sync with the text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.pii import find_personal_data, redact
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import packing_plan, read_documents
from tallyhouse.scratch import discard, materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near-identical lines, keeping the first. Drop a document only if it had lines and all were removed."""
    return _restore_extra_columns(
        drop_repeated_lines(_nest_extra_columns(docs)).filter(
            "n_removed = 0 OR n_removed < n_lines"
        ),
        docs,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `<EMAIL>`. No documents are dropped, and null text stays null."""
    return _restore_extra_columns(
        redact(find_personal_data(_nest_extra_columns(docs))), docs
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of at most 2,048 tokens and return each chunk's position in a sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mask_personal_data", mask_personal_data),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each result in the shared directory."""
    docs = raw_docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        if stage_input is not raw_docs:
            discard(stage_input)
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the other columns in a struct to avoid name collisions with operator output."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_extra_columns(transformed_df: DataFrame, docs: DataFrame) -> DataFrame:
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return transformed_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )
