"""Queries that run each corpus operator on its full input table, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.functions.literals import create_literal_df
from tallyhouse.llm import bpe, packing, pii, url_filter
from tallyhouse.llm.embedding_dedup import near_duplicate_vectors
from tallyhouse.llm.language_id import fit_classifier, identify_languages
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.maxent import score_texts, train_model
from tallyhouse.llm.near_dedup import near_duplicate_classes
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.tokens import tokenizer_path
from tallyhouse.session import estimated_bytes

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
BASE_KINDS = ("email", "ip", "card", "phone")

# URL allow/block rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)

_BYTES_PER_CORE = 2 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for Spark to split across cores."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    n_partitions = estimated_bytes(documents) // _BYTES_PER_CORE + 1
    return (
        documents.repartition(n_partitions)
        if 1 < n_partitions <= spark.sparkContext.defaultParallelism
        else documents
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 hashes of its token ids and decoded text."""
    encoded_df = bpe.round_trip(
        read_documents(spark, folder), tokenizer_path(BYTE_TOKENIZER, tokenizers)
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Assign each document chunk to a position in a 2,048-token training sequence."""
    return packing_plan(read_documents(spark, folder), tokenizers)


def packing_plan(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Compute the `best_fit_packing` result for any `documents` DataFrame."""
    capacity = packing.Capacity()
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizers)
    return packing.pack(
        packing.tokenize_and_chunk(
            documents, tokenizer_file, capacity.longest_piece, with_ids=False
        ),
        capacity,
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9 and the minimum id in its connected component."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus, and count the removals per document."""
    return drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(read_documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus, with a unigram baseline."""
    documents = read_documents(spark, folder)
    held_out = _is_held_out(7)
    model = train_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_texts(documents, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether they are typical for its language and source."""
    return assess_quality(read_documents(spark, folder))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a classifier trained on examples from 3/4 of the corpus."""
    documents = read_documents(spark, folder)
    held_out = _is_held_out(4)
    predictions = identify_languages(
        documents, fit_classifier(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, {"host": "string", "path": "string", "verdict": "string"}, URL_RULES
    )
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.classify_urls(pages, url_filter.build_index(rules)).drop("url")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's `BASE_KINDS` PII spans, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Check whether a document hashes to the fold excluded from training. Null ids are never held out."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> 2")
