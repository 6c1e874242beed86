"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from airshed.llm import bpe, jaccard, mixing, pii, quality, substrings, toxicity, urls
from airshed.llm.pieces import resolve_tokenizer_path
from airshed.llm.token_counts import with_token_count

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Spark config key for the secret used to derive surrogates. The default is for demos only.
SURROGATE_SECRET_CONF = "spark.airshed.surrogateSecret"
_DEMO_SECRET = "for trials only"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, with columns ``doc_id``, ``text`` and ``source``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the HMAC key configured under ``SURROGATE_SECRET_CONF``, or the demo key if unset."""
    return spark.conf.get(SURROGATE_SECRET_CONF, _DEMO_SECRET).encode()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 0.9 Jaccard similarity of 3-word shingles."""
    return jaccard.jaccard_join(read_documents(spark, data_dir), width=3, threshold=0.9)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy verdicts."""
    verdicts = quality.apply_policy(
        quality.build_rule_ledger(read_documents(spark, data_dir))
    )
    verdicts = verdicts.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(col("failures"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return verdicts.select(
        *leading_cols, *(name for name in verdicts.columns if name not in leading_cols)
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words recovered by removing each rule from each policy."""
    return quality.compute_rule_ablations(
        quality.build_rule_ledger(read_documents(spark, data_dir))
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, and the replacement count."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pii.replace_personal_data(docs, get_surrogate_key(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return substrings.remove_duplicate_substrings(
        read_documents(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(ENCODING_TOKENIZER)
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counted = with_token_count(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    verdicts = urls.apply_url_rules(pages, urls.build_index(rules))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string")) % _FOLDS == 0
    model = toxicity.train_toxicity(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS
    )
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )
