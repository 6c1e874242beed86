"""Five-stage pipeline that turns raw documents into token ids for a training mix.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from airshed.llm import bpe, jaccard, mixing, pii, quality, queries
from airshed.llm.pieces import resolve_tokenizer_path
from airshed.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the current quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts.

    No rows are dropped, and null texts stay null.
    """
    wrapped_df = docs.select("text", struct("*").alias("original"))
    replaced_df = pii.replace_personal_data(
        wrapped_df, queries.get_surrogate_key(spark)
    )
    updated_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(col("n_replaced") > 0, updated_row).otherwise(col("original"))
    return replaced_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet its source's target size.

    A document sampled twice yields two identical rows. Null is treated as a source of its own.
    """
    return mixing.mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_EPOCHS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, token count and decoded text; treat null as empty."""
    encoded_df = bpe.round_trip(
        docs, resolve_tokenizer_path(queries.ENCODING_TOKENIZER)
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
