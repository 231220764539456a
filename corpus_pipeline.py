"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.llm import (
    jaccard_join,
    mixing,
    packing,
    quality,
    queries,
    suffix_dedup,
)
from sponsorscope.llm.columns import materialize_and_clean_shuffle


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or matches no language profile."""
    return quality.drop_low_quality_documents(docs, quality.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id per cluster."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte spans that occur in an earlier document and recompute ``n_chars``. No rows are dropped."""
    return suffix_dedup.remove_repeated_spans(docs, width=50).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source toward its target. Duplicated rows keep their original id."""
    return mixing.mix_sources(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return their chunks with token ids and sequence positions."""
    return packing.pack_documents(docs, queries.training_vocabulary()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
