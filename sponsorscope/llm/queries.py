"""``function(spark, data_dir)`` entry points that run the corpus operators on full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorscope.llm import (
    jaccard_join,
    mixing,
    packing,
    quality,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from sponsorscope.llm.columns import empty_if_null
from sponsorscope.llm.tokenization import Vocabulary, tokenizer_file
from sponsorscope.storage.scratch import materialize, scratch_path

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_rate=2.0)
TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the given columns of an input table, or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns or "*")


def training_vocabulary() -> Vocabulary:
    """Return the tokenizer vocabulary for training sequences, with id 1 as the end-of-document token."""
    return Vocabulary(tokenizer_file(TOKENIZER), end_id=1)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule and verdict. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    decisions_df = url_filter.with_url_rule(
        read(spark, data_dir, "pages", "page_id", "url"), "decision", rules_df
    )
    return decisions_df.select(
        "page_id",
        url_filter.url_host().alias("host"),
        url_filter.url_path().alias("path"),
        "decision.rule",
        F.coalesce("decision.verdict", F.lit("allow")).alias("verdict"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document removal counts and a digest of the rest."""
    spans_df = suffix_dedup.with_repeated_spans(
        read(spark, data_dir, "documents", "doc_id", "text"), "spans", width=50
    )
    text = empty_if_null("text")
    spans = F.col("spans")
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return spans_df.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.remaining_bytes(text, spans), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at a Jaccard threshold of 0.85 on four-word shingles."""
    groups_df = jaccard_join.jaccard_groups(
        read(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return groups_df.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels for a third of the ids from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    model = toxicity.fit_toxicity(
        toxicity.sample_labeled_texts(
            docs, read(spark, data_dir, "labels").filter(~held_out)
        )
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored_df = toxicity.with_toxicity(docs, "score", model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back with verification, and return each page's record metadata."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    records_df = warc.read_archives(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    index_df = materialize(records_df.drop("payload", "headers", "http_headers"))
    return warc.with_originals(
        index_df, "original", ["page_id", "payload_bytes"]
    ).select(
        "page_id",
        F.coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        F.col("error").isNull().alias("is_verified"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = packing.pack_documents(
        read(spark, data_dir, "documents"), training_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    copies_df = mixing.with_copies(
        read(spark, data_dir, "documents"), "share", MIX_CONFIG
    )
    return copies_df.withColumn("size", mixing.word_count()).selectExpr(
        "doc_id",
        "size",
        "share.source_size",
        "share.target",
        "size * share.copies AS taken",
        "source",
        "share.copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances from the corpus's nearest language profile, and its ``kept`` flag."""
    docs = read(spark, data_dir, "documents")
    assessment = quality.assess_quality(
        F.col("text"), quality.fit_language_profiles(docs)
    )
    return docs.select("doc_id", F.inline(F.array(assessment)))
