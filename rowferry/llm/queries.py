"""Queries that run each corpus operator with production settings, given ``(spark, folder)``.

The folder contains the Parquet tables ``documents``, ``pages``, ``benchmark`` and ``labels``. Each
query scans its full input table and returns one row per document or page, with digests in place of
texts and payloads. Output files are written under ``spark.checkpoint.dir``.
"""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rowferry.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    substring_dedup,
    token_files,
    url_filter,
    warc,
)
from rowferry.llm.tokenizing import Vocabulary
from rowferry.runtime.files import HadoopPath
from rowferry.runtime.scratch import ScratchDir

CRAWL_TIME = datetime(2025, 11, 25, 2)

QUALITY_THRESHOLD = 0.3
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"

URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicate documents and mark the largest id in each group as kept."""
    marked = exact_dedup.mark_exact_duplicates(
        read_table(spark, folder, "documents"), keep="largest"
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched item count and best match."""
    docs = read_table(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return decontamination.mark_contaminated(docs.select("doc_id"), leaks)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files, normalise them and read each record back through the index."""
    normalized_dir = ScratchDir.lasting(spark).folder
    with ScratchDir.temporary(spark) as crawl_dir:
        pages = read_table(spark, folder, "pages")
        warc.write_archives(
            pages, crawl_dir.folder, collection="pages", fetched_at=CRAWL_TIME
        )
        warc.normalize_archives(spark, crawl_dir.folder, normalized_dir)
    return warc.read_records(warc.read_index(spark, normalized_dir)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences; report removals per document."""
    docs = read_table(spark, folder, "documents")
    docs_with_size = docs.selectExpr(
        "doc_id", "text", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )
    spans = substring_dedup.find_duplicate_spans(docs, min_bytes=100)
    return substring_dedup.remove_spans(docs_with_size, spans).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of 10+ characters seen in an earlier document; report removals per document."""
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, folder, "documents"), min_length=10
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    features_df = quality.extract_features(read_table(spark, folder, "documents"))
    predictions = train_quality_filter(features_df, folder).judge(features_df)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL verdict and matching rule. URLs that match no rule are allowed."""
    rules = url_filter.create_url_rules(spark, URL_RULES)
    classified = url_filter.classify_urls(read_table(spark, folder, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    return round_trip_token_files(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    clusters = jaccard_join.cluster_documents(read_table(spark, folder, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sizes = mixing.count_words(read_table(spark, folder, "documents"))
    copy_counts = build_mix_plan(sizes).with_copies(sizes)
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (HadoopPath.at(spark, folder) / f"{name}.parquet").pattern
    )


def train_quality_filter(features_df: DataFrame, folder: str) -> quality.QualityFilter:
    """Train a quality filter on the 80% of labels outside the holdout set."""
    labels = read_table(features_df.sparkSession, folder, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return quality.train_filter(features_df, labels, threshold=QUALITY_THRESHOLD)


def build_mix_plan(sizes: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, sampling each document at most twice."""
    weights = mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        sizes, weights, budget_share=BUDGET_SHARE, max_epochs=MAX_EPOCHS
    )


def round_trip_token_files(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and summarise their contents.

    Args:
        tokenizer_dir: The directory containing ``TOKENIZER_FILE``. Defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = ScratchDir.lasting(docs.sparkSession).folder
    vocabulary = Vocabulary.from_file(tokenizer_path, by_word=True)
    token_files.write_token_files(docs, output_dir, vocabulary, end_id=EOS_TOKEN_ID)
    tokens_df = token_files.read_token_files(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )
