"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, folder)``, where ``folder`` contains the ``labels`` and
``benchmark`` tables, and processes the full output of the previous stage. All stages except the
last return rows of ``docs`` unchanged, including any extra columns. Null text is treated as empty,
rows without an id are neither deduplicated nor decontaminated, and empty input produces empty
output. See the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from rowferry.llm import decontamination, jaccard_join, mixing, quality, queries
from rowferry.runtime.scratch import ScratchDir, scratch_space


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train the quality filter and drop the documents it rejects."""
    return queries.train_quality_filter(
        quality.extract_features(docs), folder
    ).keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each cluster."""
    return jaccard_join.deduplicate_by_cluster(
        docs, jaccard_join.cluster_documents(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    leaks = decontamination.find_leaks(
        docs, queries.read_table(spark, folder, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target weight."""
    return queries.build_mix_plan(mixing.count_words(docs)).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return the location, length and checksum of each row in them."""
    return queries.round_trip_token_files(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each result as Parquet.

    A stage's temporary tables and intermediate input are deleted once its result is materialized.
    The token files remain under ``spark.checkpoint.dir``.
    """
    results_dir = ScratchDir.lasting(spark)
    *preprocessing_stages, (_, last_stage) = STAGES
    docs = queries.read_table(spark, folder, "documents")
    materialized_dfs = []
    for _, stage in preprocessing_stages:
        with scratch_space(spark):
            docs = results_dir.pin(stage(spark, docs, folder))
        results_dir.release(*materialized_dfs)
        materialized_dfs = [docs]
    summary_df = results_dir.pin(last_stage(spark, docs, folder))
    results_dir.release(*materialized_dfs)
    return summary_df
