"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the input table directory. Every stage but the
last preserves the input schema. Handling of null texts, null IDs and duplicate rows is defined by each stage's
operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tachoflow.llm.corpus import BENCHMARK, DOCUMENTS
from tachoflow.llm.decontamination import drop_contaminated
from tachoflow.llm.jobs import train_quality_classifier, build_training_chunks
from tachoflow.llm.line_dedup import drop_common_lines
from tachoflow.llm.packing import pack_chunks
from tachoflow.llm.quality import filter_by_quality
from tachoflow.llm.scratch import scratch_space
from tachoflow.llm.simhash import drop_near_duplicates
from tachoflow.session import new_workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return filter_by_quality(docs, train_quality_classifier(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. Documents with no remaining lines are kept with empty text."""
    return drop_common_lines(docs, counted=False)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning chunks with their token IDs and sequence positions."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet for the next.

    Args:
        output: a new directory for the packed chunks; defaults to one under `spark.checkpoint.dir`.
    """
    output = output or new_workspace(spark, "packed-corpus")
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with scratch_space(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        packing_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)
