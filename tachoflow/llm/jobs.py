"""Jobs that run each operator on a full table with production settings, given a session and a data directory.

Where a job's result, or a subset of its columns, can be expressed in SQL, a `.sql` file next to this module
holds the equivalent DuckDB query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tachoflow.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    is_held_out,
    text_or_empty,
)
from tachoflow.llm.decontamination import find_overlaps
from tachoflow.llm.encoders import resolve_tokenizer_path
from tachoflow.llm.graph_search import search_graph
from tachoflow.llm.licenses import scan_licenses
from tachoflow.llm.line_dedup import drop_common_lines
from tachoflow.llm.lm_scores import score_texts
from tachoflow.llm.neighbour_graph import build_graph
from tachoflow.llm.packing import tokenize_and_chunk, pack_chunks
from tachoflow.llm.quality import MIN_QUALITY_SCORE, fit_quality_rules, score_quality
from tachoflow.llm.rule_ensemble import RuleEnsemble
from tachoflow.llm.sharding import assign_shards
from tachoflow.llm.simhash import group_near_duplicates
from tachoflow.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

LM_FOLDS = 10
QUALITY_FOLDS = 5

QUERY_SAMPLE_INTERVAL = 20
NEIGHBOURS = 20

# Base names of the three most common licenses. Each is also a signature pattern.
BASE_PHRASES = ["mit license", "apache license", "general public license"]


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with over 512 tokens."""
    counts = count_tokens(
        DOCUMENTS.read(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a context tree on 90% of the documents and compute the log probability of every document."""
    return score_texts(DOCUMENTS.read(spark, data_dir), ~is_held_out(LM_FOLDS))


def train_quality_classifier(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the stored labels, holding out 20%."""
    labels = LABELS.read(spark, data_dir).where(~is_held_out(QUALITY_FOLDS))
    return fit_quality_rules(DOCUMENTS.read(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the quality threshold."""
    scored = score_quality(
        DOCUMENTS.read(spark, data_dir), train_quality_classifier(spark, data_dir)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), "score", predicted
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row count and list each document's position, size and checksum."""
    return assign_shards(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its detected licenses and report the positions of `BASE_PHRASES` matches."""
    base_detections = F.filter(
        "detections", lambda detection: detection["pattern"].isin(BASE_PHRASES)
    )
    return (
        scan_licenses(DOCUMENTS.read(spark, data_dir))
        .withColumn("base", base_detections)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").cast("long").alias("first_word"),
            array_max("base.first_word").cast("long").alias("last_word"),
            array_join(array_sort(array_distinct("base.label")), ",").alias(
                "base_labels"
            ),
            array_join(array_sort(array_union("base.label", "labels")), ",").alias(
                "labels"
            ),
            "score",
        )
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and report each document's line counts and the checksum of its remaining text."""
    deduplicated = drop_common_lines(DOCUMENTS.read(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain all or part of a benchmark item, with the position and size of the overlap."""
    return find_overlaps(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into chunks that each fit in a training sequence."""
    return tokenize_and_chunk(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and list each chunk's position and checksum."""
    chunks = build_training_chunks(DOCUMENTS.read(spark, data_dir), tokenizer_dir)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return search_graph(
        build_graph(vectors),
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NEIGHBOURS,
    )
