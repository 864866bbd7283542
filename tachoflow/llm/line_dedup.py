"""Line-level deduplication: remove long boilerplate lines from all but one of the documents that share them."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from tachoflow.llm.corpus import (
    MIN_ID,
    nest_row,
    null_safe_id,
    lower_ascii,
    unnest_row,
    text_or_empty,
)
from tachoflow.llm.line_index import LineIndex
from tachoflow.llm.numbering import sample_range_bounds
from tachoflow.llm.scratch import scratch_space
from tachoflow.operators.ingest import with_column_computed_once
from tachoflow.operators.skew import skew_aware_join
from tachoflow.session import materialize

MIN_CHARS = 40
MIN_DOCS = 5
BATCHES = 4

TRIM_CHARS = " \t\n\v\f\r"
DOCUMENT_KEY = ["id", "text_hash"]


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
    counted: bool = True,
) -> DataFrame:
    """Remove common lines from `text` and update `n_chars` if that column exists.

    Text is split on line feeds; null or empty text counts as one empty line. The deduplication key is the line
    with ASCII whitespace trimmed and A-Z lowercased. A key is common if it has at least `min_chars` code points
    and occurs in at least `min_docs` documents. Of those, only the one with the largest `doc_id` keeps its lines.

    All rows are returned, and text with no dropped lines is unchanged, including nulls. Rows with the same id
    count as one document; a null id sorts first.

    Args:
        batches: the number of id ranges to index the documents in. Does not affect the result.
        counted: whether to add `n_lines` (before removal) and `n_dropped`, replacing columns of the same name.
    """
    with scratch_space(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.store(hash_lines(docs, min_chars))
        lower_bounds = sorted({MIN_ID, *sample_range_bounds(lines, col("id"), batches)})
        with LineIndex(
            docs.sparkSession, (scratch.folder / "index").path, min_docs
        ) as index:
            # Index in descending id order so that a line that is already common is never added to a new run.
            for start, end in reversed(list(pairwise([*lower_bounds, -MIN_ID]))):
                index.add(lines.where(col("id").between(start, end - 1)))
            return remove_lines(
                docs, lines, scratch.store(index.common_lines()), counted
            )


def hash_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, `line` number and 128-bit `hash` of each normalized line of at least `min_chars`."""
    texts = docs.select(
        null_safe_id().alias("id"),
        xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    keys = transform(split("text", "\n"), lambda line: btrim(line, lit(TRIM_CHARS)))
    lines = texts.select(*DOCUMENT_KEY, posexplode(keys).alias("line", "key")).where(
        length("key") >= min_chars
    )
    return lines.select(
        *DOCUMENT_KEY, "line", unhex(md5(lower_ascii(col("key")))).alias("hash")
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, common_lines: DataFrame, counted: bool = True
) -> DataFrame:
    """Rewrite documents as in `drop_common_lines`, given the `hash_lines` output and an index's common lines."""
    duplicate_lines = skew_aware_join(lines, common_lines, ["hash"], "inner").where(
        col("id") != col("keeper")
    )
    lines_to_drop = materialize(
        duplicate_lines.groupBy(*DOCUMENT_KEY).agg(collect_set("line").alias("dropped"))
    )

    rows = nest_row(
        docs, null_safe_id().alias("id"), xxhash64("text").alias("text_hash")
    ).join(lines_to_drop, DOCUMENT_KEY, "left")
    rows = with_column_computed_once(
        rows, "lines", split(coalesce("row.text", lit("")), "\n")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    rows = rows.withColumn(
        "shortened",
        array_join(transform(retained_indices, lambda idx: get("lines", idx)), "\n"),
    )
    updated_columns = {"text": coalesce("shortened", "row.text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = coalesce(length("shortened"), "row.n_chars")
    if counted:
        updated_columns["n_lines"] = size("lines").cast("long")
        updated_columns["n_dropped"] = zeroifnull(array_size("dropped")).cast("long")
    return unnest_row(rows, **updated_columns)
