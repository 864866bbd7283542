"""Corpus table definitions and column expressions shared by all text operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType

from tachoflow.operators.skew import skew_aware_join
from tachoflow.schemas import make_schema
from tachoflow.sources.tables import StoredTable

DOCUMENTS = StoredTable(
    "documents",
    make_schema(
        doc_id=LongType(),
        text=StringType(),
        lang=StringType(),
        source=StringType(),
        n_chars=LongType(),
    ),
)
LABELS = StoredTable("labels", make_schema(doc_id=LongType(), quality=IntegerType()))
BENCHMARK = StoredTable("benchmark", make_schema(item_id=LongType(), text=StringType()))
EMBEDDINGS = StoredTable(
    "embeddings", make_schema(vec_id=LongType(), embedding=ArrayType(FloatType()))
)

MIN_ID = -(1 << 63)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def null_safe_id(col_name: str = "doc_id") -> Column:
    """Return an id column as a null-safe join and sort key. Nulls map to `MIN_ID`, so they sort first."""
    return coalesce(col(col_name).cast("long"), lit(MIN_ID))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def is_held_out(num_folds: int) -> Column:
    """Flag about one in `num_folds` documents as held out by hashing `doc_id`. Null ids are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == 0, lit(True)
    )


def nest_row(df: DataFrame, *helper_cols: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct to avoid name collisions with the helper columns selected beside it."""
    return df.select(struct("*").alias("row"), *helper_cols)


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing same-named columns in place."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            original_cols
            | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def split_documents(docs: DataFrame, doc_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into (matched, unmatched) by `doc_id`. Texts are not shuffled if `doc_ids` is small enough."""
    id_flags = doc_ids.select(
        null_safe_id().alias("id"), lit(True).alias("listed")
    ).distinct()
    flagged_docs = skew_aware_join(
        nest_row(docs, null_safe_id().alias("id")), id_flags, ["id"]
    )
    return unnest_row(flagged_docs.where("listed")), unnest_row(
        flagged_docs.where(col("listed").isNull())
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_ids` (a null-safe anti join)."""
    return split_documents(docs, excluded_ids)[1]
