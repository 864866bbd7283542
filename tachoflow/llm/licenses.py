"""Detect license notices with ordered signature rules, using only native Spark expressions.

Each text is tokenized once, and a rule is only evaluated if its keyword is present. Overlapping detections
are then resolved so that, for example, "GNU Lesser General Public License" does not also count as the GPL.
"""

import json
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tachoflow.llm.corpus import lower_ascii, text_or_empty
from tachoflow.operators.ingest import with_column_computed_once

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
DOCUMENT_KEY = ["doc_id", "text_hash"]


class Signature(NamedTuple):
    """A detection rule. `pattern` matches whole lowercase, space-separated words that include the ASCII `keyword`."""

    priority: int
    label: str
    keyword: str
    pattern: str


def built_in_signatures() -> list[Signature]:
    """Load the signature rules bundled with the library, in file order."""
    lines = (
        (resources.files(__package__) / "license_signatures.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = (
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    )
    return [Signature(int(priority), *rest) for priority, *rest in rows]


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Detect the license notices in each document.

    A detection is suppressed if it overlaps one of higher priority or is contained in one of equal priority.
    Ties on span and priority go to the earlier rule. Null or empty text has no words and no detections.
    Rows are deduplicated on id and text; a null id is treated like any other id.

    Returns:
        `doc_id`; `n_words`; sorted `detections`, each with zero-based `first_word` and `last_word`, `label`,
        `priority`, `pattern` and `suppressed`; the sorted `labels` of unsuppressed detections; and `score`, the
        highest unsuppressed priority divided by the highest rule priority.
    """
    signatures = signatures or built_in_signatures()
    priorities = sorted({signature.priority for signature in signatures})
    matches = _detect_licenses(docs, signatures).repartition(*DOCUMENT_KEY).distinct()
    resolved = matches.withColumn("suppressed", _is_suppressed(priorities))

    detection = struct(
        "first_word", "last_word", "label", "priority", "pattern", "suppressed"
    )
    detections = array_sort(collect_list(when(col("label").isNotNull(), detection)))
    unsuppressed = F.filter("detections", lambda d: ~d["suppressed"])
    return (
        resolved.groupBy(*DOCUMENT_KEY, "n_words")
        .agg(detections.alias("detections"))
        .select(
            "doc_id",
            "n_words",
            "detections",
            array_sort(array_distinct(unsuppressed["label"])).alias("labels"),
            (zeroifnull(array_max(unsuppressed["priority"])) / priorities[-1]).alias(
                "score"
            ),
        )
    )


def _detect_licenses(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return one row per match, or a row with null match fields if a document has none. Text is never shuffled."""
    rules_schema = "array<struct<rank: int, priority: int, label: string, keyword: string, pattern: string>>"
    rules = [
        {"rank": rank, **signature._asdict()}
        for rank, signature in enumerate(signatures)
    ]
    rules = from_json(lit(json.dumps(rules)), rules_schema)

    # Unicode lowercasing is faster than ASCII-only. It preserves word boundaries and can only add keyword matches.
    texts = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    rows = with_column_computed_once(
        texts, "words", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    )
    rows = with_column_computed_once(
        rows, "keywords", array_intersect("words", array_distinct(rules["keyword"]))
    )
    has_keyword = size("keywords") > 0
    normalized_text = trim(
        regexp_replace(lower_ascii(col("text")), f"[{SEPARATORS}]+", " ")
    )
    rows = with_column_computed_once(rows, "spaced", when(has_keyword, normalized_text))

    def matches_rule(rule: Column) -> Column:
        return array_contains("keywords", rule["keyword"]) & regexp_like(
            "spaced", rule["pattern"]
        )

    matches = when(
        has_keyword, flatten(transform(F.filter(rules, matches_rule), _find_matches))
    )
    return rows.select(
        *DOCUMENT_KEY,
        size("words").cast("long").alias("n_words"),
        inline_outer(matches),
    )


def _find_matches(rule: Column) -> Column:
    """Return all matches of a rule in `spaced`. Each match is wrapped in markers to recover its word offsets."""

    def with_span(first_word: Column, last_word: Column) -> Column:
        return rule.withField("first_word", first_word).withField(
            "last_word", last_word
        )

    def extract_spans(words: Column) -> Column:
        starts = array_compact(
            transform(words, lambda word, idx: when(word.startswith("<"), idx))
        )
        ends = array_compact(
            transform(words, lambda word, idx: when(word.endswith(">"), idx))
        )
        return zip_with(starts, ends, with_span)

    whole_word_pattern = concat(lit("(?<![^ ])(?:"), rule["pattern"], lit(")(?![^ ])"))
    marked_words = split(regexp_replace("spaced", whole_word_pattern, lit("<$0>")), " ")
    return flatten(transform(array(marked_words), extract_spans))


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag suppressed detections using forward and backward windows that track span bounds per priority."""
    first_word = col("first_word")
    last_word = col("last_word")
    priority = col("priority")
    base_window = Window.partitionBy(*DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = base_window.orderBy(first_word, last_word.desc(), "rank")
    following = base_window.orderBy(first_word.desc(), last_word, desc("rank"))

    def is_suppressed_at(level: int) -> Column:
        return (
            (F.max(when(priority == level, last_word)).over(preceding) >= last_word)
            | (F.max(when(priority > level, last_word)).over(preceding) >= first_word)
            | (F.min(when(priority > level, first_word)).over(following) <= last_word)
        )

    return coalesce(
        *[when(priority == level, is_suppressed_at(level)) for level in priorities],
        lit(False),
    )
