"""Small synthetic test corpora. Many of the texts are deliberate edge cases."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row id words lines score shard slot hash key number block fingerprint n_tokens statistics".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ne",
        "ri",
        "mo",
        "sü",
        "ka",
        "lé",
        "do",
        "pi",
        "ver",
        "ung",
        "sh",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "İstanbul K ΟΔΟΣ Straße é 😀😀 漢字。かな x y \x00 z\x1f w"),
    (6, "it's  a <|endoftext|> test<|startoftext|>\n\n <|ENDOFTEXT|> 12,345.6 "),
    (7, generate_text(1, 60)),
    (8, generate_text(1, 60)),
    (9, generate_text(2, 30)),
    (9, generate_text(2, 30)),
    (None, generate_text(3, 20)),
    (-(2**62), "x" * 40_000),
    (2**63 - 1, "\n".join(generate_text(seed, 100) for seed in range(10, 310))),
]


def documents(
    spark: SparkSession, docs: Iterable[Doc], id_col: str = "doc_id"
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns that collide with internal column names."""
    docs = list(docs)
    columns = {id_col: pa.array([row[0] for row in docs], pa.int64())}
    columns["text"] = pa.array([row[1] for row in docs], pa.string())
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(docs), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )
