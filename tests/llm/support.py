"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = {
    "en": "the ing an er on wh st ly ed",
    "de": "sch ung keit ü ei ver zu ge ch",
    "fr": "eau é ou oi ette que è ment ç",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc tie row block bit at words start end seed piece fingerprint leader stretches secrets spans proposals "
    "prediction score group vector n_words kept length ids host path token rank rule side place status"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00",
    "\ufeff😀\u00a0\u2028 É",
    "12 34",
    "a " * 30_000,
    "z" * 100_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = _SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[tuple]
) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or from rows with optional language and source."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return create_df(
        spark,
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, null IDs and labels, duplicate rows and IDs, and conflicting columns."""
    text = generate_text(random.Random(0), 80)
    rows = [
        (doc_id, edge_case_text, None, None)
        for doc_id, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, text),
        (None, None),
        (-(2**63), text[::-1]),
        (50, text.upper()),
        (50, text.upper()),
        (50, "other"),
    ]
    return with_conflicting_columns(documents(spark, rows))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return {row[0]: row[column] for row in df.collect()}


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD"))
