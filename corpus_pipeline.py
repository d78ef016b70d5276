"""Pipeline from raw documents to training sequences: filter by language, deduplicate, decontaminate, redact and pack.

Each stage takes a Spark session, the previous stage's output and the tables directory. All stages except the last
preserve the input schema, including any extra columns. Texts are never truncated, and empty input produces
an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit

from lakedock.llm.corpus import read_corpus_table
from lakedock.llm.decontamination import decontaminate
from lakedock.llm.language import fit_language_model, filter_by_language_score
from lakedock.llm.packing import pack
from lakedock.llm.secret_scan import redact_secrets
from lakedock.llm.simhash import drop_near_duplicates
from lakedock.session import Scratch


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that cannot be identified as one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from model training,
    and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id from each group of near-duplicates.

    Exact duplicate rows are reduced to one. Null and empty texts form a single group, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept. Rows with a null or duplicate id are each evaluated on their own text.
    """
    return decontaminate(docs, read_corpus_table(spark, tables, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates, and null text stays null.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Split documents into token id sequences whose lengths are powers of two up to 2,048.

    All rows are packed, including duplicates. A null or empty text produces only the end-of-document token.
    """
    return pack(docs).withColumns(
        {"ids_crc32": crc32("ids"), "offset": lit(0).cast("bigint")}
    )


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet and retaining only the final output."""
    docs = read_corpus_table(spark, tables, "documents")
    with Scratch(spark) as pipeline_scope:
        for name, stage in STAGES:
            with Scratch(spark) as stage_scope:
                output_scope = pipeline_scope if stage is STAGES[-1][1] else stage_scope
                docs = output_scope.keep(stage(spark, docs, tables), name)
    return docs
