"""Queries that run the operators on full tables in a directory, reporting counts and digests instead of long texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
    when,
)

from lakedock.llm import spans
from lakedock.llm.alignment import align_tokens, count_links, with_link_support
from lakedock.llm.corpus import read_corpus_table
from lakedock.llm.decontamination import find_contamination
from lakedock.llm.language import fit_language_model, identify_languages
from lakedock.llm.neighbours import build_index
from lakedock.llm.packing import pack
from lakedock.llm.periodic_runs import collapse_runs
from lakedock.llm.personal_data import find_personal_data
from lakedock.llm.quality import evaluate_quality
from lakedock.llm.secret_scan import BASE_RULES, find_secrets
from lakedock.llm.simhash import find_near_duplicate_groups
from lakedock.llm.substrings import remove_repeated_substrings
from lakedock.llm.urls import (
    ALLOW,
    BLOCK,
    JUNK_RULES,
    UrlRule,
    apply_url_rules,
    create_rule_table,
)
from lakedock.llm.words import WORD_PATTERN
from lakedock.session import materialize

# Manually curated rules for sites and paths. They take precedence over the generic junk rules.
SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents")


def _words_digest() -> Column:
    return sha2(array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " "), 256)


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, all_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return each document's base span count per kind, a digest of its base spans, and a list of all its spans."""
    counts = (size("base") - size(array_remove("base.kind", kind)) for kind in kinds)
    return spans_df.select(
        "doc_id", base_spans.alias("base"), all_spans.alias("every")
    ).select(
        "doc_id",
        *(
            count.cast("bigint").alias(f"n_{kind}")
            for kind, count in zip(kinds, counts)
        ),
        sha2(spans.format_spans(col("base")), 256).alias("base_sha256"),
        spans.format_spans(col("every")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's contamination flag, leaked word count and overlaps (``item:start:end``, in words)."""
    contamination_df = find_contamination(
        _read_documents(spark, tables), read_corpus_table(spark, tables, "benchmark")
    )
    overlaps = transform(
        "overlaps", lambda overlap: overlap.withField("kind", overlap["item_id"])
    )
    n_words = aggregate(
        "overlaps",
        lit(0).cast("bigint"),
        lambda acc, overlap: acc + overlap["end"] - overlap["start"],
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        n_words.alias("n_leaked"),
        spans.format_spans(overlaps).alias("overlaps"),
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the secrets in each document, with counts and a digest of those matched by the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        find_secrets(_read_documents(spark, tables)), base_spans, col("secrets"), kinds
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document chunk with its sequence id (one chunk per sequence) and a checksum of its token ids."""
    return pack(_read_documents(spark, tables), keep_of_ids=crc32).select(
        "doc_id",
        "start",
        "length",
        col("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents ``held_out`` from training."""
    docs = _read_documents(spark, tables)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's count of words that repeat an earlier 20-word window, and a digest of the rest."""
    deduplicated_df = remove_repeated_substrings(
        _read_documents(spark, tables), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or ``junk_rule`` that determined it."""
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, tables, "pages"),
        create_rule_table(spark, [*SITE_RULES, *JUNK_RULES]),
    )
    is_site_rule = col("priority") == 0
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("junk_rule"),
    )


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the smallest id in its component (Hamming distance <= 4)."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, tables), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return the personal data in each document, with counts and a digest of the spans that pass the strict checks."""
    base_spans = F.filter("spans", lambda span: span["base"])
    spans_df = find_personal_data(_read_documents(spark, tables))
    return _build_span_report(
        spans_df, base_spans, col("spans"), ["email", "ip", "card", "phone"]
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's basic statistics, whether it is kept, and its distance from its group's center."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(_read_documents(spark, tables)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def run_summaries(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (first on ties), and digests of its runs and collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    longest_run = get(
        "runs", array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
    return (
        collapse_runs(docs, min_length=12)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
            _words_digest().alias("collapsed_sha256"),
        )
    )


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token alignment counts across two vocabularies, with a digest of its alignment groups."""
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    aligned_df = (
        align_tokens(_read_documents(spark, tables))
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    aligned_df = materialize(aligned_df, "aligned")
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return with_link_support(aligned_df, count_links(aligned_df)).select(
        "doc_id", *count_cols, "groups_sha256"
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Index all embeddings and return ten approximate nearest neighbours for each id that is a multiple of 100."""
    embeddings_df = read_corpus_table(spark, tables, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 100 == 0), k=10
    )
