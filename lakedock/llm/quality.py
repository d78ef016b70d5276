"""Filter out documents whose text statistics are outliers for their language and source.

Each text is mapped to a feature vector of transformed statistics. The minimum covariance determinant (MCD) gives a
robust estimate of each group's distribution, and documents with a large Mahalanobis distance are rejected.
The estimates are distributed aggregates over all documents, so there is no sampling and no task holds a whole source.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    to_json,
    when,
    zip_with,
)

from lakedock.llm import mcd
from lakedock.llm.corpus import text_or_empty
from lakedock.llm.words import Words, flatten_bytes, iter_chunks, is_blank
from lakedock.session import Scratch, materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_letters",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_N_FEATURES = 4


@dataclass(frozen=True)
class QualityRules:
    """Rejection thresholds and parameters for estimating each group's distribution.

    Attributes:
        min_words: shorter documents fail the base checks and are excluded from the estimates.
        max_repeat_percent: documents with a higher percentage of words in repeated n-grams also fail the base checks.
        quantile: the remaining documents are rejected above this distance quantile. It comes from a log-normal
            distribution fitted to the quartiles, which is robust to outliers in the tail. The cutoff is never
            lower than the one for normally distributed vectors.
        support: the fraction of a group assumed to be inliers.
        shrinkage: the fraction of the corpus-wide variances added to each group's variances.
        prior_documents: the weight, in documents, of the language-level estimate used as each source's prior. The
            prior dominates for much smaller sources, and the source's own estimate for much larger ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    quantile: float = 0.999
    support: float = 0.7
    shrinkage: float = 0.01
    prior_documents: float = 50


def _build_byte_classes() -> np.ndarray:
    """Flag whether each byte value starts a word character, a symbol, an uppercase A-Z or a possible letter."""
    byte = np.arange(256, dtype=np.uint8)
    is_upper = (byte >= ord("A")) & (byte <= ord("Z"))
    is_letter = is_upper | ((byte >= ord("a")) & (byte <= ord("z"))) | (byte >= 0xC3)
    return np.column_stack(
        [
            ~is_blank(byte) & (byte >> 6 != 2),
            np.isin(byte, list(_SYMBOLS)),
            is_upper,
            is_letter,
        ]
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_ids, starts = words.windows(_REPEAT_NGRAM_SIZE)
    word_ids = words.symbols().astype(np.int64)
    ngram_ids = text_ids
    for offset in range(_REPEAT_NGRAM_SIZE):
        ngram_ids = (
            pa.array(ngram_ids * len(words) + word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated].astype(np.int64)
    covered = np.zeros(len(words), bool)
    covered[starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return np.bincount(words.text_numbers()[covered], minlength=len(words.counts))


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, (data, offsets) = Words(texts), flatten_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    word_chars, n_symbols, n_upper, n_letters = (byte_counts @ _build_byte_classes()).T
    line_counts = [
        Counter(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_lines = np.array([counts.total() for counts in line_counts])
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - np.array([len(counts) for counts in line_counts]),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_upper": n_upper,
        "n_letters": n_letters,
    }


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the ``STATISTICS`` of each full text (all 0 for a null text).

    Words are separated by ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on LF
    and blank lines are ignored; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts
    words in a word trigram that occurs more than once. ``n_letters`` counts A-Z, a-z and code points from U+00C0 up.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            passthrough_cols = {
                name: chunk[name] for name in ("doc_id", "lang", "source")
            }
            yield pa.record_batch(
                {**passthrough_cols, **_compute_statistics(chunk["text"])}
            )

    group_cols = (col(name).cast("string") for name in ("lang", "source"))
    texts_df = docs.select(
        col("doc_id").cast("bigint"), *group_cols, text_or_empty().alias("text")
    )
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return texts_df.mapInArrow(
        compute_batch_statistics,
        f"doc_id long, lang string, source string, {stats_schema}",
    )


def _feature_vector() -> Column:
    """Build the features: log mean word length and the transformed symbol, uppercase and letter ratios."""

    # The Anscombe transform keeps a ratio's variance roughly independent of its value, even when the count is 0.
    def stabilized_ratio(count_col: str) -> Column:
        return asin(
            sqrt((least(count_col, "word_chars") + 3 / 8) / (col("word_chars") + 3 / 4))
        )

    log_word_length = log((col("word_chars") + 1) / (col("n_words") + 1))
    return array(
        log_word_length, *map(stabilized_ratio, ("n_symbols", "n_upper", "n_letters"))
    )


def _estimate_group_distributions(
    features_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return ``center`` and ``precision`` per ``group``, from a weighted mean of the group and language estimates."""
    points_df = materialize(
        features_df.select(
            explode(array("group", "language")).alias("group"), "vector"
        ),
        "points",
    )
    estimates = mcd.GroupedMcd(
        points_df, _N_FEATURES, rules.support, rules.shrinkage, prior_points=_N_FEATURES
    )
    estimates = materialize(
        estimates.reweighted().select("group", "n", "center", "scatter"), "estimates"
    )
    priors_df = estimates.select(
        col("group").alias("language"), struct("center", "scatter").alias("prior")
    )
    # Outliers are undetectable unless a group has more points than features, so such groups use only the prior.
    weight = greatest(col("n") - _N_FEATURES, lit(0)) / (
        col("n") + rules.prior_documents
    )
    posterior = {
        name: zip_with(
            name,
            f"prior.{name}",
            lambda estimate, prior: weight * estimate + (1 - weight) * prior,
        )
        for name in ("center", "scatter")
    }
    groups_df = (
        features_df.select("group", "language")
        .distinct()
        .join(estimates, "group")
        .join(priors_df, "language")
    )
    precision = mcd.invert_matrix("scatter", _N_FEATURES)["precision"].alias(
        "precision"
    )
    return groups_df.withColumns(posterior).select("group", "center", precision)


def _cutoff(points_df: DataFrame, distance: Column, quantile: float) -> float:
    gaussian_cutoff = mcd.chi_square_quantile(quantile, _N_FEATURES) ** 0.5
    (quartiles,) = points_df.agg(
        percentile_approx(log(distance), [0.25, 0.5, 0.75])
    ).first()
    if quartiles is None:
        return gaussian_cutoff
    sigma = (quartiles[2] - quartiles[0]) / (2 * NormalDist().inv_cdf(0.75))
    return max(
        gaussian_cutoff, math.exp(quartiles[1] + sigma * NormalDist().inv_cdf(quantile))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns, ``base_failed``, ``distance``, ``cutoff`` and ``kept`` per row.

    ``docs`` must have ``lang`` and ``source``; nulls in either are treated as a regular value. ``distance`` is null
    for documents that fail the base checks, including null and empty texts. Other documents are kept if their
    distance is at most ``cutoff``. Documents from one source with identical statistics count once in the estimates
    and get the same result. A document that is the only one in its language is compared against itself.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    n_words = col("n_words")
    distance = sqrt(mcd.squared_mahalanobis_distance(_N_FEATURES))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    stats_df = materialize(compute_text_statistics(docs), "statistics")
    features_df = stats_df.select(
        "*",
        base_failed.alias("base_failed"),
        to_json(array("lang", "source")).alias("group"),
        to_json(array("lang")).alias("language"),
        _feature_vector().alias("vector"),
    )
    with Scratch(docs.sparkSession) as scratch:
        # Deduplicate so that a heavily copied document cannot dominate the estimate and make the rest outliers.
        valid_df = materialize(
            features_df.filter(~base_failed)
            .select("group", "language", "vector")
            .distinct(),
            "sound",
        )
        distributions_df = scratch.keep(
            _estimate_group_distributions(valid_df, rules), "norms"
        )
        cutoff = _cutoff(
            valid_df.join(distributions_df, "group"), distance, rules.quantile
        )
    return (
        features_df.join(distributions_df, "group", "left")
        .withColumns({"distance": when(~base_failed, distance), "cutoff": lit(cutoff)})
        .select(*stats_df.columns, "base_failed", "distance", "cutoff")
        .withColumn("kept", coalesce(col("distance") <= cutoff, lit(False)))
    )
