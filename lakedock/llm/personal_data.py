"""Detect personal data (PII) with weak supervision, using only DataFrame functions for text processing.

Permissive regexes propose candidate spans. Three labelers vote or abstain on each: a strict format check, a gazetteer
lookup, and the preceding context. Votes are aggregated over the corpus, expectation-maximisation estimates each
labeler's reliability per kind, and the resulting labels train a classifier. The classifier uses a span's shape, words
and context but not the votes, so it generalises to spans on which all labelers abstain.
Addresses and numbers that pass a base proposer's strict check are always reported, regardless of classifier score.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    exp,
    from_json,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakedock.llm import spans, weak_labels
from lakedock.session import Scratch, materialize
from lakedock.sources.readers import create_small_df

LABELERS = ("format", "gazetteer", "context")

# Prior probability that a candidate span of each kind is personal data. Key order determines the order in which
# a document's spans are listed.
BASE_RATES = {
    "email": 0.5,
    "ip": 0.5,
    "card": 0.5,
    "phone": 0.5,
    "national_id": 0.4,
    "name": 0.25,
}

# Default gazetteer. Personal entries: common top-level domains, two-digit card issuer prefixes, country calling
# codes and common given names. Non-personal entries: role mailboxes, private networks, and words that mark a
# capitalised word pair as the name of a place, organisation or other thing.
_PERSONAL_ENTRIES = {
    "email": "com org net edu gov io de fr es it nl uk ch at ca au br in jp",
    "card": "34 35 37 40 41 42 43 44 45 46 47 48 49 51 52 53 54 55 60 65",
    "phone": "1 7 31 33 34 39 41 43 44 49 52 55 61 81 86 91",
    "name": (
        "Ahmed Alice Ana Anna Carlos Carmen Claire David Elena Elizabeth Emma Fatima Hans James Jane Jean Jennifer "
        "John José Juan Julia Klaus Laura Linda Luis Maria Marie Mary Michael Mohammed Olivia Paul Peter Pierre Priya "
        "Robert Sarah Sophie Stefan Thomas Wei William"
    ),
}
_NON_PERSONAL_ENTRIES = {
    "email": "noreply no-reply info support sales admin postmaster webmaster",
    "ip": "0 10 127 192.168 255",
    "name": "Airport Avenue Bank Company Foundation Hotel Institute License Park River School Street University",
}

# Preceding words that mark a span as a non-personal identifier.
_NON_PERSONAL_CUES = (
    "version release build order invoice isbn sku serial ref section article"
)

# Number of feature hashing buckets, and the regularisation penalty on their weights.
_N_FEATURES, _PENALTY = 2**14, 0.2
_N_SPAN_WORD_FEATURES = 2

# Sample weight of an undecided span relative to a confidently labelled one. Its target is its kind's base rate.
_UNDECIDED_WEIGHT = 0.1


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), luhn_term), lit(0), lambda a, b: a + b
        )
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return spans.let(
        _extract_digits(value),
        lambda digits: length(digits).between(13, 19) & _passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _make_regex_check(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class SpanProposer:
    """Proposes matches of ``pattern`` as candidate spans of ``kind`` and configures their labelers.

    Attributes:
        check: Strict format validator, or None. If ``base`` is set, spans that pass it are always reported.
        personal: Regex that extracts the lookup key for the gazetteer's personal entries.
        impersonal: Regex that extracts the lookup key for the gazetteer's non-personal entries.
        cues: Context words that typically precede a span of this kind.
        needs: Cheap prefilter regex that must match every text in which ``pattern`` matches.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None
    cues: str
    needs: str
    personal: str = "(?!)"
    impersonal: str = "(?!)"
    base: bool = False

    def evidence(self, match: Column) -> Column:
        """Return a struct of the ``format`` and ``context`` votes and the gazetteer join keys."""
        value = match["value"]

        def is_preceded_by(words: str) -> Column:
            fillers = r"(?:(?:is|at|on|no|number|address|me|us)\b\W{1,3}){0,3}"
            return match["before"].rlike(
                rf"(?i)\b{_regex_alternation(words)}\b\W{{0,3}}{fillers}\z"
            )

        context_vote = (
            when(is_preceded_by(_NON_PERSONAL_CUES), -1)
            .when(is_preceded_by(self.cues), 1)
            .otherwise(0)
        )
        return struct(
            (
                lit(0)
                if self.check is None
                else when(self.check(value), 1).otherwise(-1)
            ).alias("format"),
            context_vote.alias("context"),
            lower(regexp_extract(value, self.personal, 0)).alias("personal"),
            lower(regexp_extract(value, self.impersonal, 0)).alias("impersonal"),
        )


def _hash_features(kind: Column, value: Column, prefix: Column) -> Column:
    """Hash a span's features per kind: first and last word, shape, and the two words and punctuation before it."""
    shape = regexp_replace(regexp_replace(value, r"\p{L}++", "a"), "[0-9]", "9")
    first_word = r"\p{L}++|[0-9]{1,3}+"
    last_word = r"(?<!\p{L})\p{L}++\z"
    span_words = (
        regexp_extract(lower(value), pattern, 0) for pattern in (first_word, last_word)
    )
    context = (
        regexp_extract(lower(prefix), r"(?U)(?:(\w++)\W++)?(\w++)(\W*+)\z", group)
        for group in (1, 2, 3)
    )
    features = enumerate([*span_words, shape, *context])
    return array(
        *(
            pmod(F.hash(kind, lit(index), feature), _N_FEATURES)
            for index, feature in features
        )
    )


def default_gazetteer(spark: SparkSession) -> DataFrame:
    """Return a small starter gazetteer with columns ``kind``, ``entry`` (case-insensitive) and ``is_personal``."""
    entries = {True: _PERSONAL_ENTRIES, False: _NON_PERSONAL_ENTRIES}
    rows = [
        (kind, entry, label)
        for label in entries
        for kind, words in entries[label].items()
        for entry in words.split()
    ]
    return create_small_df(
        spark, rows, "kind string, entry string, is_personal boolean"
    )


_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_EMAIL_OPTIONS = {
    "cues": "email e-mail mail contact write reach",
    "personal": r"\b\w++\z",
    "impersonal": r"\A[\w-]++",
}
_PHONE_CUES = "phone telephone tel mobile cell fax call dial"

# The possessive quantifiers and start-of-match assertions do not change what matches. They keep matching linear and
# prevent stack overflows on very long runs of letters or digits.
PROPOSERS = (
    SpanProposer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _make_regex_check("@"),
        needs="@",
        base=True,
        **_EMAIL_OPTIONS,
    ),
    SpanProposer(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)++",
        _make_regex_check(r"[A-Za-z]{2}\z"),
        needs=r"(?i)[\[(]at",
        **_EMAIL_OPTIONS,
    ),
    SpanProposer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _make_regex_check(
            rf"\A{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\.{_OCTET_PATTERN}\z"
        ),
        cues="ip host client server from",
        needs="[0-9]",
        impersonal=r"\A(?:192\.)?[0-9]++",
        base=True,
    ),
    SpanProposer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        _is_card,
        cues="card visa mastercard amex credit debit",
        needs="[0-9]",
        personal=r"\A[0-9]{2}(?=(?:[\x20-]?[0-9]){11,15}\z)",
        base=True,
    ),
    SpanProposer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        cues=_PHONE_CUES,
        needs="[0-9]",
        personal=r"[0-9]++",
        base=True,
    ),
    SpanProposer(
        "phone",
        r"(?<![\w+(.-])(?<![0-9)]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\x20.-]?[0-9])",
        _make_regex_check(r"\A\(?[2-9]"),
        cues=_PHONE_CUES,
        needs="[0-9]",
    ),
    SpanProposer(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _make_regex_check(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
        cues="ssn security id",
        needs="[0-9]",
    ),
    SpanProposer(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++\x20\p{Lu}\p{Ll}++(?!\x20\p{Lu}\p{Ll})",
        None,
        cues="mr mrs ms dr prof herr frau monsieur madame name dear signed",
        needs=r"\p{Ll}\x20\p{Lu}",
        personal=r"\A\p{L}++",
        impersonal=r"(?<=\x20)\p{L}++",
    ),
)


def proposals(text: Column) -> Column:
    """Return all candidate spans with their ``evidence``, ``features`` and a ``base`` (always reported) flag."""
    prefilters = sorted({proposer.needs for proposer in PROPOSERS})

    def find_candidates(proposer: SpanProposer, hits: Column) -> Column:
        matches = spans.find_matches(
            when(hits[prefilters.index(proposer.needs)], text), proposer.pattern
        )
        metadata = lit(proposer.kind).alias("kind"), lit(proposer.base).alias("base")
        return transform(
            matches,
            lambda m: struct(
                m.alias("at"), *metadata, proposer.evidence(m).alias("evidence")
            ),
        )

    def featurize(span: Column) -> Column:
        return struct(
            *(span["at"][name].alias(name) for name in ("start", "end")),
            *(span[name].alias(name) for name in ("kind", "evidence")),
            (span["base"] & (span["evidence"]["format"] > 0)).alias("base"),
            _hash_features(
                span["kind"], span["at"]["value"], span["at"]["before"]
            ).alias("features"),
        )

    return spans.let(
        array(*(text.rlike(pattern) for pattern in prefilters)),
        lambda hits: transform(
            concat(*(find_candidates(proposer, hits) for proposer in PROPOSERS)),
            featurize,
        ),
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities per kind, and logistic regression weights for the hashed features."""

    reliabilities: dict[str, dict[str, float]]
    weights: list[float]

    def accepted(self, candidates: Column, threshold: float = 0.6) -> Column:
        """Add a ``score`` and keep base spans and those that reach ``threshold``, sorted by kind and start."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")

        def score_span(span: Column) -> Column:
            order = array_position(lit(list(BASE_RATES)), span["kind"])
            base_rate = lit(list(BASE_RATES.values()))[order - 1]
            weight_sum = aggregate(
                span["features"], lit(0.0), lambda acc, feature: acc + weights[feature]
            )
            score = base_rate / (base_rate + (1 - base_rate) * exp(-weight_sum))
            fields = (
                span[name].alias(name) for name in ("start", "end", "kind", "base")
            )
            return struct(order.alias("order"), *fields, score.alias("score"))

        accepted_spans = F.filter(
            transform(candidates, score_span),
            lambda span: span["base"] | (span["score"] >= threshold),
        )
        return transform(
            sort_array(accepted_spans), lambda span: span.dropFields("order")
        )


def _count_vote_cases(proposals_df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Aggregate the proposals into distinct cases with columns ``kind``, ``votes``, ``features`` and ``count``."""
    cases = (
        proposals_df.select(inline("proposals"))
        .groupBy("kind", "evidence", "features")
        .count()
    )
    # Materialize both sides of the join so that adaptive query execution can split skewed join keys.
    cases = materialize(
        cases.select("kind", "evidence.*", "features", "count"), "cases"
    )
    entries = gazetteer.select("kind", lower("entry").alias("entry"), "is_personal")
    entries = materialize(entries.distinct(), "entries")
    for join_key, vote in (("personal", 1), ("impersonal", -1)):
        lookup_df = entries.filter(col("is_personal") == (vote > 0)).select(
            "kind", "entry", lit(vote)
        )
        cases = cases.join(
            lookup_df.toDF("kind", join_key, f"{join_key}_vote"),
            ["kind", join_key],
            "left",
        )
    votes = array(
        "format", coalesce("impersonal_vote", "personal_vote", lit(0)), "context"
    )
    return materialize(
        cases.select("kind", votes.alias("votes"), "features", "count"), "votes"
    )


def _fit_label_model(vote_counts: list) -> dict[str, np.ndarray]:
    """Estimate labeler reliabilities per kind from rows of ``kind``, ``votes`` and ``n_spans``."""

    def estimate(kind: str) -> np.ndarray:
        matrix = np.reshape(
            [[*row.votes, row.n_spans] for row in vote_counts if row.kind == kind],
            (-1, len(LABELERS) + 1),
        )
        return weak_labels.estimate_reliabilities(
            matrix[:, :-1], matrix[:, -1], BASE_RATES[kind]
        )

    return {kind: estimate(kind) for kind in BASE_RATES}


def _train_weights(sample: list, reliabilities: dict[str, np.ndarray]) -> np.ndarray:
    """Train the classifier weights, labelling each case by its vote posterior and weighting it by confidence.

    Shape and context features are fitted first, then the span's word features are fitted to the residual. In a joint
    fit, the word that a labeler voted on would fully explain the label, and nothing else would be learned.
    """
    if not sample:
        return np.zeros(_N_FEATURES)
    base_rates = np.array([BASE_RATES[case.kind] for case in sample])
    margins = np.array(
        [
            2 * weak_labels.posterior(np.array(c.votes), reliabilities[c.kind], 0.5) - 1
            for c in sample
        ]
    )
    is_decided = np.abs(margins) > _UNDECIDED_WEIGHT
    targets = np.where(is_decided, margins > 0, base_rates)
    weights = np.maximum(np.abs(margins), _UNDECIDED_WEIGHT)
    features = np.array([case.features for case in sample])
    offsets = weak_labels.log_odds(base_rates)
    word_features, context_features = np.split(
        features, [_N_SPAN_WORD_FEATURES], axis=1
    )
    context_coefs = weak_labels.fit_logistic(
        context_features, _N_FEATURES, targets, weights, offsets, _PENALTY
    )
    offsets = offsets + context_coefs[context_features].sum(axis=1)
    return context_coefs + weak_labels.fit_logistic(
        word_features, _N_FEATURES, targets, weights * is_decided, offsets, _PENALTY
    )


def fit_span_classifier(
    proposals_df: DataFrame,
    gazetteer: DataFrame | None = None,
    sample_size: int = 60_000,
) -> SpanClassifier:
    """Fit a classifier on the ``proposals`` column of ``proposals_df``.

    ``gazetteer`` may be of any size and has the same schema as ``default_gazetteer``. Reliabilities are estimated
    from all vote counts. The classifier is fitted on a hash-based sample of at most ``sample_size`` distinct cases,
    stratified to be roughly balanced across kinds.
    """
    spark = proposals_df.sparkSession
    with Scratch(spark):
        cases = _count_vote_cases(
            proposals_df, default_gazetteer(spark) if gazetteer is None else gazetteer
        )
        agg_exprs = F.sum("count").alias("n_spans"), count("*").alias("n_cases")
        vote_counts = sorted(cases.groupBy("kind", "votes").agg(*agg_exprs).collect())
        n_cases = lit(
            [
                float(sum(row.n_cases for row in vote_counts if row.kind == kind))
                for kind in BASE_RATES
            ]
        )
        stratum_size = n_cases[array_position(lit(list(BASE_RATES)), col("kind")) - 1]
        rank = pmod(xxhash64("kind", "votes", "features"), 2**40) / 2**40 * stratum_size
        sample_df = (
            cases.filter(rank < sample_size / len(BASE_RATES))
            .select("kind", "votes", "features")
            .distinct()
        )
        sample = sample_df.orderBy(rank).limit(sample_size).collect()
    reliabilities = _fit_label_model(vote_counts)
    labeler_reliabilities = {
        kind: dict(zip(LABELERS, values.tolist()))
        for kind, values in reliabilities.items()
    }
    return SpanClassifier(
        labeler_reliabilities, _train_weights(sample, reliabilities).round(4).tolist()
    )


def find_personal_data(
    docs: DataFrame, threshold: float = 0.6, gazetteer: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, using a classifier trained on ``docs``.

    Each span has ``start`` and ``end`` (in code points), ``kind``, ``base`` and ``score``. The threshold is
    inclusive, and spans of different kinds may overlap. Texts are scanned once. A null or empty text has no spans,
    and duplicate rows all contribute votes. If there are no votes at all, a span's score is its kind's base rate.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    proposals_df = materialize(
        docs.select("doc_id", proposals(col("text")).alias("proposals")), "proposals"
    )
    accepted = fit_span_classifier(proposals_df, gazetteer).accepted(
        col("proposals"), threshold
    )
    return proposals_df.select("doc_id", accepted.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    threshold: float = 0.6,
    placeholder: str = "[PERSONAL]",
    gazetteer: DataFrame | None = None,
) -> DataFrame:
    """Replace the spans of ``text`` that ``find_personal_data`` detects with ``placeholder``.

    All rows and other columns of ``docs`` are preserved.
    """
    candidates = proposals(col("text"))
    accepted = fit_span_classifier(
        docs.select(candidates.alias("proposals")), gazetteer
    ).accepted(candidates, threshold)
    return docs.withColumn(
        "text", spans.replace_spans(col("text"), accepted, placeholder)
    )
