"""Detect credentials in documents with a trigram index, using only built-in DataFrame functions.

Each rule's regex is converted to a Boolean trigram query. The index returns candidate documents for that query,
and the regex runs only on those candidates. A rule with no required trigram falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from lakedock.llm import spans, trigrams
from lakedock.session import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a match counts if its capture ``group`` has at least ``min_length`` characters.

    ``pattern`` is a Java regex and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to names that suggest a secret, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of common keys and tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]++-----)?",
    ),
    SecretRule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer_token", r"(?i)\bbearer\x20+[A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"(?<=[a-z])://[^\s:/@]++:[^\s/@]{3,}+@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def _match_rule(rule: SecretRule, rule_id: int, text: Column) -> Column:
    matches = F.filter(
        spans.find_matches(text, rule.pattern, rule.group),
        lambda m: length(m["value"]) >= rule.min_length,
    )
    return transform(
        matches,
        lambda m: struct(
            m["start"].alias("start"),
            lit(rule_id).alias("rule"),
            m["end"].alias("end"),
            lit(rule.kind).alias("kind"),
        ),
    )


def _with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``secrets``."""
    if not rules:
        raise ValueError("A scan needs at least one rule")
    rule_cols = [f"rule_{rule_id}" for rule_id in range(len(rules))]
    queries = {
        name: trigrams.build_trigram_query(rule.pattern)
        for name, rule in zip(rule_cols, rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }

    rows_df = docs.select(struct("*").alias("row"), *trigrams.bitmap_position_columns())
    if indexed_queries:
        candidates_df = trigrams.search(
            trigrams.build_trigram_index(docs) if index is None else index,
            indexed_queries,
        )
        rows_df = rows_df.join(
            materialize(candidates_df.hint("rebalance"), "candidates"), "block", "left"
        )

    def text_if_candidate(name: str) -> Column:
        text = col("row.text")
        return (
            when(col(name).bitwiseAND(col("bit")) != 0, text)
            if name in indexed_queries
            else text
        )

    matches = concat(
        *(
            _match_rule(rule, rule_id, text_if_candidate(rule_cols[rule_id]))
            for rule_id, rule in enumerate(rules)
        )
    )
    secrets = transform(
        sort_array(matches),
        lambda s: struct(*(s[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return rows_df.select("row", secrets.alias("secrets"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` per row. Each secret has a ``kind``, and ``start`` and ``end`` in code points.

    Matches of one rule are leftmost and non-overlapping, but matches of different rules may overlap. They are
    sorted by start, then by rule. ``index`` is a persisted ``build_trigram_index`` result for these documents; by
    default, the postings the rules need are built on the fly. Null and empty texts have no secrets, and rows with
    a null or duplicate id are scanned independently.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    return _with_secrets(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each merged span of secrets with ``placeholder``, keeping all rows and columns. Null texts stay null."""
    redacted_text = spans.replace_spans(col("row.text"), col("secrets"), placeholder)
    return (
        _with_secrets(docs, rules, index)
        .select(col("row").withField("text", redacted_text).alias("row"))
        .select("row.*")
    )
