"""Allow or block URLs using any number of pattern rules.

Each rule is indexed by one token that every matching URL must contain, choosing the one that is rarest in the input.
Joining on tokens gives each URL a small set of candidate rules, and only those rules' regexes are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    when,
)

from lakedock.llm.corpus import null_safe_left_join
from lakedock.session import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]

# Added to every URL's tokens as the fallback join key for rules with no complete token.
_WILDCARD_TOKEN = ""


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``action`` to URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any text and ``^`` matches a token boundary, where a token is a run of ASCII
    letters and digits. Hosts ignore ASCII case; paths are case-sensitive. If several rules match, the highest
    ``priority`` wins, then the longest pattern, then block over allow, then the name that sorts last.
    """

    action: str
    host: str
    path: str = ""
    priority: int = 0


# Hostname keywords that indicate gambling, pill sales, adult content, spam or advertising.
UNWANTED_HOST_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "pills",
    "adult",
    "porn",
    "xxx",
    "spam",
    "ads",
    "adserver",
)

# Block those hosts, plus paths of pages without prose: logins, shopping carts and generated listings.
JUNK_RULES = (
    *(UrlRule(BLOCK, f"*^{word}^*", priority=-1) for word in UNWANTED_HOST_WORDS),
    *(
        UrlRule(BLOCK, "*", f"*/{page}^", priority=-1)
        for page in ("login", "signin", "cart", "checkout", "wp-admin")
    ),
)


def create_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Create a small rules DataFrame for ``apply_url_rules``. Read large rule sets from a table instead."""
    return spark.createDataFrame(
        map(astuple, rules), "action string, host string, path string, priority int"
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(host: Column, path: Column, token_regex: str) -> Column:
    """Return the distinct host tokens, path tokens (prefixed with ``/``) and ``_WILDCARD_TOKEN``."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(token_regex), 0) for part in (host, path)
    )
    prefixed_path_tokens = transform(path_tokens, lambda token: concat(lit("/"), token))
    return array_distinct(
        concat(host_tokens, prefixed_path_tokens, array(lit(_WILDCARD_TOKEN)))
    )


def _pattern_to_regex(start_anchor: str, pattern: Column, end_anchor: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(
        escaped, lit("^"), lit("(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))")
    )
    return concat(
        lit(f"(?s){start_anchor}"),
        regexp_replace(with_boundaries, r"\*+", ".*"),
        lit(end_anchor),
    )


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Return one row per rule and candidate index ``token``, with the rule's ``rank`` and host and path regexes."""
    valid_df = rules_df.filter(
        col("host").isNotNull() & col("action").isin(ALLOW, BLOCK)
    )
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(host, path)
    rank = struct(
        coalesce("priority", lit(0)).alias("priority"),
        length(rule_name).alias("length"),
        col("action").alias("action"),
        rule_name.alias("rule"),
    )
    # Skip tokens that may be partial: those next to a wildcard, or at the end of the path, which is a prefix match.
    complete_tokens = _extract_tokens(
        host, concat(path, lit("*")), r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
    )
    return valid_df.select(
        rank.alias("rank"),
        _pattern_to_regex(r"(?:\A|\.)", host, r"\z").alias("host_expression"),
        _pattern_to_regex(r"\A", path, "").alias("path_expression"),
        explode(complete_tokens).alias("token"),
    )


def _build_rule_index(rules_df: DataFrame, page_tokens_df: DataFrame) -> DataFrame:
    """Index each rule by its rarest token. Rules whose rarest token appears in no URL cannot match and are dropped."""
    frequencies_df = (
        page_tokens_df.filter(col("token") != _WILDCARD_TOKEN).groupBy("token").count()
    )
    frequency = when(col("token") == _WILDCARD_TOKEN, 2**63 - 1).otherwise(
        coalesce("count", lit(0))
    )
    return (
        _compile_rules(rules_df)
        .join(materialize(frequencies_df, "frequencies"), "token", "left")
        .groupBy("rank", "host_expression", "path_expression")
        .agg(F.min(struct(frequency.alias("rarity"), "token")).alias("rarest"))
        .filter(col("rarest.rarity") > 0)
        .select("rarest.token", "rank", "host_expression", "path_expression")
    )


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``priority`` and ``verdict`` for each row of ``pages_df``.

    ``pages_df`` has ``page_id`` and ``url``; ``rules_df`` has the ``UrlRule`` fields as columns. The host runs from
    the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path continues up to ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. ``rule`` is the winning rule's host and path. If no
    rule matches, including when ``rules_df`` is empty, ``rule`` is null and the verdict is ``default``.

    Rules with a null host or an unknown action are ignored, a null path is treated as empty and a null priority
    as 0, and duplicate rules count once. Page ids may be null or duplicated. Long URLs are not truncated, other
    columns are ignored, and empty input gives an empty result.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", _lower_ascii(host).alias("host"), path.alias("path")
    )
    page_tokens_df = urls_df.withColumn(
        "token", explode(_extract_tokens(col("host"), col("path"), "[A-Za-z0-9]+"))
    )
    is_match = regexp_like("host", col("host_expression")) & regexp_like(
        "path", col("path_expression")
    )
    with Scratch(pages_df.sparkSession) as scratch:
        # Materialize so Spark can broadcast a small index, or split skewed tokens when joining a large one.
        index_df = scratch.keep(
            _build_rule_index(rules_df, page_tokens_df), "url-index"
        )
    best_matches_df = (
        page_tokens_df.join(index_df, "token")
        .filter(is_match)
        .groupBy(*_PAGE_COLUMNS)
        .agg(F.max("rank").alias("rank"))
    )
    return null_safe_left_join(urls_df, best_matches_df, _PAGE_COLUMNS).select(
        *_PAGE_COLUMNS,
        "rank.rule",
        "rank.priority",
        coalesce("rank.action", lit(default)).alias("verdict"),
    )
