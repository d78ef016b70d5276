"""Pure-Python reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import hashlib
import operator
import re
from collections import Counter
from itertools import combinations

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    candidates = (
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def remove_duplicate_spans(
    docs: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, remaining = set(), {}
    for doc_id in sorted(docs):
        tokens, removed = words(docs[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            ngram = " ".join(tokens[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining[doc_id] = [word for i, word in enumerate(tokens) if i not in removed]
    return remaining


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    shingles = (
        [
            b" ".join(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        ]
        if tokens
        else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(shingle, 42), "064b") for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes))
        or "0",
        2,
    )


def find_components(nodes: list, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: [node] for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger += smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(members) for node, members in components.items()}


def find_hamming_components(fingerprints: dict, max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return find_components(list(fingerprints), edges)


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def site_rule(url: str | None) -> tuple[str, str, str | None, str | None]:
    """Return the host, the path, and the name and action of the longest matching site rule."""
    actions = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        name
        for name in actions
        if f".{host}".endswith("." + name[: name.index("/")])
        and path.startswith(name[name.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, actions.get(rule)


def find_overlapping_words(
    text: str | None, item: str | None, window: int = 13, max_substitutions: int = 2
) -> set[int]:
    """Return the word positions in ``text`` covered by a window that matches ``item`` within the substitution limit."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_words) < window:
        window, max_substitutions = (
            len(item_words),
            len(item_words) * max_substitutions // window,
        )
    covered = set()
    for start in range(len(text_words) - window + 1):
        for item_start in range(len(item_words) - window + 1):
            if (
                sum(
                    a != b
                    for a, b in zip(
                        text_words[start : start + window], item_words[item_start:]
                    )
                )
                <= max_substitutions
            ):
                covered.update(range(start, start + window))
    return covered


def periodic_runs(sequence: list, min_length: int) -> list[tuple[int, int, int]]:
    """Return the start, length and period of each periodic run, by brute force over all periods and positions."""
    periods = {}
    for period in range(1, len(sequence) // 2 + 1):
        match_mask = bytes(map(operator.eq, sequence, sequence[period:]))
        for match in re.finditer(b"\x01+", match_mask):
            length = len(match.group()) + period
            if length >= max(min_length, 2 * period):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(sequence: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(sequence) if i not in dropped]
