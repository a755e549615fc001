"""Candidate detection and feature extraction for secret scanning. Runs on executors."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import pairwise, product
from typing import NamedTuple

# Words that are common in placeholders and identifiers but unlikely in random keys.
COMMON_WORDS = frozenset("""
    abstract access account adapter admin api application array auth base bean buffer build cache
    change class client code config connection context controller convert create data database
    decode default demo dummy element encode enter env environ error event example factory fake
    field file foo format from get handler here hidden http index input insert instance item json
    key list load local login manager message method model name none null number object option
    output parse pass password path placeholder project provider proxy query read redacted replace
    request required response result sample secret server service session set settings source
    stream string system table test text this time token type undefined update user utf value
    variable version with word write your
    """.split())

# Keywords in a candidate's context or path that indicate a real secret or a false positive.
_SECRET_WORDS = "passw|pwd|secret|token|key|credential|auth|bearer|private"
_HARMLESS_WORDS = (
    r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|public|\bid\b|_id\b"
)
_SAMPLE_WORDS = "example|sample|dummy|fake|placeholder|mock"
_PATH_PATTERNS = (
    f"test|spec|fixture|{_SAMPLE_WORDS}",
    r"\bdocs?\b|readme|\.md$",
    r"env|conf|secret",
)

# Tokens with a documented, provider-specific prefix.
_PROVIDER_TOKEN_PATTERNS = {
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{30,}|github_pat_\w{30,}",
    "gitlab_token": r"glpat-[\w-]{20,}",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}",
    "stripe_key": r"[sr]k_live_[A-Za-z0-9]{16,}",
    "google_api_key": r"AIza[\w-]{35}",
    "web_token": r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
}
_VALUE_PATTERN = r"""[^\s"'`,;]{6,}"""
_NAME_PATTERN = r"(?i:passw(?:or)?d|pwd|secret|token|key|credentials?)"

# Each pattern captures the candidate in a group named after its kind. When candidates overlap,
# the earlier pattern takes precedence.
_SEARCH_PATTERNS = [
    re.compile(regex, re.ASCII)
    for regex in (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+"
        r"(?P<private_key>[\w+/=]++(?:\s++[\w+/=]{16,}+)*+(?:\s++[\w+/=]++(?=\s++-----END))?)",
        r"(?<![\w-])(?:"
        + "|".join(
            f"(?P<{kind}>{pattern})"
            for kind, pattern in _PROVIDER_TOKEN_PATTERNS.items()
        )
        + r")\b",
        r"://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{4,256})@",
        rf"""{_NAME_PATTERN}["']?[ \t]{{0,4}}(?:=>|:=|[=:])[ \t]{{0,4}}["']?(?P<assigned>{_VALUE_PATTERN})""",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?![A-Z]?[a-z]++\b)(?P<long_token>[\w+/-]++={0,2})",
    )
]

# Java regex used as a prefilter: text that does not match it contains no candidates.
PREFILTER_PATTERN = r"[0-9=:_+/-]|[A-Z](?<=[A-Za-z][A-Z])"

_NEIGHBOUR_CHARS, _HASHED_WORDS = 40, 16
_CHAR_CLASSES = ("lower", "upper", "digit", "other")


class Candidate(NamedTuple):
    start: int
    end: int
    kind: str


def find_candidates(text: str) -> list[Candidate]:
    """Return the non-overlapping secret candidates in ``text``, sorted by position."""
    candidates, covered = [], bytearray(len(text))
    for pattern in _SEARCH_PATTERNS:
        for match in pattern.finditer(text):
            start, end = match.span(match.lastgroup)
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\1" * (end - start)
                candidates.append(Candidate(start, end, match.lastgroup))
    return sorted(candidates)


def extract_features(
    text: str, start: int, end: int, path: str | None, dictionary: Collection[str]
) -> list[float]:
    """Compute length, character transition, dictionary, token format, path and context features."""
    value = text[start:end]
    before = (
        text[max(start - _NEIGHBOUR_CHARS, 0) : start]
        .lower()
        .rstrip()
        .rpartition("\n")[2]
    )
    after = text[end : end + _NEIGHBOUR_CHARS].lower().partition("\n")[0]
    features = (
        len(value),
        *_transition_features(value),
        _dictionary_coverage(value.lower(), dictionary),
        any(
            re.fullmatch(pattern, value)
            for pattern in _PROVIDER_TOKEN_PATTERNS.values()
        ),
        *(bool(re.search(pattern, (path or "").lower())) for pattern in _PATH_PATTERNS),
        *_context_features(before, after),
    )
    return list(map(float, features))


def _transition_features(value: str) -> Iterator[float]:
    """Yield character class transition rates, repeat/sequence rate, entropy and bracket count."""
    num_pairs = max(len(value) - 1, 1)
    transitions = Counter(pairwise(map(_char_class, value)))
    yield from (
        transitions[pair] / num_pairs for pair in product(_CHAR_CLASSES, repeat=2)
    )
    yield sum(count for (a, b), count in transitions.items() if a != b) / num_pairs
    yield sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(value)) / num_pairs
    yield -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    yield sum(map(value.count, "<>{}[]()"))


def _char_class(char: str) -> str:
    class_matches = (char.islower(), char.isupper(), char.isdigit(), True)
    return _CHAR_CLASSES[class_matches.index(True)]


def _dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """Return the fraction of ``value`` covered by 3- to 12-letter words (greedy longest match)."""
    covered = pos = 0
    while pos < len(value):
        substrings = (value[pos : pos + length] for length in range(12, 2, -1))
        length = len(
            next((substring for substring in substrings if substring in dictionary), "")
        )
        covered, pos = covered + length, pos + max(length, 1)
    return covered / max(len(value), 1)


def _context_features(before: str, after: str) -> Iterator[float]:
    prev_words = " ".join(re.findall(r"[\w-]+", before)[-2:])
    yield from (
        bool(re.search(pattern, prev_words))
        for pattern in (_SECRET_WORDS, _HARMLESS_WORDS)
    )
    yield bool(re.search(_SAMPLE_WORDS, f"{before} {after}"))
    yield before.rstrip("\"' ").endswith(("=", ":", ">"))
    yield after.startswith("@")
    hash_buckets = {
        zlib.crc32(word.encode()) % _HASHED_WORDS for word in prev_words.split()[-1:]
    }
    yield from (bucket in hash_buckets for bucket in range(_HASHED_WORDS))
