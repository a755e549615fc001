"""Synthetic training data for the secret filter, for use until real triaged findings exist.

All values are randomly generated in publicly documented formats; none is a real credential.
"""

import string
import uuid
from random import Random

from pyspark.sql import DataFrame, SparkSession

from aerogrid.llm.secret_candidates import COMMON_WORDS
from aerogrid.session import create_local_dataframe

FINDINGS_SCHEMA = "text string, start int, end int, path string, is_secret boolean"

_HEX = "0123456789abcdef"
_ALNUM = string.ascii_letters + string.digits
_UPPER = string.ascii_uppercase + string.digits
_BASE64 = _ALNUM + "+/"
_WORDS = sorted(COMMON_WORDS)

# Provider token formats as (prefix, alphabet, length).
_TOKEN_FORMATS = (
    ("AKIA", _UPPER, 16),
    ("ghp_", _ALNUM, 36),
    ("glpat-", _ALNUM, 20),
    ("xoxb-", _ALNUM, 40),
    ("sk_live_", _ALNUM, 24),
    ("AIza", _ALNUM, 35),
)
_SECRET_NAMES = (
    "password passwd DB_PASSWORD secret client_secret api_key apiKey token key".split()
)
_HASH_NAMES = (
    "sha256 md5 checksum commit revision digest etag request_id public_key".split()
)
_PATHS = (
    "",
    "web",
    "crawl",
    "src/app.py",
    ".env",
    "config/prod.yml",
    "docs/use.md",
    "tests/a.py",
)


def generate_training_findings(
    spark: SparkSession, rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``rows`` findings in :data:`FINDINGS_SCHEMA`: half secrets, half false positives."""
    draw, findings = Random(seed), []
    for i in range(rows):
        is_secret = i % 2 == 0
        before, value, after = (
            _generate_secret if is_secret else _generate_false_positive
        )(draw)
        # Secrets can appear under any path, but false positives are more common in docs and tests.
        path = draw.choice(_PATHS if is_secret else _PATHS + _PATHS[-2:])
        before = _random_text(draw) + draw.choice(" \n") + before
        text = f"{before}{value}{after}{draw.choice(' \n')}{_random_text(draw)}"
        findings.append((text, len(before), len(before) + len(value), path, is_secret))
    return create_local_dataframe(spark, findings, FINDINGS_SCHEMA)


def _generate_secret(draw: Random) -> tuple[str, str, str]:
    prefix, alphabet, length = draw.choice(_TOKEN_FORMATS)
    provider_token = prefix + _random_string(draw, alphabet, length)
    alphabet = draw.choice(
        (_HEX, _HEX, _ALNUM, _ALNUM.lower(), _BASE64, _ALNUM + "!#$%&*")
    )
    key = _random_string(
        draw, alphabet, draw.choice((draw.randint(10, 24), 32, 40, 64))
    )
    jwt = ".".join(
        head + _random_string(draw, _ALNUM, 40) for head in ("eyJ", "eyJ", "")
    )
    pem_body = "\n".join(
        _random_string(draw, _BASE64, 64) for _ in range(draw.randint(1, 12))
    )
    return draw.choice(
        (
            ("", provider_token, ""),
            ("", provider_token, ""),
            _generate_assignment(draw, _SECRET_NAMES, provider_token),
            *[_generate_assignment(draw, _SECRET_NAMES, key)] * 4,
            (
                "Authorization: Bearer ",
                _random_string(draw, _ALNUM, draw.randint(24, 64)),
                "",
            ),
            (draw.choice(("", "Bearer ")), jwt, ""),
            (
                "postgres://app:",
                _random_string(draw, _ALNUM, draw.randint(8, 24)),
                "@db/main",
            ),
            ("-----BEGIN PRIVATE KEY-----\n", pem_body, "\n-----END PRIVATE KEY-----"),
        )
    )


def _generate_false_positive(draw: Random) -> tuple[str, str, str]:
    words = draw.sample(_WORDS, draw.randint(2, 3))
    identifier_words = draw.sample(_WORDS, 5)
    prefix, alphabet, length = draw.choice(_TOKEN_FORMATS)
    name = "_".join(words)
    placeholders = (
        name,
        "".join(words) + draw.choice(("", "1", "123")),
        f"your-{'-'.join(words)}-here",
        f"<{name}>",
        f"${{{name.upper()}}}",
        f"{words[0]}.{name}()",
        draw.choice("x*X0.") * draw.randint(6, 40),
        draw.choice((string.digits, string.ascii_lowercase))[: draw.randint(6, 20)],
        _random_string(draw, string.ascii_lowercase, draw.randint(6, 9)),
    )
    dummy_body = draw.choice(
        ("X" * length, _random_string(draw, alphabet, length - 7) + "EXAMPLE")
    )
    digest = _random_string(draw, _HEX, draw.choice((24, 32, 40, 64)))
    identifiers = (
        "".join(map(str.title, identifier_words)) + draw.choice(("", "2", "V8")),
        draw.choice("_-/").join(identifier_words) + draw.choice(("", "-2024", "/v2")),
        "_".join(identifier_words).upper(),
        _random_string(draw, "AEINORSTH", draw.randint(20, 32)),
        str(uuid.UUID(int=draw.getrandbits(128), version=4)),
        _random_string(draw, string.digits, draw.randint(20, 30)),
        digest,
    )
    return draw.choice(
        (
            *[_generate_assignment(draw, _SECRET_NAMES, draw.choice(placeholders))] * 3,
            *[("", draw.choice(identifiers), "")] * 3,
            ("", prefix + dummy_body, ""),
            _generate_assignment(draw, _SECRET_NAMES, prefix + dummy_body),
            _generate_assignment(draw, _HASH_NAMES, digest),
            (f"{draw.choice(_HASH_NAMES)} ", digest, ""),
            (
                "data:image/png;base64,",
                _random_string(draw, _BASE64, draw.randint(40, 600)),
                "",
            ),
            (
                "postgres://user:",
                draw.choice(("password", "secret", f"<{name}>")),
                "@host/db",
            ),
        )
    )


def _generate_assignment(
    draw: Random, names: list[str], value: str
) -> tuple[str, str, str]:
    quote = draw.choice(("", '"', "'"))
    return draw.choice(names) + draw.choice(("=", " = ", ": ")) + quote, value, quote


def _random_text(draw: Random) -> str:
    word_lengths = (draw.randint(2, 9) for _ in range(draw.randint(0, 6)))
    return " ".join(
        _random_string(draw, string.ascii_lowercase, length) for length in word_lengths
    )


def _random_string(draw: Random, alphabet: str, length: int) -> str:
    return "".join(draw.choices(alphabet, k=length))
