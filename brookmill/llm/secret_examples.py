"""Synthetic labelled findings to bootstrap the classifier until enough real findings have been triaged.

All values are randomly generated; none is or ever was a real credential.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator, Sequence
from random import Random

from brookmill.llm.secret_candidates import Finding, find_candidates, build_finding

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
# Credentials with a recognizable format, as (template, alphabet, length of each random part).
_SECRET_FORMATS = (
    ("AKIA{}", _UPPER_ALPHANUMERIC, 16),
    ("AKIA{}", _BASE32, 16),
    ("ASIA{}", _BASE32, 16),
    ("ghp_{}", _ALPHANUMERIC, 36),
    ("ghp_{}", _HEX, 36),
    ("xoxb-{}-{}", _ALPHANUMERIC, 18),
    ("AIza{}", _ALPHANUMERIC + "_-", 35),
    ("sk_live_{}", _ALPHANUMERIC, 24),
    ("sk-{}", _ALPHANUMERIC, 48),
    ("eyJ{}.eyJ{}.{}", _ALPHANUMERIC + "_-", 40),
    (
        "-----BEGIN RSA PRIVATE KEY-----\n{}\n{}\n{}\n-----END RSA PRIVATE KEY-----",
        _ALPHANUMERIC + "+/",
        64,
    ),
    (
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
        _ALPHANUMERIC + "+/",
        64,
    ),
)
_SECRET_KEYS = "token api_key apiKey secret client_secret password db_passwd auth_token secret_access_key".split()
_IDENTIFIER_KEYS = "sha256 md5 checksum digest commit revision request_id etag public_key token_hash".split()
_ASSIGNMENT_TEMPLATES = ('{} = "{}"', "{}={}", "{}: {}", '"{}": "{}",', "{} = '{}'")
_CREDENTIAL_TEMPLATES = ("Authorization: Bearer {}", "postgres://app:{}@db.invalid/app")
_PATHS = ".env config/settings.yml src/client.py deploy/run.sh README.md tests/test_login.py yarn.lock".split()


def generate_synthetic_findings(
    dictionary: Collection[str], count: int = 6000, seed: int = 0
) -> Iterator[tuple[Finding, bool]]:
    """Generate ``count`` synthetic lines and yield ``(finding, is_secret)`` for each candidate in them.

    Secrets are random strings in a known format or assigned to a credential-like key. False positives are checksums,
    ids, placeholders, and names or expressions built from the words in ``dictionary``.
    """
    rng, words = Random(seed), sorted(dictionary)
    for _ in range(count):
        is_secret = rng.random() < 0.5
        line = (
            _generate_secret_line(rng, words)
            if is_secret
            else _generate_benign_line(rng, words)
        )
        before, after = (
            rng.choices(words, k=rng.choice((0, 0, 3, 9))) for _ in range(2)
        )
        text, path = " ".join([*before, line, *after]), rng.choice(
            (None, rng.choice(_PATHS))
        )
        yield from (
            (build_finding(text, candidate, path), is_secret)
            for candidate in find_candidates(text)
        )


def _generate_secret_line(rng: Random, words: Sequence[str]) -> str:
    template, alphabet, length = rng.choice(_SECRET_FORMATS)
    if rng.random() < 0.2:
        # Random keys sometimes contain no digits, so the model must not learn to treat those as ordinary words.
        alphabet = "".join(filter(str.isalpha, alphabet))
    formatted_secret = template.format(
        *(_random_string(rng, alphabet, length) for _ in range(3))
    )
    random_password = _random_string(rng, _ALPHANUMERIC + "!#%*", rng.randint(10, 20))
    word_password = (
        rng.choice(words).title()
        + _random_string(rng, string.digits, 4)
        + rng.choice("!#%")
    )
    credential_line = _format_as_credential(
        rng,
        rng.choice(
            (
                formatted_secret,
                random_password,
                word_password,
                *(_random_opaque_token(rng) for _ in range(4)),
            )
        ),
    )
    return rng.choice((formatted_secret, credential_line, credential_line))


def _generate_benign_line(rng: Random, words: Sequence[str]) -> str:
    template, alphabet, length = rng.choice(_SECRET_FORMATS)
    parts = rng.choices(words, k=rng.randint(1, 4))
    name = "_".join(parts)
    filler = rng.choice(
        ("X", "x", "0", "1234567890", "EXAMPLE", string.ascii_uppercase)
    )
    dummy_key = template.format(*[(filler * length)[:length]] * 3)
    example_key = template.format(
        *[_random_string(rng, alphabet, 9) + ("EXAMPLE" * length)[: length - 9]] * 3
    )
    placeholders = (
        f"your_{name}_here",
        f"<{name}>",
        f"${{{name.upper()}}}",
        f"{{{{{name}}}}}",
        "*" * 8,
        filler * 8,
    )
    expressions = (
        name,
        name.upper(),
        "".join(parts),
        f"self.{name}",
        f"get_{name}()",
        f"os.environ[{name}]",
    )
    identifier = rng.choice(("_", "-", "/", "")).join(
        [*rng.choices(words, k=4), str(rng.randint(1, 2030))]
    )
    return rng.choice(
        (
            rng.choice(
                (
                    dummy_key,
                    example_key,
                    _format_as_credential(rng, dummy_key),
                    template.partition("\n")[0],
                )
            ),
            _format_as_credential(rng, rng.choice(placeholders)),
            _format_as_credential(rng, rng.choice(expressions)),
            rng.choice((*_ASSIGNMENT_TEMPLATES, "{} {}")).format(
                rng.choice(_IDENTIFIER_KEYS), _random_opaque_token(rng)
            ),
            rng.choice((_random_opaque_token(rng), identifier, identifier.title())),
        )
    )


def _format_as_credential(rng: Random, value: str) -> str:
    key = rng.choice(_SECRET_KEYS)
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice((key, key, key.upper())), value
    )
    return (
        rng.choice(_CREDENTIAL_TEMPLATES).format(value)
        if rng.random() < 0.2
        else assignment
    )


def _random_opaque_token(rng: Random) -> str:
    """Generate a random token that could be either a secret or an identifier, depending on its context."""
    uuid = "-".join(_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12))
    alphabet = rng.choice(
        (
            _HEX,
            _HEX,
            _HEX.upper(),
            _UPPER_ALPHANUMERIC,
            _ALPHANUMERIC,
            _ALPHANUMERIC + "+/",
        )
    )
    return (
        uuid
        if rng.random() < 0.1
        else _random_string(rng, alphabet, rng.choice((16, 20, 24, 32, 40, 64)))
    )


def _random_string(rng: Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))
