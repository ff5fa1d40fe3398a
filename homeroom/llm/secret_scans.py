"""Detection and redaction of credentials in text.

Three kinds are detected by regex alone: a value assigned to a sensitive name (``assign``), a cloud
``access`` key id, and a long ``hex`` string. All other kinds are reported only after their bytes
have been decoded and parsed: private keys, signed tokens, and ``encoded`` text containing a secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from homeroom.llm.batches import sanitize_text, apply_chunked_udf
from homeroom.llm.key_formats import (
    from_base64,
    from_hex,
    is_signed_jwt,
    detect_private_key_format,
)

# Maps each regex-detected kind to (pattern, capture group of the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

ARMORED_BLOCK_PATTERN = re.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]+)-----"
    r"(?P<headers>(?:\r?\n[A-Za-z-]+: (?:(?!-----)[^\r\n])*(?=\r?\n))*)"
    r"(?P<body>[A-Za-z0-9+/=\s\\]+)"
    r"-----END (?P=label)-----"
)
JWT_PATTERN = re.compile(r"(?<![\w-])e[wy][\w-]+\.[\w-]+\.[\w-]+", re.ASCII)
BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")

# Line breaks inside an armored block, including escaped ones in JSON or source-code strings.
LINE_BREAK_PATTERN = re.compile(r"\\+[rn]|[\s\\]")

# The trailing checksum of an OpenPGP block, and the header of a key encrypted with a block cipher.
ARMOR_CHECKSUM_PATTERN = re.compile(r"=[A-Za-z0-9+/]{4}$")
CIPHER_HEADER_PATTERN = re.compile(
    r"DEK-Info: [\w-]+,([0-9A-Fa-f]{32}|[0-9A-Fa-f]{16})\b"
)

# Every secret contains one of these, so a single pass in native code rules out most texts.
PREFILTER_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|-----BEGIN|[A-Za-z0-9+/_-]{24}"
)

# Maximum number of nested base64 or hex layers to decode.
MAX_LAYERS = 4

SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)


class Span(NamedTuple):
    """A secret's kind and code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def secret_spans(text: Column | str, with_names: bool = False) -> Column:
    """Return an array with the ``kind``, ``start`` and ``end`` of each secret in the full text.

    Spans are sorted by start, then by kind in ``SECRET_PATTERNS`` order with the parsed kinds last.
    Spans of different kinds may overlap. Null or empty texts have no spans. An ``assign`` span
    covers only the value, unless ``with_names`` extends it back to the sensitive name.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_secrets_in_batch(texts, with_names), pa.list_(SPAN_ARROW_TYPE)
        )

    return apply_chunked_udf(
        scan_batch,
        sanitize_text(text),
        "array<struct<kind: string, start: int, end: int>>",
    )


def redact_secrets(text: Column | str, placeholder: str = "[REDACTED]") -> Column:
    """Replace each secret with ``placeholder``, merging overlapping spans. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secrets_in_batch(texts)
        redacted = [
            _redact_spans(text.as_py(), spans, placeholder)
            for text, spans in zip(texts, spans_by_row)
            if spans
        ]
        has_secret = pa.array([bool(spans) for spans in spans_by_row])
        return pc.replace_with_mask(texts, has_secret, pa.array(redacted, texts.type))

    return apply_chunked_udf(redact_batch, make_valid_utf8(text), "string")


def find_secrets(
    text: str, max_layers: int = MAX_LAYERS, with_names: bool = False
) -> list[Span]:
    """Return the secret spans in one text, decoding up to ``max_layers`` nested encodings."""
    spans = [
        *_find_pattern_spans(text, with_names),
        *_find_validated_spans(text, max_layers),
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_secrets_in_batch(
    texts: pa.Array, with_names: bool = False
) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(texts[row].as_py(), with_names=with_names) if is_candidate else []
        for row, is_candidate in enumerate(candidate_mask)
    ]


def _find_pattern_spans(text: str, with_names: bool) -> Iterator[Span]:
    for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Span(kind, *match.span(0 if with_names else group))


def _find_validated_spans(text: str, max_layers: int) -> list[Span]:
    """Return spans of validated candidates, masking each so its parts are not reported again."""
    classifiers = {
        ARMORED_BLOCK_PATTERN: _classify_armored_block,
        JWT_PATTERN: lambda match: "signed_token" if is_signed_jwt(match[0]) else None,
        BASE64_PATTERN: lambda match: (
            _classify_encoded_run(match[0], max_layers) if max_layers else None
        ),
    }
    spans = []

    def validate_and_mask(match: re.Match) -> str:
        kind = classifiers[match.re](match)
        if kind is None:
            return match[0]
        spans.append(Span(kind, *match.span()))
        return " " * len(match[0])

    for pattern in classifiers:
        text = pattern.sub(validate_and_mask, text)
    return spans


def _classify_armored_block(block: re.Match) -> str | None:
    data = from_base64(
        ARMOR_CHECKSUM_PATTERN.sub("", LINE_BREAK_PATTERN.sub("", block["body"]))
    )
    cipher_header = CIPHER_HEADER_PATTERN.search(block["headers"])
    if cipher_header is None:
        return detect_private_key_format(data)
    # Ciphertext can only be validated by length: a multiple of the block size (the IV length).
    return (
        "encrypted_key"
        if data and len(data) % len(from_hex(cipher_header[1])) == 0
        else None
    )


def _classify_encoded_run(encoded: str, max_layers: int) -> str | None:
    data = from_hex(encoded) or from_base64(encoded)
    if kind := detect_private_key_format(data):
        return kind
    try:
        nested_spans = find_secrets(data.decode(), max_layers - 1)
    except UnicodeDecodeError:
        return None
    return "encoded" if any(span.kind != "hex" for span in nested_spans) else None


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, offset = [], 0
    for span in spans:
        if span.start >= offset:
            segments.append(text[offset : span.start])
        offset = max(offset, span.end)
    return placeholder.join([*segments, text[offset:]])
