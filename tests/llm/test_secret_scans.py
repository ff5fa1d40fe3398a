"""Tests for secret scanning. All credentials here are fake and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeroom.llm.key_formats import OPENSSH_MAGIC, detect_private_key_format
from homeroom.llm.queries import secret_findings
from homeroom.llm.secret_scans import (
    SECRET_PATTERNS,
    find_secrets,
    redact_secrets,
    secret_spans,
)
from tests.llm.corpora import documents, random_text, read_stored_rows, write_corpus


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content)
    return (
        bytes([tag])
        + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2))
        + content
    )


def integers(*values):
    return [
        encode_der(0x02, value.to_bytes(value.bit_length() // 8 + 1))
        for value in values
    ]


def encode_ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY"):
    lines = [
        f"-----BEGIN {label}-----",
        *textwrap.wrap(b64(data), 64),
        f"-----END {label}-----",
    ]
    return "\n".join(lines)


def token(header, signature_length):
    parts = [
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        b"\xfb" * signature_length,
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def kinds_and_texts(text):
    return [(span.kind, text[span.start : span.end]) for span in find_secrets(text)]


def confirmed_secrets(text):
    return [
        finding
        for finding in kinds_and_texts(text)
        if finding[0] not in SECRET_PATTERNS
    ]


P, Q = 2**521 - 1, 2**607 - 1
ALGORITHM = encode_der(0x30, encode_der(0x06, b"\x2a\x03"))
RSA = encode_der(0x30, *integers(0, P * Q, 65537, 5, P, Q, 6, 7, 8))
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(0x30, *integers(0, P, 3, 4, 5, 6)),
    "ec_key": encode_der(
        0x30,
        *integers(1),
        encode_der(0x04, b"\xee" * 32),
        encode_der(0xA0, encode_der(0x06, b"\x2a")),
    ),
    "pkcs8_key": encode_der(0x30, *integers(0), ALGORITHM, encode_der(0x04, RSA)),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, b"\x2a"), ALGORITHM),
        encode_der(0x04, b"\xee" * 48),
    ),
    "openpgp_key": b"\xc5\xc0\x08\x04" + b"\xee" * 199 + b"\xb4\x06nobody",
    "openssh_key": OPENSSH_MAGIC
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(b"\xee" * 51, b"\xdd" * 136),
}
AWS_ACCESS_KEY_ID = "AKIA" + "X7" * 8


@pytest.mark.parametrize("kind", KEYS)
def test_detects_private_keys_in_every_encoding(kind):
    key = KEYS[kind]
    for encoded in (
        encode_pem(key),
        encode_pem(key).replace("\n", "\\n"),
        b64(key),
        key.hex().upper(),
    ):
        assert confirmed_secrets(f"é😀 {encoded} done") == [(kind, encoded)]


@pytest.mark.parametrize("kind", KEYS)
def test_ignores_keys_with_inconsistent_lengths(kind):
    for malformed_key in (KEYS[kind][:-1], KEYS[kind] + b"\xee"):
        assert confirmed_secrets(encode_pem(malformed_key)) == []


def test_ascii_armor_allows_headers_and_checksum():
    pgp = encode_pem(KEYS["openpgp_key"], "PGP PRIVATE KEY BLOCK").replace(
        "\n-", "\n=AbCd\n-"
    )
    pgp = pgp.replace("-\n", "-\nComment: made-up\n\n")
    assert confirmed_secrets(pgp) == [("openpgp_key", pgp)]

    headers = f"-\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"
    complete, truncated = (
        encode_pem(b"\xee" * size).replace("-\n", headers) for size in (96, 95)
    )
    assert (
        confirmed_secrets(complete) == [("encrypted_key", complete)]
        and confirmed_secrets(truncated) == []
    )


def test_scans_many_unterminated_pem_blocks_in_one_pass():
    assert find_secrets("-----BEGIN KEY-----\nComment: none" * 50_000) == []


def test_ignores_public_keys_and_invalid_key_data():
    public_key = encode_der(0x30, ALGORITHM, encode_der(0x03, b"\xee" * 64))
    wrong_modulus = encode_der(0x30, *integers(0, P * Q + 2, 65537, 5, P, Q, 6, 7, 8))
    wrong_inner_length = encode_der(
        0x30, *integers(0), encode_der(0x30, b"\x06\x05\x2a"), encode_der(0x04, RSA)
    )
    for data in (
        public_key,
        wrong_modulus,
        wrong_inner_length,
        random.Random(1).randbytes(300),
    ):
        assert find_secrets(encode_pem(data)) == []


def test_jwt_algorithm_must_match_signature_length():
    valid_jwt = token({"alg": "HS256"}, 32)
    assert kinds_and_texts(f"Bearer {valid_jwt}.") == [("signed_token", valid_jwt)]
    for invalid_jwt in (
        token({"alg": "HS256"}, 31),
        token({"alg": "none"}, 32),
        token({"typ": 1}, 32),
    ):
        assert find_secrets(invalid_jwt) == []


def test_detects_secrets_in_nested_encodings():
    encoded = b64(
        b64(f"id {AWS_ACCESS_KEY_ID}".encode()).encode().hex().upper().encode()
    )
    assert kinds_and_texts(f"data: {encoded}") == [("encoded", encoded)]
    assert find_secrets(b64(b"a harmless sentence that is long enough")) == []


def test_pattern_matches_have_minimum_lengths_and_a_fixed_order():
    digits = "0a" * 12
    assert kinds_and_texts(f'API_key" = "{digits}') == [
        ("assign", digits),
        ("hex", digits),
    ]
    assert (
        find_secrets(
            f"token=short {digits[1:]} {AWS_ACCESS_KEY_ID[:-1]} toKen=longenough"
        )
        == []
    )
    assert find_secrets("secret:token:abcdefgh") == []


@given(
    st.binary(max_size=60),
    st.sampled_from([b"", b"\x30", b"\x95", RSA[:9], OPENSSH_MAGIC]),
)
def test_key_parser_does_not_raise_on_arbitrary_bytes(suffix, prefix):
    detect_private_key_format(prefix + suffix)


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = random_text(1, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"😀 token={'ab' * 12} x"),
        *[(4, f"{long_text} {AWS_ACCESS_KEY_ID}")] * 2,
    ]
    result_df = documents(spark, rows).select(
        "doc_id", secret_spans("text"), redact_secrets("text")
    )
    actual = {
        doc_id: (list(map(tuple, spans)), text)
        for doc_id, spans, text in result_df.collect()
    }
    assert actual == {
        1: ([], None),
        2: ([], ""),
        None: ([("assign", 8, 32), ("hex", 8, 32)], "😀 token=[REDACTED] x"),
        4: (
            [("access", len(long_text) + 1, len(long_text) + 21)],
            f"{long_text} [REDACTED]",
        ),
    }


def test_report_matches_reference_regexes(spark, network_dir, tmp_path):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    report = {row.doc_id: row for row in secret_findings(spark, network_dir).collect()}
    for doc in read_stored_rows(network_dir, "documents"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc["text"])
            if len(match[group]) >= min_length
        )
        expected_spans, row = (
            ",".join(text for *_, text in spans),
            report[doc["doc_id"]],
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (row.spans, row.n_assign + row.n_access + row.n_hex) == (
            expected_spans,
            len(spans),
        )
    assert any(row.spans for row in report.values())
    assert secret_findings(spark, write_corpus(tmp_path)).collect() == []


def test_report_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [(1, f"😀 Token = '{'ab' * 12}' secret=short"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = (
        secret_findings(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
    )
    assert findings_df.collect() == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in ("assign:2:35,hex:11:35", "")
    ]
