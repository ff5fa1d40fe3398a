"""Validate the structure of private keys and signed tokens to rule out false positives."""

from __future__ import annotations

import base64
import json

# ASN.1 DER tags, and the bit that marks a constructed (nested) value.
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20

# No key format nests deeper than this.
MAX_DER_DEPTH = 12

OPENSSH_MAGIC = b"openssh-key-v1\0"

# The OpenPGP secret key packet type and its valid versions.
PGP_SECRET_KEY = 5
PGP_VERSIONS = (b"\3", b"\4", b"\5", b"\6")

# Valid signature lengths in bytes for each JSON Web Signature algorithm.
RSA_SIZES = range(128, 2049)
SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "RS256": RSA_SIZES,
    "RS384": RSA_SIZES,
    "RS512": RSA_SIZES,
    "PS256": RSA_SIZES,
    "PS384": RSA_SIZES,
    "PS512": RSA_SIZES,
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if malformed."""
    normalized = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(
            normalized + "=" * (-len(normalized) % 4), validate=True
        )
    except ValueError:
        return b""


def from_hex(text: str) -> bytes:
    """Decode a hex string. Return empty bytes if malformed."""
    try:
        return bytes.fromhex(text)
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if ``data`` is a private key with no trailing bytes, else ``None``."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return _detect_openssh_format(data)
        return (
            _detect_openpgp_format(data)
            if data >= b"\x80"
            else _detect_der_format(data)
        )
    except ValueError:
        return None


def is_signed_jwt(token: str) -> bool:
    """Check a three-part token for a JSON header, a payload and a signature sized for ``alg``."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return bool(payload) and len(signature) in SIGNATURE_SIZES.get(algorithm, ())


def _detect_der_format(data: bytes) -> str | None:
    """Detect PKCS #1, SEC 1, DSA and PKCS #8 keys, excluding public keys and certificates."""
    [(tag, content)] = _parse_der_values(data)
    fields = _parse_der_values(content) if tag == SEQUENCE else []
    tags = [tag for tag, _ in fields]
    if tags == [SEQUENCE, OCTETS] and _is_password_scheme(fields[0][1]):
        return "encrypted_key"
    if tags[:1] != [INTEGER] or fields[0][1] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [INTEGER] * 9:
        modulus, _, _, p, q = (int.from_bytes(value, "big") for _, value in fields[1:6])
        return "rsa_key" if modulus == p * q > 0 else None
    if tags == [INTEGER] * 6:
        return "dsa_key"
    if tags[1:3] == [SEQUENCE, OCTETS] and _parse_der_tags(fields[1][1])[:1] == [
        OBJECT_ID
    ]:
        return "pkcs8_key"
    if tags[1:2] == [OCTETS] and 20 <= len(fields[1][1]) <= 72:
        return "ec_key"
    return None


def _is_password_scheme(algorithm: bytes) -> bool:
    return _parse_der_tags(algorithm) == [OBJECT_ID, SEQUENCE]


def _parse_der_tags(data: bytes) -> list[int]:
    return [tag for tag, _ in _parse_der_values(data)]


def _parse_der_values(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER into (tag, content) pairs. Raise ``ValueError`` on inconsistent nested lengths."""
    values, offset = [], 0
    while offset < len(data):
        tag, size = data[offset : offset + 2]
        offset += 2
        if size >= 0x80:
            length_size = size - 0x80
            size = int.from_bytes(data[offset : offset + length_size], "big")
            offset = offset + length_size
        content = data[offset : offset + size]
        offset = offset + size
        if offset > len(data) or depth > MAX_DER_DEPTH:
            raise ValueError("not DER")
        if tag & DER_CONSTRUCTED_BIT:
            _parse_der_values(content, depth + 1)
        values.append((tag, content))
    return values


def _detect_openpgp_format(data: bytes) -> str | None:
    """Detect an OpenPGP key: packets must span ``data`` exactly and start with a secret key."""
    packets, offset = [], 0
    while offset < len(data):
        header, length_byte = data[offset : offset + 2]
        if header < 0x80:
            return None
        if header < 0xC0:
            tag = header >> 2 & 0x0F
            length_start = offset + 1
            length_size = 1 << (header & 3)
            bias = 0
        elif length_byte < 0xC0:
            tag = header & 0x3F
            length_start = offset + 1
            length_size = 1
            bias = 0
        elif length_byte < 0xFF:
            tag = header & 0x3F
            length_start = offset + 1
            length_size = 2
            bias = 0xC0 - 0xC000
        else:
            tag = header & 0x3F
            length_start = offset + 2
            length_size = 4
            bias = 0
        body_start = length_start + length_size
        packets.append((tag, data[body_start : body_start + 1]))
        offset = (
            body_start + int.from_bytes(data[length_start:body_start], "big") + bias
        )
    tag, version = packets[0]
    is_secret_key = tag == PGP_SECRET_KEY and version in PGP_VERSIONS
    return "openpgp_key" if is_secret_key and offset == len(data) else None


def _detect_openssh_format(data: bytes) -> str | None:
    """Detect an OpenSSH key: three cipher/KDF strings, key count, public keys, private section."""

    def read_uint32(offset: int) -> int:
        if offset + 4 > len(data):
            raise ValueError("cut short")
        return int.from_bytes(data[offset : offset + 4], "big")

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + read_uint32(offset)
        return offset

    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    num_keys = read_uint32(offset)
    return (
        "openssh_key"
        if num_keys and skip_strings(offset + 4, num_keys + 1) == len(data)
        else None
    )
