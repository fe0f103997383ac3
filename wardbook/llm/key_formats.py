"""Detect credentials by validating their decoded structure."""

from __future__ import annotations

import base64
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes for password-based encryption (PKCS #5, #12).
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes, keyed by the algorithm in the token header.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049, 64)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def is_signed_token(header: str, signature: str) -> bool:
    """Check that a compact JWS has a known signing algorithm and a matching signature length."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else ""
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(algorithm, ())


def detect_private_key_format(data: bytes) -> str | None:
    """Return the private key format, or None for other data such as public keys or certificates."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh" if _is_openssh_key(data[len(_OPENSSH_MAGIC) :]) else None
    outer_fields = _parse_der_fields(data)
    if [tag for tag, _ in outer_fields] != [_SEQUENCE]:
        return None
    fields = _parse_der_fields(outer_fields[0][1])
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    is_versioned = values[:1] in ([b"\0"], [b"\1"])
    if is_versioned and tags[:9] == [_INTEGER] * 9:
        modulus, _, _, p, q = (int.from_bytes(value, "big") for value in values[1:6])
        return "pkcs1" if min(modulus, p, q) > 1 and modulus % (p * q) == 0 else None
    if is_versioned and tags == [_INTEGER] * 6:
        p, q = (int.from_bytes(value, "big") for value in values[1:3])
        return "dsa" if p > q > 1 and (p - 1) % q == 0 else None
    if is_versioned and tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]:
        return (
            "pkcs8"
            if _parse_algorithm_oid(values[1]) and _parse_der_fields(values[2])
            else None
        )
    if tags[:2] == [_INTEGER, _OCTET_STRING] and values[0] == b"\1":
        return "sec1" if 20 <= len(values[1]) <= 72 else None
    if tags == [_SEQUENCE, _OCTET_STRING] and _parse_algorithm_oid(
        values[0]
    ).startswith(_PBE_OID_PREFIXES):
        return "pkcs8_encrypted"
    return None


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER (tag, content) pairs. Return an empty list unless they span ``data`` exactly."""
    fields, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            n_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + n_bytes], "big")
            offset = offset + n_bytes
            if length < 0x80:
                return []
        fields.append((tag, data[offset : offset + length]))
        offset += length
    return fields if offset == len(data) else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = _parse_der_fields(identifier)
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF, KDF options, key count of 1, public and private key."""
    (cipher, _, _), rest = _parse_ssh_strings(data, 3)
    if rest is None or rest[:4] != b"\0\0\0\1":
        return False
    (public, private), rest = _parse_ssh_strings(rest[4:], 2)
    (key_type,), key_data = _parse_ssh_strings(public, 1)
    # An unencrypted private section starts with two identical check integers.
    is_intact = len(private) >= 8 and (cipher != b"none" or private[:4] == private[4:8])
    return rest == b"" and bool(key_type and key_data) and is_intact


def _parse_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes | None]:
    """Parse ``count`` strings with four-byte length prefixes.

    Returns the strings and the remaining bytes. The remainder is None if ``data`` is truncated.
    """
    strings, offset = [], 0
    for _ in range(count):
        start = offset + 4
        offset = offset + 4 + int.from_bytes(data[offset : offset + 4], "big")
        strings.append(data[start:offset])
    return strings, data[offset:] if offset <= len(data) else None
