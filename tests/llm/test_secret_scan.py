"""All keys, tokens and passwords in this module are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
)
from wardbook.llm import queries, secret_scan
from wardbook.llm.key_formats import detect_private_key_format


def encode_der(tag: int, *contents: bytes) -> bytes:
    body = b"".join(contents)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, n.to_bytes(n.bit_length() // 8 + 1, "big")) for n in values
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4, "big") + string for string in strings)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def pem(data: bytes, line_ending: str = "\n") -> str:
    body = textwrap.wrap(b64(data), 64)
    lines = "-----BEGIN PRIVATE KEY-----", *body, "-----END PRIVATE KEY-----"
    return line_ending.join(lines)


def make_jwt(header, signature_bytes: int) -> str:
    parts = json.dumps(header).encode(), b'{"sub": "nobody"}', b"\xfb" * signature_bytes
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
ED25519 = encode_der(0x30, encode_der(6, bytes([43, 101, 112])))
PBES2 = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "pkcs1": encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 5, 5, 5)),
    "dsa": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4)),
    "pkcs8": encode_der(
        0x30, integers(0), ED25519, encode_der(4, encode_der(4, b"k" * 32))
    ),
    "sec1": encode_der(0x30, integers(1), encode_der(4, b"k" * 32)),
    "pkcs8_encrypted": encode_der(0x30, PBES2, encode_der(4, b"k" * 64)),
    "openssh": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", b"p" * 32), b"same" * 2 + b"k" * 64
    ),
}


def spans(spark, texts) -> list[list[tuple]]:
    findings = sorted(
        secret_scan.scan_secrets(make_documents_from_texts(spark, texts)).collect()
    )
    return [list(map(tuple, row.spans)) for row in findings]


def get_confirmed_spans(spark, texts) -> list[list[tuple]]:
    return [
        [span for span in doc_spans if span[-1]] for doc_spans in spans(spark, texts)
    ]


def test_keys_are_confirmed_in_every_format_and_encoding(spark):
    encoders = [
        pem,
        lambda key: pem(key, r"\n"),
        b64,
        bytes.hex,
        lambda key: key.hex().upper(),
    ]
    cases = [(name, encode(key)) for name, key in KEYS.items() for encode in encoders]
    expected = [[("private_key", 2, 2 + len(text), name)] for name, text in cases]
    assert (
        get_confirmed_spans(spark, [f"😀 {text} end" for _, text in cases]) == expected
    )


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_rejects_truncated_keys_and_trailing_bytes(key):
    assert not any(detect_private_key_format(key[:end]) for end in range(len(key)))
    assert not detect_private_key_format(key + b"\0")


def test_tokens_and_wrapped_secrets_are_confirmed(spark):
    token = make_jwt({"alg": "HS256"}, 32)
    texts = [
        token,
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
        b64(pem(KEYS["sec1"]).encode()),
    ]
    texts.append(b64(token.encode()).encode().hex())
    kinds = [("signed_token", "jws")] * 2 + [
        ("wrapped_secret", "sec1"),
        ("wrapped_secret", "jws"),
    ]
    assert get_confirmed_spans(spark, texts) == [
        [(k, 0, len(t), f)] for t, (k, f) in zip(texts, kinds)
    ]


def test_false_positives_are_not_confirmed(spark):
    rng = random.Random(10)
    public_key = encode_der(0x30, ED25519, encode_der(3, b"\0" + b"p" * 32))
    invalid_rsa_key = encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 5, 5, 5))
    texts = [pem(public_key), pem(invalid_rsa_key), pem(b"put your key here" * 4)]
    texts += [
        make_jwt({"alg": "HS256"}, 40),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ]
    texts += [b64(b"\x30" + rng.randbytes(90)) for _ in range(300)] + [
        "-----BEGIN A-----" * 20_000
    ]
    assert get_confirmed_spans(spark, texts) == [[]] * len(texts)


def test_pattern_findings_match_python_regex_scan(spark, tmp_path):
    rng = random.Random(11)
    parts = [
        "Token",
        "API_key",
        "apikey",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "é😀",
        "\n",
    ]
    parts += ["AKIA", "ABCDEFG", "0123abcd", "9" * 7, "passwd = '", "SECRET:"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)] + [None]
    make_documents_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?ai)({keywords})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (m.start(), kind, m.end())
            for kind, (pattern, group, min_length) in rules.items()
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= min_length
        ]
        serialized = ",".join(
            f"{k}:{start}:{end}"
            for start, k, end in sorted(matches, key=lambda span: span[0])
        )
        counts = [sum(span[1] == kind for span in matches) for kind in rules]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    long_text = rows[3][1]
    findings = secret_scan.scan_secrets(
        make_documents(spark, [*rows, (7, f"{long_text} {'ab' * 8}", "web")])
    ).collect()
    assert len(findings) == 12
    trailing_span = ("hex", len(long_text) + 1, len(long_text) + 17, None)
    assert [row for row in findings if row.spans] == [(7, [trailing_span])]
    assert secret_scan.scan_secrets(make_documents(spark, [])).isEmpty()
