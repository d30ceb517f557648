"""Finding credentials in text, confirmed by their structure where they have one.

Assignments such as ``password = ...``, access key ids and long hex strings are
reported by their pattern. Base64 and hex strings are also decoded, and what
they hold is parsed: signed tokens by their JSON header, private keys by the
nested lengths of their DER or OpenSSH encoding, and encoded text by looking for
further credentials of all kinds in it. Only strings that parse are reported as such.
"""

from __future__ import annotations

import base64
import binascii
import itertools
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: In the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("signed_token", "private_key", "encoded_secret")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: In quoted strings, as in JSON, line breaks and slashes may stand after backslashes.
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]+|\\+[nr/])++)-----END \1-----")
_BREAK = re.compile(r"\\+[nr]|[\\\s]+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}")
#: Base64 as command-line tools wrap it: long lines and a last one of any length.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]+={0,2}")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,}(?![0-9A-Fa-f])")

Span = tuple[int, int, str]


def _decode64(text: str) -> bytes | None:
    """Bytes of standard or URL-safe base64, padded or not; None if it is neither."""
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _json_object(segment: str) -> dict | None:
    try:
        value = json.loads(_decode64(segment) or b"")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and values that fill `data` exactly; None if their lengths do not add up."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: an OpenSSH container, or DER in one of its four layouts."""
    if data.startswith(b"openssh-key-v1\0"):
        at = len(b"openssh-key-v1\0")
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            size = int.from_bytes(data[at : at + 4], "big")
            if at + 4 + size > len(data):
                return False
            at += 4 + size
        return at + 4 <= len(data)
    if data[:1] != b"\x30":
        return False
    outer = _der_parts(data)
    fields = _der_parts(outer[0][1]) if outer and len(outer) == 1 else None
    if not fields or len(fields) < 2 or fields[0][0] != 0x02 or fields[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in fields]
    rsa = len(tags) >= 9 and set(tags[:9]) == {0x02}
    dsa = len(tags) == 6 and set(tags) == {0x02}
    wrapped = tags[1:3] == [0x30, 0x04]
    curve = tags[1] == 0x04 and fields[0][1] == b"\1"
    return rsa or dsa or wrapped or curve


def _pattern_spans(text: str) -> Iterator[Span]:
    for found in _ASSIGN.finditer(text):
        if found.end(2) - found.start(2) >= 12:
            yield (*found.span(), "assign")
    for found in _ACCESS.finditer(text):
        if found.end() - found.start() >= 18:
            yield (*found.span(), "access")
    for found in _HEX.finditer(text):
        yield (*found.span(), "hex")


def _holds_secret(data: bytes) -> bool:
    """Whether bytes are text with a credential of any kind in it."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return False
    return any(True for _ in itertools.chain(_pattern_spans(text), _confirmed_spans(text)))


def _confirmed_spans(text: str) -> Iterator[Span]:
    """Credentials that parse, also in text that is encoded, however often: each decoding leaves less of it."""
    if "eyJ" in text:
        for found in _SIGNED.finditer(text):
            head, body, _ = found.group().split(".")
            if "alg" in (_json_object(head) or {}) and _json_object(body) is not None:
                yield (*found.span(), "signed_token")
    if "PRIVATE KEY-----" in text:
        for found in _PEM.finditer(text):
            if is_private_key(_decode64(_BREAK.sub("", found[2])) or b""):
                yield (*found.span(), "private_key")
    for pattern, decode in ((_WRAPPED, lambda x: _decode64(_BREAK.sub("", x))), (_BASE64, _decode64), (_LONG_HEX, lambda x: bytes.fromhex(x[: len(x) // 2 * 2]))):
        for found in pattern.finditer(text):
            data = decode(found.group())
            if not data:
                continue
            if is_private_key(data):
                yield (*found.span(), "private_key")
            elif _holds_secret(data):
                yield (*found.span(), "encoded_secret")


def find_secrets(text: str | None) -> list[Span]:
    """(start, end, kind) of each credential, in code points with the end exclusive.

    Spans are ordered by start, then by the order of KINDS. Within a pattern
    kind they do not overlap; those of different kinds may. A missing text has none.
    """
    spans = {*_pattern_spans(text), *_confirmed_spans(text)} if text else set()
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and `secrets`, an array of (start, end, kind).

    Null and empty texts give an empty array, repeated rows are scanned each,
    and other columns are not read, whatever their names.
    """
    source = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["id", "secrets"])

    return source.mapInArrow(scan, f"id {kind}, secrets array<struct<start: bigint, end: bigint, kind: string>>").withColumnRenamed("id", id_col)
