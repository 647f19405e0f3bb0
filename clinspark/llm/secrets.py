"""Secrets in text: pattern matches, and longer credentials confirmed by their inner structure.

Base kinds are plain patterns. Structural kinds are reported only when the
candidate decodes and its contents parse:

* ``der``: base64 or hex that decodes to a key encoding, an ASN.1 sequence
  whose nested lengths fill the decoded bytes exactly and which holds a
  version number or an algorithm identifier;
* ``openssh``: base64 that decodes to an OpenSSH private key container whose
  length-prefixed fields lie within it;
* ``jwt``: a signed token whose header is JSON with a string ``alg``.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from clinspark.llm.words import id_and_text, text_column, text_slices

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: A line break between base64 lines, also escaped as in JSON, and the next line's indentation.
BREAK = r"(?:[\x20\t]*\r?\n|(?:\\+r)?\\+n)[\x20\t]*"
#: Base64 over one or more lines, as in key files.
BASE64 = re.compile(
    r"(?:(?<=\\n)|(?<![A-Za-z0-9+/])(?!(?<=\\)[nr]))[A-Za-z0-9+/]{40,}(?:" + BREAK + r"[A-Za-z0-9+/]+)*={0,2}"
)
BREAKS = re.compile(BREAK)
LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
OPENSSH_MAGIC = b"openssh-key-v1\x00"

Span = tuple[int, int, str]


def der_value(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 value at ``at``; None unless it lies within ``data``."""
    if at + 2 > len(data):
        return None
    length, start = data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size], "big"), start + size
    return (data[at], start, start + length) if start + length <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one ASN.1 sequence of well-formed values that begins as keys do."""
    whole = der_value(data, 0)
    if not whole or whole[0] != 0x30 or whole[2] != len(data):
        return False
    values, at = [], whole[1]
    while at < whole[2]:
        value = der_value(data, at)
        if not value:
            return False
        values.append(value)
        at = value[2]
    if len(values) < 2:
        return False
    tag, start, end = values[0]
    if tag == 0x02:  # a version: private keys
        return end - start == 1 and data[start] <= 3
    inner = der_value(data, start) if tag == 0x30 else None  # an algorithm: public keys
    return bool(inner and inner[0] == 0x06 and values[1][0] == 0x03)


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key container: cipher, key derivation, options, then keys."""
    if not data.startswith(OPENSSH_MAGIC):
        return False
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at + 4 > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def key_kind(data: bytes) -> str | None:
    return "der" if is_der_key(data) else "openssh" if is_openssh_key(data) else None


def key_length(data: bytes) -> int | None:
    """Bytes of the key encoding that ``data`` begins with, as its own length fields say."""
    if data[:1] == b"\x30" and len(data) > 6:
        size = data[1] & 0x7F if data[1] >= 0x80 else 0
        return 2 + size + int.from_bytes(data[2 : 2 + size], "big") if size else 2 + data[1]
    if not is_openssh_key(data):
        return None
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    for _ in range(keys + 1):  # public keys, then the private ones
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at


def decoded(packed: str) -> bytes:
    packed = packed[: len(packed) - (len(packed) % 4 == 1)]
    return base64.b64decode(packed + "=" * (-len(packed) % 4))


def base64_keys(text: str, start: int, end: int) -> Iterator[Span]:
    """Keys in the base64 lines of ``text[start:end]``; each fills whole lines, and other text may follow it.

    A key's first bytes say how long it is, so that only as many lines are
    decoded, and none where no line ends there.
    """
    breaks = [(start + m.start(), start + m.end()) for m in BREAKS.finditer(text[start:end])]
    lines = list(zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end], strict=True))
    padding = end - start - len(text[start:end].rstrip("="))
    filled = list(accumulate((b - a for a, b in lines), initial=0))
    filled[-1] -= padding
    k = 0
    while k < len(lines):
        first, k = k, k + 1
        begin = lines[first][0]
        container = text.startswith("b3BlbnNzaC1rZXkt", begin)
        if not (container or text.startswith("M", begin)) or lines[first][1] - begin < 40:
            continue
        packed = "".join(text[a:b] for a, b in lines[first:]).rstrip("=") if container else text[begin : begin + 12]
        length = key_length(decoded(packed))
        needed = filled[first] - (-length * 4 // 3) if length else -1
        last = bisect_left(filled, needed)
        kind = None
        if length and last < len(filled) and filled[last] == needed:
            kind = key_kind(decoded("".join(text[a:b] for a, b in lines[first:last]).rstrip("=")))
        if kind:
            yield begin, lines[last - 1][1], kind
            k = last
        elif container and len(packed) % 4 != 1 and is_openssh_key(decoded(packed)):  # cut short
            yield begin, end, "openssh"
            return


def is_signed_token_header(part: str) -> bool:
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each base kind, in the order of start, then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(start, end, BASE_KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def confirmed_spans(text: str) -> list[Span]:
    """Candidates whose decoded structure is that of a key or a signed token."""
    found = [(m.start(), m.end(), "jwt") for m in JWT.finditer(text) if is_signed_token_header(m[1])]
    for m in BASE64.finditer(text):
        found += base64_keys(text, m.start(), m.end())
    for m in LONG_HEX.finditer(text):
        kind = key_kind(binascii.unhexlify(m[0]))
        if kind:
            found.append((m.start(), m.end(), kind))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per input row: ``doc_id``, the counts ``n_assign``,
    ``n_access`` and ``n_hex``, ``base_spans`` and ``spans`` as
    ``kind:start:end`` joined by commas (code points, end exclusive; by
    start, base kinds first). Null and empty texts have no spans; repeated
    rows each keep their row. Time grows with the length of a text, also
    where it holds a long base64 attachment.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            base = [base_spans(t) for t in text_column(part).to_pylist()]
            every = [sorted(b + confirmed_spans(t), key=lambda s: s[0]) for b, t in zip(base, text_column(part).to_pylist(), strict=True)]
            counts = [pa.array([sum(s[2] == kind for s in b) for b in base], pa.int64()) for kind in BASE_KINDS]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *counts, pa.array(map(joined, base), pa.string()), pa.array(map(joined, every), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"],
            )

    return id_and_text(docs).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    )


