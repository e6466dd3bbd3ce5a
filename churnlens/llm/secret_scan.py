"""Find credentials in texts, and confirm encoded keys and tokens by their inner structure."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.batches import annotate

# Patterns that are reported as they stand: kind, pattern, group that must be long enough, length.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
PLAIN_KINDS = (("assign", _ASSIGN, 2, 6),
               ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
               ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24))
# Candidates that count only if what they encode has the structure of a key or token.
# In JSON and source strings, line breaks are written as a backslash and a letter.
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nrt])+)"
                  r"-----END \1-----")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{64,}={0,2}")
_BREAK = r"[ \t]*(?:(?:\\+r)?\\+n|\r?\n)[ \t]*"
_WRAPPED = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/\\]))[A-Za-z0-9+/]{16,}+"
                      rf"(?:{_BREAK}[A-Za-z0-9+/]++)*={{0,2}}")
_LINE = re.compile(rf"([A-Za-z0-9+/]+=*)(?:{_BREAK})?")
_BLANK = re.compile(r"\\+[nrt]|\s+")
_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
# Not inside a longer word, unless an escaped character such as %20 ends there; a long run is thus
# searched once.
_TOKEN = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=%[0-9A-Fa-f]{2}))eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*")
KINDS = ("assign", "access", "hex", "private_key", "encoded_key", "signed_token")

SCAN_SCHEMA = "spans array<struct<kind:string,start:int,end:int>>"


def _der_values(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, end) of the DER values that fill data[start:end] exactly, else None."""
    found = []
    while start < end:
        if end - start < 2:
            return None
        tag, length, at = data[start], data[start + 1], start + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > end:
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > end:
            return None
        found.append((tag, at, at + length))
        start = at + length
    return found


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence of at least two values that hold a key.

    Keys hold integers, octet strings or bit strings of 16 bytes or more, at any depth.
    """
    outer = _der_values(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    todo, material, first = [outer[0][1:]], False, True
    while todo:
        inner = _der_values(data, *todo.pop())
        if inner is None or first and len(inner) < 2:
            return False
        first = False
        for tag, start, end in inner:
            if tag & 0x20:
                todo.append((start, end))
            material |= tag in (2, 3, 4) and end - start >= 16
    return material


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an SSH key: a magic word or named kind, then exact field lengths."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        length = int.from_bytes(data[at:at + 4], "big")
        fields.append(data[at + 4:at + 4 + length])
        at += 4 + length
    return at == len(data) and len(fields) > 1 and fields[0].startswith((b"ssh-", b"ecdsa-"))


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names its algorithm."""
    head = text.partition(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _is_base64_key(text: str) -> bool:
    body = _BLANK.sub("", text).rstrip("=")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except binascii.Error:
        return False
    return is_der_key(data) or is_ssh_key(data)


def _wrapped_keys(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of encoded keys whose lines are wrapped, or follow an escaped line break.

    All lines of a key but the first and the last are equally long, and the last is no longer.  What
    follows a key on the next line may look like its last line, so a key is also tried without it.
    """
    for found in _WRAPPED.finditer(text):
        lines = [m.span(1) for m in _LINE.finditer(text, *found.span())]
        sizes, at = [end - start for start, end in lines], 0
        while at < len(lines):
            last = min(at + 1, len(lines) - 1)
            while last + 1 < len(lines) and sizes[last] == sizes[at + 1] >= sizes[last + 1]:
                last += 1
            for end in range(last, max(at, last - 2) - 1, -1):
                start, stop = lines[at][0], lines[end][1]
                if stop - start >= 64 and _is_base64_key(text[start:stop]):
                    yield start, stop
                    at = end + 1
                    break
            else:
                # A first line of another length may not belong to the lines after it.
                at = at + 1 if last == at or sizes[at] != sizes[at + 1] else last + 1


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, in the order of start, then of ``KINDS``."""
    if not text:
        return []
    found = [(kind, *m.span()) for kind, pattern, group, least in PLAIN_KINDS
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if "-----BEGIN " in text:
        found += [("private_key", *m.span()) for m in _PEM.finditer(text) if _is_base64_key(m[2])]
    whole = [s[1:] for s in found if s[0] == "private_key"]
    single = [m.span() for m in _BASE64.finditer(text) if _is_base64_key(m[0])]
    found += [("encoded_key", *span) for span in single]
    found += [("encoded_key", a, b) for a, b in _wrapped_keys(text)
              if not any(start <= a and b <= end for start, end in whole + single)]
    found += [("encoded_key", *m.span()) for m in _HEX.finditer(text)
              if is_der_key(bytes.fromhex(m[0]))]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _TOKEN.finditer(text)
                  if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mask: str = "[secret]") -> str:
    """The text with each stretch of overlapping spans replaced by ``mask``."""
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def _written(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All secrets of each text: ``document`` (the columns ``keep``) and its ``spans``.

    Positions count code points, end exclusive.  Null and empty texts have no spans.
    """
    def score(texts: list[str | None]) -> list:
        return [[[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)]
                 for t in texts]]

    return annotate(docs, SCAN_SCHEMA, lambda: score, keep=keep)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret masked; a column n_chars follows the new length."""
    def score(texts: list[str | None]) -> list:
        return [[redact(t, find_secrets(t)) if t else t for t in texts]]

    clean = annotate(docs, "clean string", lambda: score)
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*(new[c].alias(c) if c in new else F.col("document").getField(c).alias(c)
                          for c in docs.columns))


def run_secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts of the plain kinds."""
    plain = [kind for kind, *_ in PLAIN_KINDS]

    def score(texts: list[str | None]) -> list:
        spans = [find_secrets(t) for t in texts]
        base = [[s for s in found if s[0] in plain] for found in spans]
        return [*([sum(s[0] == kind for s in found) for found in base] for kind in plain),
                [hashlib.sha256(_written(found).encode()).hexdigest() for found in base],
                [_written(found) for found in spans]]

    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return annotate(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                    "spans string", lambda: score, keep=["doc_id"]).select(
        "document.doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
