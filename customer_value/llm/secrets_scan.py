"""Finds secrets in texts and confirms encoded ones by their structure.

Patterns alone take many harmless strings for keys. Here, long base64 and hex
runs are decoded, and count as keys only if the bytes parse as a key encoding:
nested tag-length-value records that fill their parents exactly (private and
public keys, certificates), or length-prefixed fields as in SSH keys. Signed
tokens count if their first part decodes to a JSON header with an algorithm.
Assignments to password-like names, access key ids and long hex strings are
reported by pattern.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from customer_value.llm.byte_bpe import text_slices
from customer_value.llm.tables import DOCUMENTS, memory_returned, read_table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*KEY)-----((?:[^-]|-(?!----)){20,})-----END \1-----")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
LEAST_VALUE = 6
LEAST_CIPHER_BYTES = 32
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "key_block", "encoded_key")
BASE_KINDS = KINDS[:3]
REPLACEMENT = "[secret]"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def records_fill(data: bytes, start: int, end: int, depth: int = 0) -> bool:
    """Whether the bytes are tag-length-value records, nested ones included, that end exactly at ``end``."""
    while start < end:
        if end - start < 2 or depth > 16:
            return False
        tag, size, start = data[start], data[start + 1], start + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or start + width > end:
                return False
            size, start = int.from_bytes(data[start : start + width], "big"), start + width
        if start + size > end or (tag & 0x20 and not records_fill(data, start, start + size, depth + 1)):
            return False
        start += size
    return True


def is_key_encoding(data: bytes) -> bool:
    """Whether decoded bytes are a key: one sequence of two or more records, or SSH fields that name a key type."""
    if len(data) >= 24 and data[0] == 0x30 and records_fill(data, 0, len(data)):
        return data[1] != 0
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data) and len(fields) < 16:
        size = int.from_bytes(data[at : at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4 : at + 4 + size])
        at += 4 + size
    return at == len(data) and len(fields) > 1 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def decoded(text: str) -> bytes:
    """The bytes of a base64 string of either alphabet, padded or not; empty if it isn't one."""
    plain = "".join(text.split()).rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def is_key_block(body: str) -> bool:
    """Whether the lines of a key block, after any header lines, hold a key.

    Line breaks may be written as in a JSON string. An encrypted key shows no
    structure; its headers name the cipher, and it consists of whole cipher blocks.
    """
    lines = body.replace("\\r", "").replace("\\n", "\n").replace("\\/", "/").split("\n")
    data = decoded("".join(line for line in lines if ":" not in line))
    if any(line.lstrip().startswith("DEK-Info:") for line in lines):
        return len(data) >= LEAST_CIPHER_BYTES and len(data) % 8 == 0
    return is_key_encoding(data)


def is_signed_token(text: str) -> bool:
    header = decoded(text.partition(".")[0])
    try:
        fields = json.loads(header)
    except ValueError:
        return False
    return isinstance(fields, dict) and "alg" in fields


def secret_spans(text: str) -> list[Span]:
    """All secrets of a text, by start and then by kind; ends are exclusive."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    for m in HEX.finditer(text):
        found.append(Span(m.start(), 2, m.end()))
        if len(m[0]) % 2 == 0 and is_key_encoding(bytes.fromhex(m[0])):
            found.append(Span(m.start(), 5, m.end()))
    if "eyJ" in text:
        found += [Span(m.start(), 3, m.end()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    if "-----BEGIN" in text:
        found += [Span(m.start(), 4, m.end()) for m in KEY_BLOCK.finditer(text) if is_key_block(m[2])]
    found += [Span(m.start(), 5, m.end()) for m in ENCODED.finditer(text) if is_key_encoding(decoded(m[0]))]
    return sorted(set(found))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def redacted(text: str) -> str:
    """The text with each secret, or each run of overlapping ones, replaced by a mark."""
    parts, at = [], 0
    for start, _, end in secret_spans(text):
        if end <= at:
            continue
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = end
    return "".join([*parts, text[at:]]) if parts else text


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts of the three pattern kinds, ``base_spans`` and ``spans``.

    Spans read ``kind:start:end`` in characters, joined by commas; ``base_spans``
    has those found by pattern alone. A null text is empty.
    """

    @memory_returned
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_slices(batches, ("doc_id", "text")):
            spans = [secret_spans(t or "") for t in texts]
            counts = [pa.array([sum(s.kind == k for s in found) for found in spans], pa.int64()) for k in range(3)]
            base = [listed([s for s in found if s.kind < len(BASE_KINDS)]) for found in spans]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), *counts, pa.array(base, pa.string()), pa.array(map(listed, spans), pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    )


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with secrets replaced in ``text``; other columns stay, but ``n_chars`` follows the text."""

    @F.pandas_udf("string")
    @memory_returned
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield texts.map(redacted, na_action="ignore")

    documents = documents.withColumn("text", clean("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = F.when(F.col("text").contains(REPLACEMENT), F.length("text")).otherwise(F.col("n_chars"))
        documents = documents.withColumn("n_chars", changed.cast(kind))
    return documents


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the documents table, with a digest of the pattern spans to compare scans by."""
    return find_secrets(read_table(spark, folder, DOCUMENTS)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )
