"""Find secrets in texts: fixed formats, plus windows of high character entropy.

Three formats are matched by pattern: assignments such as ``token = "..."``,
access keys starting with ``AKIA``, and long lower-case hex runs. Other strings
are judged by a window that slides over them and keeps a count of each
character, so each step updates two counts and the Shannon entropy with them.
Every character class has its own window and threshold. A string with dots, such as a
signed token or a key at the end of a sentence, is judged part by part. Strings that an
allow-list pattern fits (UUIDs, words, documentation placeholders) are left out
of the entropy findings; they never suppress a format match.

Null and empty texts have no findings. Offsets are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.textblocks import in_slices

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{20,}")


class CharacterClass(NamedTuple):
    """Strings made of ``pattern`` only are secret where ``window`` characters hold ``bits`` of entropy."""

    name: str
    pattern: re.Pattern
    window: int
    bits: float


#: The first class that fits a string judges it. Digits must take part, so that long words pass.
CLASSES = (
    CharacterClass("hex", re.compile(r"[0-9A-F]+|[0-9a-f]+"), 24, 2.9),
    CharacterClass("alphanumeric", re.compile(r"(?=.*[0-9])[A-Za-z0-9]+"), 20, 3.7),
    CharacterClass("base64", re.compile(r"(?=.*[0-9])[A-Za-z0-9+/_=-]+"), 20, 3.8),
)

ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[0-9]+"),
    re.compile(r"[A-Za-z]+([-_./=+][A-Za-z]+)*"),
    re.compile(r".*(EXAMPLE|example|xxxx|XXXX).*"),
)

#: Parts of addresses and paths: whole words and numbers with signs between them.
NAME = re.compile(r"([A-Za-z]+|[0-9]+)([-_=+]+([A-Za-z]+|[0-9]+))*")


def entropy_runs(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Merged spans of all windows whose entropy reaches ``bits``.

    With counts c of n characters the entropy is log2(n) - sum(c log2 c) / n, so
    a step only changes the terms of the character that leaves and the one that enters.
    """
    if len(text) < window:
        return []
    term = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, most = 0.0, window * (math.log2(window) - bits) + 1e-9
    runs: list[tuple[int, int]] = []
    for i, char in enumerate(text):
        if i >= window:
            gone = text[i - window]
            total += term[counts[gone] - 1] - term[counts[gone]]
            counts[gone] -= 1
        seen = counts.get(char, 0)
        total += term[seen + 1] - term[seen]
        counts[char] = seen + 1
        if i >= window - 1 and total <= most:
            start = i + 1 - window
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], i + 1)
            else:
                runs.append((start, i + 1))
    return runs


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern findings as (start, kind number, end), leftmost and non-overlapping within a kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in CANDIDATE.finditer(text):
        at, string = run.start(), run[0]
        if "AKIA" in string:
            found += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(string) if len(m[0]) >= 20]
        if len(string) >= 24:
            found += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(string) if len(m[0]) >= 24]
    return sorted(found)


def judged_parts(text: str) -> Iterator[tuple[int, str]]:
    """Start and characters of each string whose entropy counts.

    Dots at the ends belong to the sentence. Dots inside part a token, an address or a path; in the
    latter two slashes part as well, and parts that are plain names are left out.
    """
    for run in CANDIDATE.finditer(text):
        string = run[0].strip(".")
        start = run.start() + len(run[0]) - len(run[0].lstrip("."))
        if "." not in string:
            yield start, string
            continue
        address = string.startswith("/") or string.count("/") > len(string) / 20
        for part in re.finditer(r"[^./]+" if address else r"[^.]+", string):
            if not NAME.fullmatch(part[0]):
                yield start + part.start(), part[0]


def entropy_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """High-entropy findings outside the spans already known."""
    found = []
    for at, string in judged_parts(text):
        kind = next((c for c in CLASSES if c.pattern.fullmatch(string)), None)
        if kind is None or any(p.fullmatch(string) for p in ALLOWED):
            continue
        for start, end in entropy_runs(string, kind.window, kind.bits):
            start, end = start + at, end + at
            if not any(a < end and start < b for a, _, b in known):
                found.append((start, 3, end))
    return found


def scan_text(text: str | None) -> list[tuple[int, int, int]]:
    """All findings of one text, ordered by start and then by kind."""
    known = format_spans(text or "")
    return sorted(known + entropy_spans(text or "", known))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id and ``secrets``, an array of (kind, start, end)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in in_slices(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan_text(text)]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "secrets"])

    schema = f"id {kind}, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select(id_col, text_col).mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def redact(text: str | None, mask: str = "<secret>") -> str | None:
    """The text with every finding replaced by ``mask``; overlapping findings become one mask."""
    if not text:
        return text
    parts, done = [], 0
    for start, _, end in scan_text(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with secrets masked in ``text_col``; null stays null."""
    place = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = pa.array([redact(t) for t in batch.column(place).to_pylist()], batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(batch.columns)],
                                             schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def span_digest(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each format, a checksum of the format findings, and all findings as text."""
    found = find_secrets(docs, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[(s["start"], KINDS.index(s["kind"]), s["end"]) for s in spans]
                    for spans in batch.column(1).to_pylist()]
            fixed = [[s for s in spans if s[1] < 3] for spans in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([sum(s[1] == k for s in spans) for spans in fixed], pa.int64())
                                    for k in range(3)),
                 pa.array([hashlib.sha256(span_digest(spans).encode()).hexdigest() for spans in fixed]),
                 pa.array([span_digest(spans) for spans in rows], pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return found.mapInArrow(digest, schema).withColumnRenamed("id", id_col)
