"""Secret scan: keywords first, patterns only where a keyword stands, then checksums.

One Aho-Corasick pass over a text finds the keywords of all kinds.  A pattern
is tried only at those places, anchored there, in text order and never inside
an earlier match of its kind, which gives exactly the leftmost non-overlapping
matches.  Tokens that carry a checksum count only if it is right.

A hexadecimal run has no word to look for; its keyword is ``HEX_LENGTH`` hexadecimal
characters in a row, found in a copy of the text that marks such characters.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: kind -> pattern; group 1, if any, is the secret itself.  Patterns are ASCII-only and work on UTF-8 bytes.
PATTERNS = {
    "assign": rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": rb"AKIA[A-Z0-9]+",
    "hex": rb"[0-9a-f]+",
    "checked": rb"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
}
#: Characters that the secret of each kind has at least.
ASSIGN_LENGTH, ACCESS_LENGTH, HEX_LENGTH = 8, 16, 32
#: Lower-case keyword -> kind whose pattern starts with it.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
    "ghs_": "checked", "ghr_": "checked", "npm_": "checked",
}
KINDS = list(PATTERNS)
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_MARKS = bytes(ord("h") if chr(b) in "0123456789abcdef" else ord(".") for b in range(256))


def checksum_holds(token: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the thirty before them."""
    body, value, digits = token[-36:-6], zlib.crc32(token[-36:-6]), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit:digit + 1] + digits
    return len(body) == 30 and digits == token[-6:]


class Scanner:
    """The automaton and compiled patterns of one task."""

    def __init__(self) -> None:
        import ahocorasick

        self.words = ahocorasick.Automaton()
        for word, kind in KEYWORDS.items():
            self.words.add_word(word, (len(word), kind))
        self.words.make_automaton()
        self.patterns = {k: re.compile(p) for k, p in PATTERNS.items()}
        self.hex_run = b"h" * HEX_LENGTH

    def accepted(self, kind: str, match: re.Match) -> bool:
        if kind == "assign":
            return len(match[1]) >= ASSIGN_LENGTH
        if kind == "access":
            return len(match[0]) >= ACCESS_LENGTH
        return kind == "hex" or checksum_holds(match[0])

    def byte_spans(self, raw: bytes) -> list[tuple[int, int, int]]:
        """(start, kind number, end) in bytes, in order."""
        hits = sorted((end + 1 - n, kind) for end, (n, kind) in self.words.iter(raw.lower().decode("latin-1")))
        marks = raw.translate(_HEX_MARKS)
        at = marks.find(self.hex_run)
        while at >= 0:
            stop = self.patterns["hex"].match(raw, at).end()
            hits.append((at, "hex"))
            at = marks.find(self.hex_run, stop)
        spans, free = [], dict.fromkeys(KINDS, 0)
        for start, kind in hits:
            if start >= free[kind] and (m := self.patterns[kind].match(raw, start)):
                free[kind] = m.end()
                if self.accepted(kind, m):
                    spans.append((start, KINDS.index(kind), m.end()))
        return sorted(spans)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) in code points, end exclusive, by start and then in the order of ``KINDS``."""
        raw = text.encode()
        found = self.byte_spans(raw)
        if found and len(raw) != len(text):  # bytes to code points, walking the text once
            places, at, chars = {}, 0, 0
            for p in sorted({p for s, _, e in found for p in (s, e)}):
                chars, at = chars + len(raw[at:p].decode()), p
                places[p] = chars
            found = [(places[s], k, places[e]) for s, k, e in found]
        return [(KINDS[k], s, e) for s, k, e in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every document.

    Offsets count code points of the text, end exclusive.  A null or empty text
    has an empty array; other columns are ignored; repeated rows each get their row.
    """

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner()
        for texts in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in scanner.spans(t.as_py())] for t in texts], kind)

    return docs.select("doc_id", scan(F.coalesce(F.col("text"), F.lit(""))).alias("secrets"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text, and a digest of the spans of the three pattern-only kinds."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    plain = F.filter("secrets", lambda s: s["kind"] != "checked")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        count("checked").alias("n_checked"),
    )
