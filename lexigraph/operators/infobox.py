"""Infoboxes of wiki articles as a table of facts.

Templates nest to any depth, which regular expressions cannot follow, so the
texts that hold an infobox go through a small Python parser in Arrow batches;
all others are left out before that.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAME = re.compile("infobox", re.IGNORECASE | re.ASCII)
#: Characters that kinds, fields and values lose at both ends.
_BLANK = "".join(map(chr, range(0x21)))
_FACTS = pa.list_(pa.struct([("kind", pa.string()), ("field", pa.string()), ("value", pa.string())]))


def closed_pairs(text: str, opening: str, closing: str) -> list[tuple[int, int]]:
    """(start, end) of all pairs by start; a closing mark belongs to the nearest open one."""
    still_open, pairs = [], []
    for mark in re.finditer(f"{re.escape(opening)}|{re.escape(closing)}", text):
        if mark[0] == opening:
            still_open.append(mark.start())
        elif still_open:
            pairs.append((still_open.pop(), mark.end()))
    return sorted(pairs)


def split_fields(content: str) -> list[str]:
    """``content`` cut at every ``|`` outside closed templates and links."""
    inner = sorted(closed_pairs(content, "{{", "}}") + closed_pairs(content, "[[", "]]"))
    cuts, covered, k = [-1], 0, 0
    for bar in re.finditer(r"\|", content):
        while k < len(inner) and inner[k][0] < bar.start():
            covered = max(covered, inner[k][1])
            k += 1
        if bar.start() >= covered:
            cuts.append(bar.start())
    return [content[a + 1:b] for a, b in zip(cuts, [*cuts[1:], len(content)])]


def facts(text: str) -> list[dict[str, str]]:
    """``kind``, ``field`` and ``value`` of every named field of the outermost infoboxes, in text order."""
    found, end = [], 0
    for start, stop in closed_pairs(text, "{{", "}}"):
        if start < end or not _NAME.match(text, start + 2):
            continue
        end = stop
        kind, *fields = (piece.partition("=") for piece in split_fields(text[start + 9:stop - 2]))
        for name, equals, value in fields:
            if equals and name.strip(_BLANK):
                found.append({"kind": "".join(kind).strip(_BLANK), "field": name.strip(_BLANK), "value": value.strip(_BLANK)})
    return found


def infobox_facts(articles: DataFrame) -> DataFrame:
    """Distinct ``title``, ``kind``, ``field``, ``value`` of the infoboxes in ``articles`` (``title``, ``text``).

    Fields without a name give nothing, empty values stay, and an infobox within
    another one is only part of the outer one's value.
    """

    @F.arrow_udf("array<struct<kind:string,field:string,value:string>>")
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array((facts(t.as_py()) for t in texts), _FACTS)

    boxed = articles.where(F.col("text").rlike(r"\{\{(?i:infobox)"))
    return boxed.select("title", F.explode(parse("text")).alias("fact")).select("title", "fact.*").distinct()
