"""Cutting multi-line XML dump files into one page record per line.

A file's text is its lines, each trimmed of characters U+0000 to U+0020,
joined with no separator.  Every ``<page>`` followed by ``</page>`` before the
next ``<page>`` yields the text from that ``<page>`` through the ``</page>``.

The files are processed without putting a whole file in one task:

1. Lines are range-partitioned on ``(path, line_no)``, so every task holds a
   contiguous chunk of one or more files, sorted.
2. Each task scans its chunk batch by batch (``mapInPandas``, vectorised joins
   and regex scans in the Python worker), keeping only the page that is open,
   and emits the records that lie wholly inside it, plus two short boundary
   pieces per file segment: the text up to its first tag and the text from its
   last unmatched ``<page>`` (or its last six characters).  A segment without
   any tag is one piece.
3. The boundary pieces around each chunk edge are stitched in order and
   scanned again, which finds the records that cross task boundaries and tags
   split across them.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.text import java_trim
from lexigraph.session import run_folder

# Ship this module's functions to Python workers by value, so tasks do not
# need the package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN = "<page>"
CLOSE = "</page>"
_TAG = re.compile(r"</page>|<page>")
# A tag split across two chunks leaves at most this many characters in each.
_EDGE = len(CLOSE) - 1

SCAN_SCHEMA = "kind string, path string, part int, ord int, text string, wall boolean"


def count_dump_pages(dump_lines: DataFrame, line_col: str = "line", path_col: str = "path") -> DataFrame:
    """Per file: ``n_pages``, the lines whose trimmed value is exactly ``<page>``."""
    return dump_lines.groupBy(path_col).agg(
        F.count_if(java_trim(line_col) == OPEN).cast("bigint").alias("n_pages")
    )


def tags_of(text: str) -> list[tuple[int, bool]]:
    """Positions of complete tags, ``True`` for ``<page>``."""
    return [(m.start(), m.group() == OPEN) for m in _TAG.finditer(text)]


def records_in(text: str, tags: list[tuple[int, bool]]) -> list[str]:
    """Records of ``text``: an opening tag directly followed by a closing tag."""
    out = []
    for (p, is_open), (q, next_open) in zip(tags, tags[1:]):
        if is_open and not next_open:
            out.append(text[p : q + len(CLOSE)])
    return out


def boundary_pieces(text: str, tags: list[tuple[int, bool]]) -> list[tuple[str, bool]]:
    """The pieces of a segment needed to stitch across chunk edges.

    Each is ``(text, wall_after)``; no record may cross a wall.
    """
    if not tags:
        return [(text, False)]
    first_end = tags[0][0] + (len(OPEN) if tags[0][1] else len(CLOSE))
    return [(text[:first_end], True), (open_end(text, tags), False)]


def open_end(text: str, tags: list[tuple[int, bool]]) -> str:
    """What text still to come may complete: an open page, or part of a tag."""
    if not tags:
        return text if text.startswith(OPEN) else text[-_EDGE:]
    position, is_open = tags[-1]
    return text[position:] if is_open else text[max(position + len(CLOSE), len(text) - _EDGE) :]


class _Segment:
    """The part of one file that a task reads, batch by batch; only the text since the last tag is kept."""

    def __init__(self, path: str, part: int) -> None:
        self.path, self.part, self.rest, self.seen_tag = path, part, "", False

    def add(self, text: str) -> list[tuple]:
        """The records that end in ``text``, and the text up to the first tag once it is there."""
        text = self.rest + text
        tags = tags_of(text)
        if not tags:
            is_open = self.seen_tag and text.startswith(OPEN)
            self.rest = text if is_open or not self.seen_tag else text[-_EDGE:]
            return []
        pieces = boundary_pieces(text, tags)
        rows = [("record", self.path, self.part, 0, r, False) for r in records_in(text, tags)]
        if not self.seen_tag:
            rows.append(("piece", self.path, self.part, 0, *pieces[0]))
        self.seen_tag, self.rest = True, pieces[1][0]
        return rows

    def end(self) -> tuple:
        return ("piece", self.path, self.part, 1, self.rest, False)


def _scan_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    segment = None
    cols = ["kind", "path", "part", "ord", "text", "wall"]
    for pdf in batches:
        out = []
        if len(pdf) == 0:
            continue
        paths = pdf["path"].to_numpy()
        texts = pdf["t"].fillna("").to_numpy()
        # Split the batch where the path changes.
        cuts = np.flatnonzero(paths[1:] != paths[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(paths)]
        for a, b in zip(bounds, bounds[1:]):
            if segment is None or paths[a] != segment.path:
                if segment:
                    out.append(segment.end())
                segment = _Segment(paths[a], part)
            out.extend(segment.add("".join(texts[a:b])))
        if out:
            yield pd.DataFrame(out, columns=cols)
    if segment:
        yield pd.DataFrame([segment.end()], columns=cols)


def _joined(pieces: pd.DataFrame) -> str:
    return "".join(pieces.sort_values(["part", "ord"])["text"])


def _stitch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Records of one run of pieces."""
    joined = _joined(pdf)
    out = records_in(joined, tags_of(joined))
    return pd.DataFrame({"path": [pdf["path"].iloc[0]] * len(out), "xml": out}, columns=["path", "xml"], dtype=object)


def _stitch_end(pdf: pd.DataFrame) -> pd.DataFrame:
    """The open end of a file's last run of pieces."""
    joined = _joined(pdf)
    return pd.DataFrame({"path": [pdf["path"].iloc[0]], "line": [open_end(joined, tags_of(joined))]})


def scan_dump_chunks(dump_lines: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """Range-partition trimmed lines into ordered chunks and scan each.

    Without ``n_chunks`` adaptive execution sizes the chunks; it only merges
    neighbouring ranges, so task order stays file order.
    """
    trimmed = dump_lines.select("path", "line_no", java_trim("line").alias("t"))
    ranged = (
        trimmed.repartitionByRange(n_chunks, "path", "line_no")
        if n_chunks
        else trimmed.repartitionByRange("path", "line_no")
    )
    ordered = ranged.sortWithinPartitions("path", "line_no")
    return ordered.mapInPandas(_scan_chunks, SCAN_SCHEMA)


def _piece_runs(scanned: DataFrame) -> DataFrame:
    """Every piece without its text, with the number of walls before it in its file as ``run``."""
    before = Window.partitionBy("path").orderBy("part", "ord").rowsBetween(Window.unboundedPreceding, -1)
    walls = F.coalesce(F.sum(F.col("wall").cast("int")).over(before), F.lit(0))
    return scanned.where(F.col("kind") == "piece").select("path", "part", "ord", walls.alias("run"))


def stitch_records(scanned: DataFrame) -> DataFrame:
    """All records: those found inside chunks plus those across chunk edges.

    ``scanned`` must be a saved scan: it is read more than once, and a second
    scan may be cut into other chunks.  No record crosses a wall, so the pieces
    between two walls of a file are stitched on their own.  These runs are
    numbered without their text, and a huge file has as many as it has chunks.
    """
    inside = scanned.where(F.col("kind") == "record").select("path", F.col("text").alias("xml"))
    pieces = scanned.where(F.col("kind") == "piece")
    across = (
        pieces.select("path", "part", "ord", "text")
        .join(_piece_runs(scanned), ["path", "part", "ord"])
        .groupBy("path", "run")
        .applyInPandas(_stitch, "path string, xml string")
    )
    return inside.unionByName(across)


def open_ends(scanned: DataFrame) -> DataFrame:
    """``path``, ``line``: per file of a saved scan, the text that its next lines may complete."""
    runs = _piece_runs(scanned).withColumn("_last", F.max("run").over(Window.partitionBy("path")))
    last = runs.where(F.col("run") == F.col("_last")).select("path", "part", "ord")
    pieces = scanned.where(F.col("kind") == "piece").select("path", "part", "ord", "text")
    return pieces.join(last, ["path", "part", "ord"]).groupBy("path").applyInPandas(_stitch_end, "path string, line string")


def dump_page_records(dump_lines: DataFrame, n_chunks: int | None = None) -> DataFrame:
    """``path``, ``xml`` of every complete page record; the chunk scan is saved in the session's shared folder."""
    spark = dump_lines.sparkSession
    folder = run_folder(spark, "dump-scan")
    scan_dump_chunks(dump_lines, n_chunks).write.mode("errorifexists").parquet(folder)
    return stitch_records(spark.read.parquet(folder))


# DuckDB SQL over a view ``dump_lines``: join each file's trimmed
# lines, split at every ``<page>`` and keep the pieces holding a ``</page>``.
_TRIMMED = r"regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

COUNT_DUMP_PAGES_SQL = f"""
SELECT path, count(*) FILTER (WHERE {_TRIMMED} = '<page>')::BIGINT AS n_pages
FROM dump_lines GROUP BY path
"""

DUMP_TO_PAGE_RECORDS_SQL = f"""
WITH t AS (SELECT path, string_agg({_TRIMMED}, '' ORDER BY line_no) AS s FROM dump_lines GROUP BY path),
p AS (SELECT path, unnest(string_split(s, '<page>')[2:]) AS piece FROM t)
SELECT path, '<page>' || piece[1:strpos(piece, '</page>') + 6] AS xml
FROM p WHERE strpos(piece, '</page>') > 0
"""

WRITE_PAGE_LINES_ROUNDTRIP_SQL = f"SELECT xml FROM ({DUMP_TO_PAGE_RECORDS_SQL})"
