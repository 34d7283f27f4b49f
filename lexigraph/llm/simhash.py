"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``distance`` bits have a common variant
that differs from each in at most half as many.  So every fingerprint gives
out all variants within half the distance, and fingerprints that share a
variant are linked.  (Two such fingerprints are always within the distance,
and each is linked to the smallest one that shares the variant, which needs
no pairs and loses no link.)

A fingerprint has 2,081 variants for distance 4.  Variants with the same leading
bits go to the same task, so the fingerprint itself is sent once for each
leading part, and the task makes the rest of its variants.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.components import components
from lexigraph.llm.staging import staged

BITS, SEED = 64, 42
#: Distinct fingerprints that share the leading bits, on average, and variants held at a time.
BLOCK, HELD = 512, 1 << 20


def fingerprint(text: str, words: int) -> int:
    """The SimHash of a text's shingles, repeats included; 0 without words.

    A-Z are lower-cased and words lie between ASCII white space.  A text with
    fewer than ``words`` words is one shingle.  A bit is set if it is set in more
    than half of the shingles' XXH64 hashes.
    """
    import xxhash

    found = text.encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in found)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[words - 1:] or ends[-1:]
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(SEED))
    hashes = np.fromiter(hashes, np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every document; a null text counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash(F.coalesce(F.col("text"), F.lit(""))).alias("fp"))


def flips(bits: int, most: int) -> list[np.ndarray]:
    """For n = 0..``most``: the masks that flip n of the lowest ``bits`` bits."""
    return [np.array([sum(1 << b for b in c) for c in combinations(range(bits), n)], np.uint64) for n in range(most + 1)]


def forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from node to root that join what the links ``a``-``b`` (places in ``nodes``) join."""
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def links_in_block(fps: np.ndarray, left: np.ndarray, masks: list[np.ndarray], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of one leading part.

    ``left``: how many bits of each fingerprint may still be flipped; ``masks``: the
    flips of the bits that follow the leading part.  Variants are handled in
    portions of about ``HELD``, chosen by their value.
    """
    order = np.lexsort((fps,))
    fps, left = fps[order], left[order]
    reach = [np.concatenate(masks[:n + 1]) for n in range(len(masks))]
    rest = np.uint64((1 << int(masks[1].max()).bit_length()) - 1) if len(masks) > 1 else np.uint64(0)
    portions = np.uint64(max(1, math.ceil(sum(len(reach[n]) for n in left.tolist()) / HELD)))
    found = [np.empty((0, 2), np.int64)]
    for portion in range(int(portions)):
        variants, owners = [], []
        for n, masks_n in enumerate(reach):
            own = np.flatnonzero(left == n)
            for k in range(0, len(own), 512):
                some = own[k:k + 512]
                v = ((fps[some] & rest)[:, None] ^ masks_n[None, :]).ravel()
                o = np.repeat(some, len(masks_n))
                if portions > 1:
                    mine = v % portions == portion
                    v, o = v[mine], o[mine]
                variants.append(v)
                owners.append(o)
        v, o = np.concatenate(variants), np.concatenate(owners)
        ranked = np.sort(v)
        shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        if not len(shared):
            continue
        at = np.minimum(np.searchsorted(shared, v), len(shared) - 1)
        hit = shared[at] == v
        at, o = at[hit], o[hit]
        by = np.lexsort((o, at))
        at, o = at[by], o[by]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        head = np.repeat(o[first], np.diff(np.append(first, len(o))))
        found.append(np.unique(np.stack([head, o], axis=1)[head != o], axis=0))
    pairs = np.unique(np.concatenate(found), axis=0)
    near = np.bitwise_count(fps[pairs[:, 0]] ^ fps[pairs[:, 1]]) <= distance
    return forest(fps, pairs[near, 0], pairs[near, 1])


def near_links(fps: DataFrame, distance: int) -> DataFrame:
    """(``a``, ``b``): links that join the distinct fingerprints of column ``fp`` as all pairs within ``distance`` would."""
    if distance % 2:
        raise ValueError("the distance must be even, so that both sides of a link flip half of it")
    half = distance // 2
    lead = max(4, math.ceil(math.log2(max(1, fps.count()) / BLOCK)))
    sent = [(int(m), n) for n, masks in enumerate(flips(lead, half)) for m in masks]
    masks = flips(BITS - lead, half)

    def link(key: tuple, block: pa.Table) -> pa.Table:
        values = block["fp"].to_numpy().view(np.uint64)
        a, b = links_in_block(values, half - block["used"].to_numpy(), masks, distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    parts = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(n).alias("used")) for m, n in sent])
    variants = fps.select("fp", F.explode(parts).alias("v")).select(
        F.shiftrightunsigned("fp", BITS - lead).bitwiseXOR(F.col("v.mask")).alias("lead"), "fp", F.col("v.used").alias("used"))
    return variants.groupBy("lead").applyInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    Texts without words have fingerprint 0 and are linked like any other.
    Other columns are ignored and repeated rows each get their row.  A null
    ``doc_id`` never names a component that has other ids.
    """
    marked = staged(fingerprints(docs, words), "fingerprints")
    owners = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-owners")
    roots = components(near_links(owners.select("fp"), distance)).toDF("node", "root")
    placed = owners.join(roots, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("own_fp"), F.coalesce("root", "fp").alias("root"), "first_id")
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id")).withColumnRenamed("root", "own_root")
    lookup = placed.join(named, F.col("root") == F.col("own_root")).select("own_fp", "component_id")
    return marked.join(lookup, F.col("fp") == F.col("own_fp")).select("doc_id", "fp", "component_id")
