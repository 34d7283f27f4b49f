"""Exact deduplication with a Bloom filter that keeps unique rows out of the shuffle.

Every text is normalised and digested once.  The first pass counts the digests
that fall on each bit of a filter and keeps the bits that were hit more than
once; the second looks every row up in that filter.  Only rows on such a bit
can have an equal; they are grouped by digest, and the rest pass straight
through.  All of it is Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.staging import small, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bits of the filter for each row: one unique row in so many is looked at again.
BITS_PER_ROW = 16
#: A group of more than one in so many rows is large; there are fewer than this many such groups.
LARGE_GROUPS = 1000
#: Bytes of bitmap in one filter block, as Spark's bitmap functions make them.
BLOCK_BYTES = 4096


def _bit_is_set(bitmap: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1, F.lit(False))


def repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """The filter: blocks of a bitmap in which the bits that more than one row falls on are set."""
    hit = digests.groupBy(F.pmod("h", F.lit(bits)).alias("bit")).count().where("count > 1")
    return hit.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))


def mark_repeated(digests: DataFrame) -> DataFrame:
    """``digests`` with ``maybe``: false only if no other row has the same hash ``h``."""
    bits = 1 << max(15, math.ceil(math.log2(BITS_PER_ROW * max(1, digests.count()))))
    blocks = staged(repeated_bits(digests, bits), "repeated-bits")
    blocks = small(blocks, blocks.count(), (64 << 20) // BLOCK_BYTES)
    bit = F.pmod("h", F.lit(bits))
    return digests.join(blocks, F.bitmap_bucket_number(bit) == F.col("block"), "left").withColumn(
        "maybe", _bit_is_set(F.col("bitmap"), F.bitmap_bit_position(bit))).drop("block", "bitmap")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical without ASCII white space; null counts
    as empty.  Of equal texts the row with the most code points stays, then the
    one with the smallest ``doc_id`` (null last); of rows that repeat an id, one.
    ``text_sha256`` is the digest of the normalised text; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = staged(docs.select(
        "doc_id", F.char_length(text).alias("size"), F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
    ).select("*", F.xxhash64("text_sha256").alias("h"), F.monotonically_increasing_id().alias("row")), "text-digests")
    marked = staged(mark_repeated(digests), "marked-digests")
    again = marked.where("maybe")
    best = again.groupBy(F.col("text_sha256").alias("digest")).agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best"))
    best, equal = staged(best, "kept-rows"), F.col("text_sha256") == F.col("digest")
    is_large = F.col("group_size") > again.count() / LARGE_GROUPS
    # Large groups are sent to their rows, so no task gets all rows of one.
    large = F.broadcast(best.where(is_large))
    found = again.join(large, equal).unionByName(again.join(large, equal, "left_anti").join(best.where(~is_large), equal))
    grouped = found.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
    single = marked.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(grouped)
