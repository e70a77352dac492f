"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in few bits have a common variant: flip half of the
differing bits in one and the other half in the other.  Every fingerprint sends
all variants within half the radius to a shuffle, where neighbours meet.

That ball is large (2,081 variants for four bits), and most fingerprints have no
neighbour.  These are left out first: the bits are divided into three blocks, and
of four differing bits at most two lie in some pair of blocks.  So a fingerprint
that meets no other in the small balls (radius one) around its pairs of blocks has
no neighbour at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.llm.components import connected_components
from clvkit.llm.tables import read_table, written
from clvkit.session import spread

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCKS = 3
LANES = np.uint64(0x0101010101010101)


def _text_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype=np.uint64)
    # Byte lanes count one bit position of eight bytes at once, up to 255 hashes each.
    counts = np.zeros((8, 8), dtype=np.int64)
    cuts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, cuts)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    majority = counts.ravel() * 2 > len(hashes)  # ordered from the lowest bit
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of the words of a text, as a signed long.

    Words are lower-cased (A to Z) and divided at ASCII white space.  Shorter texts
    have one shingle of all their words; null and blank texts have fingerprint 0.
    """

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _block_balls() -> Column:
    """(mask, flip) of each variant around a pair of blocks: its bits, and at most one to flip."""
    cuts = [round(BITS * i / BLOCKS) for i in range(BLOCKS + 1)]
    balls = []
    for low, high in zip(cuts, cuts[1:]):
        kept = [1 << b for b in range(BITS) if not low <= b < high]
        balls += [(sum(kept), flip) for flip in [0, *kept]]
    return F.array(
        *[
            F.struct(
                F.lit(_signed(mask)).cast("long").alias("mask"),
                F.lit(_signed(flip)).cast("long").alias("flip"),
            )
            for mask, flip in balls
        ]
    )


def _with_company(fingerprints: DataFrame) -> DataFrame:
    """Fingerprints that meet another one around some pair of blocks.

    All that have a neighbour within ``MAX_DISTANCE`` bits are among them, and a few
    more, since variants of different blocks may be equal.
    """
    balls = spread(fingerprints).select("fp", F.explode(_block_balls()).alias("v"))
    balls = balls.select(
        "fp", F.col("fp").bitwiseAND(F.col("v.mask")).bitwiseXOR(F.col("v.flip")).alias("variant")
    )
    others = F.count("*").over(Window.partitionBy("variant"))
    return balls.withColumn("n", others).where("n > 1").select("fp").distinct()


def _ball(radius: int) -> Column:
    """All ways to flip at most ``radius`` bits."""
    flips = {0}
    for _ in range(radius):
        flips |= {f | (1 << b) for f in flips for b in range(BITS)}
    return F.array(*[F.lit(_signed(f)).cast("long") for f in sorted(flips)])


def near_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart.

    Of the fingerprints that share a variant, each is linked to the smallest one that
    is within half the distance of it.  That loses no connection and lists no pairs;
    a variant is shared by no more fingerprints than its ball holds.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the blocks find neighbours of at most {MAX_DISTANCE} bits")
    near = distance // 2
    close = written(_with_company(fingerprints), "close-fingerprints")
    variants = (
        spread(close)
        .select("fp", F.explode(_ball(distance - near)).alias("flip"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("variant"))
    )
    inner = F.when(F.bit_count(F.col("fp").bitwiseXOR(F.col("variant"))) <= near, F.col("fp"))
    smallest = F.min(inner).over(Window.partitionBy("variant"))
    return variants.select(smallest.alias("a"), F.col("fp").alias("b")).where("a <> b").distinct()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The near-duplicate group of every document.

    One row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest id that links of at most ``distance`` bits reach.  Blank and null
    texts share fingerprint 0.  Null ids stay and never name a group that has
    another id.  Other columns are dropped.
    """
    marked = written(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_fingerprints(classes.select("fp"), distance))
    member = classes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    lowest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(member.join(lowest, "component").select("fp", "component_id"), "groups")
    return marked.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
