"""Packing tokenized documents into training sequences of fixed capacity.

Documents are cut into full windows and one remainder each.  Remainders are
combined by minimum slack: a bitset subset-sum finds, from how many pieces of
each length are left, the combination that fills a window closest to capacity,
and the combination is used as often as the counts allow.  The plan depends only
on the lengths that occur, never on how many documents there are; the pieces then
find their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.llm.tables import read_table, written

CAPACITY = 1024
SEPARATOR = 0
#: Pre-token pattern of the byte-level rank files.
BYTE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space that the rank encoder cannot take; it stops with an error at about a million.
LONG_SPACE = re.compile(r"\s{100000}")


@lru_cache(maxsize=2)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte-ranks",
        pat_str=BYTE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={END_OF_TEXT: len(ranks)},
    )


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """Ids of a text; ``ranks_path`` has the same vocabulary beside it as a tokenizer file (.json)."""
    if LONG_SPACE.search(text):
        tokenizer = _tokenizer(os.path.splitext(ranks_path)[0] + ".json")
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    return _encoding(ranks_path).encode_to_numpy(text, allowed_special="all")


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every text, end it with the separator id and cut it at ``capacity``.

    One row per piece: doc_id, start, length, ids_crc32, doc_tokens.  A null or
    empty text is one piece that holds only the separator.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, ranks_path), SEPARATOR)
                raw = memoryview(ids.astype("<u4").tobytes())
                for start in range(0, len(ids), capacity):
                    piece = raw[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids)))
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pd.DataFrame(rows, columns=columns)

    # As text, ids of any size survive next to null ones.
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInPandas(cut, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def padding(fill: int, capacity: int) -> int:
    """Padding that a sequence of ``fill`` tokens needs: none at a power of two."""
    return 0 if fill & (fill - 1) == 0 else capacity - fill


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Pieces to put into one window: how many of each length, with the least slack.

    The longest piece left always takes part, so that hard ones do not pile up.
    Bit ``s`` of a reach is set if some pieces sum to ``s``; walking the reaches
    back from the chosen sum gives the counts.
    """
    first = max(counts)
    left = dict(sorted(counts.items()))
    left[first] -= 1
    window = (1 << (capacity - first + 1)) - 1
    reaches = [1]
    for length, count in left.items():
        reach, step = reaches[-1], 1
        count = min(count, (capacity - first) // length)
        while count > 0:
            step = min(step, count)
            reach |= (reach << (length * step)) & window
            count -= step
            step *= 2
        reaches.append(reach)
    sums = reaches[-1]
    total = sums.bit_length() - 1
    if padding(first + total, capacity):  # not full: a power of two may need none
        size = 1 << first.bit_length()
        size = first if first & (first - 1) == 0 else size
        while size <= first + total:
            if sums >> (size - first) & 1:
                total = size - first
            size *= 2
    chosen = {first: 1}
    for (length, _), reach in zip(reversed(left.items()), reversed(reaches[:-1])):
        used = 0
        while not reach >> total & 1:  # take the fewest that the shorter lengths need
            total -= length
            used += 1
        if used:
            chosen[length] = chosen.get(length, 0) + used
    return chosen


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """The places of all pieces, by length and rank among the pieces of that length.

    Ranks ``first_rank`` onwards go, ``per_window`` at a time, to the sequences
    from ``sequence`` on, at ``offset`` and the places right after it.
    """
    counts = {length: count for length, count in counts.items() if count}
    used = dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        times = min(counts[length] // k for length, k in chosen.items())
        offset = 0
        for length, k in chosen.items():
            rows.append((length, used[length], k, sequence, offset))
            offset += k * length
            used[length] += k * times
            counts[length] -= k * times
            if not counts[length]:
                del counts[length]
        sequence += times
    columns = ["length", "first_rank", "per_window", "sequence", "offset"]
    return pd.DataFrame(rows, columns=columns, dtype="int64").sort_values(
        ["length", "first_rank"], ignore_index=True
    )


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a length in one task."""
    order = [c for c in pieces.columns if c != "part"]
    inside = Window.partitionBy("part", "length").orderBy(*order)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = (
        pieces.groupBy("part", "length")
        .count()
        .select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    )
    return (
        pieces.withColumn("rank", F.row_number().over(inside) - 1)
        .join(earlier, ["part", "length"])
        .withColumn("rank", F.col("rank") + F.col("earlier"))
        .drop("part", "earlier")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces no longer than ``capacity``.

    Every piece gets exactly one place, repeated rows one each; places in a
    sequence leave no gap.  No pieces give no rows.
    """
    kept = written(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    counts = {r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}
    plan = plan_windows(counts, capacity)
    lengths, first, per, sequence, offset = (plan[c].to_numpy() for c in plan.columns)
    spans = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.empty(len(length), dtype=np.int64)
        size = length.to_numpy()
        for one in np.unique(size):
            rows, low, high = size == one, spans[one], spans[one + 1]
            at[rows] = low + np.searchsorted(first[low:high], rank[rows], side="right") - 1
        window, copy = np.divmod(rank.to_numpy() - first[at], per[at])
        return pd.DataFrame(
            {"sequence_id": sequence[at] + window, "offset": offset[at] + copy * size}
        )

    placed = _ranked(kept).withColumn("place", place("length", "rank"))
    return placed.select(*[c for c in pieces.columns], "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack; columns of ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(cut_documents(docs, ranks_path, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, folder, "documents"), path)
