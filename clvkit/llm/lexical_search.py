"""Ranked search for words, exact, with sparse ball trees.

A document is a sparse vector with a whole-number weight for each term, an item a vector
of term counts, and the score is their inner product.  Every task builds ball trees over
its documents.  A node knows the centre of its documents and the radius around it, which
bounds the score of all of them.  One radius over all terms would be too wide to leave
anything out, so each term has its own.  The search opens the node with the highest bound
first and leaves out whatever cannot reach the best found so far.
Bounds are floating-point numbers rounded upwards; scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clvkit.llm.tables import read_table, written

BEST = 20
#: Items are searched in blocks of at most so many, and of so many characters unless one has more.
ITEMS_AT_ONCE = 256
CHARS_AT_ONCE = 1 << 18
LEAF_DOCS = 8
TREE_CELLS = 1 << 21  # leaves of a tree times terms: bounds a task's memory
SCALE = 1_000_000_000
#: Letters in lower case, digits and all bytes of other characters stay; the rest divides terms.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of digits, letters and non-ASCII characters, A to Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split()


def term_weight(documents: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * with_term + 1)))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row: doc_id, its number of terms, and which terms of the vocabulary it has how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(list(counts.keys()))
                times.append(list(counts.values()))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64())]
            columns += [pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, f"doc_id {id_type}, n long, terms array<int>, times array<long>")


class BallTree:
    """Documents as rows of (term, weight), halved again and again where they differ most."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_terms: int):
        n = len(starts)
        depth = max(0, math.ceil(math.log2(n / LEAF_DOCS)))
        directions = np.random.default_rng(0).standard_normal((n_terms, 8))
        places = np.add.reduceat(weights[:, None] * directions[columns], starts)
        cuts, order = np.array([0, n]), np.arange(n)
        for _ in range(depth):
            middle = (cuts[:-1] + cuts[1:]) // 2
            for low, mid, high in zip(cuts, middle, cuts[1:]):
                part = order[low:high]
                values = places[part]
                widest = np.ptp(values, axis=0).argmax()
                order[low:high] = part[np.argpartition(values[:, widest], mid - low)]
            cuts = np.sort(np.concatenate([cuts, middle]))
        self.order, self.cuts, self.first_leaf = order, cuts, (1 << depth) - 1

        lengths = np.diff(np.append(starts, len(columns)))[order]
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        moved = np.repeat(starts[order] - self.starts, lengths) + np.arange(len(columns))
        self.columns, self.weights = columns[moved], weights[moved]
        self._bound(n_terms)

    def _bound(self, n_terms: int) -> None:
        """Centre and radii of all nodes, from the leaves up."""
        leaves, sizes = len(self.cuts) - 1, np.diff(self.cuts)
        doc = np.repeat(np.arange(len(self.starts)), self.ends - self.starts)
        cell = (np.searchsorted(self.cuts, doc, side="right") - 1) * n_terms + self.columns
        values, shape = self.weights.astype(float), (leaves, n_terms)
        sums = np.bincount(cell, values, leaves * n_terms).reshape(shape)
        # A document without the term lies at zero.
        everywhere = np.bincount(cell, minlength=leaves * n_terms).reshape(shape) == sizes[:, None]
        high, low = np.where(everywhere, -np.inf, 0.0), np.where(everywhere, np.inf, 0.0)
        np.maximum.at(high.reshape(-1), cell, values)
        np.minimum.at(low.reshape(-1), cell, values)
        centres, radii = [], []
        while True:
            centres.append(sums / sizes[:, None])
            radii.append(np.maximum(high - centres[-1], centres[-1] - low))
            if len(sizes) == 1:
                break
            sizes = sizes.reshape(-1, 2).sum(axis=1)
            sums = sums.reshape(-1, 2, n_terms).sum(axis=1)
            high = high.reshape(-1, 2, n_terms).max(axis=1)
            low = low.reshape(-1, 2, n_terms).min(axis=1)
        self.centres, self.radii = np.concatenate(centres[::-1]), np.concatenate(radii[::-1])

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For each item (term counts) and node, a number that no score in the node exceeds."""
        at_centre, spread = items @ self.centres.T, items @ self.radii.T
        size = items @ np.abs(self.centres).T + spread
        return at_centre + spread + 1e-9 * size + 1  # far more than rounding can lose

    def search(self, item: np.ndarray, bounds: np.ndarray, ids: list, best: list, k: int) -> int:
        """Merge the documents into ``best``, sorted (-score, no id, id); returns leaves opened."""
        waiting, opened = [(-bounds[0], 0)], 0
        while waiting:
            bound, node = heapq.heappop(waiting)
            least = -best[-1][0] if len(best) == k else 1
            if -bound < least:
                break
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= least:
                        heapq.heappush(waiting, (-bounds[child], child))
                continue
            opened += 1
            low, high = self.cuts[node - self.first_leaf], self.cuts[node - self.first_leaf + 1]
            at = slice(self.starts[low], self.ends[high - 1])
            scores = np.add.reduceat(item[self.columns[at]] * self.weights[at], self.starts[low:high] - at.start)
            for row in np.flatnonzero(scores >= least):
                doc_id = ids[self.order[low + row]]
                insort(best, (-int(scores[row]), doc_id is None, doc_id if doc_id is not None else 0))
                del best[k:]
        return opened


def _search_block(docs: DataFrame, items: list[list[bytes]], k: int) -> DataFrame:
    """The best documents of each item in the block, by the item's position: item, doc_id, score."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for item in items for t in item))}
    counted = written(_counted(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([term_weight(n_docs, int(n)) for n in frequency], np.int64)
    wanted = np.zeros((len(items), len(vocabulary)), np.int64)
    for row, item in zip(wanted, items):
        for term, times in Counter(item).items():
            row[vocabulary[term]] = times
    id_type = docs.schema["doc_id"].dataType
    tree_docs = max(LEAF_DOCS, TREE_CELLS // max(1, len(vocabulary)) * LEAF_DOCS)

    def trees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, BallTree]]:
        rows, waiting = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, tree_docs):
                rows.append(batch.slice(start, tree_docs))
                waiting += rows[-1].num_rows
                if waiting >= tree_docs:
                    yield tree(rows)
                    rows, waiting = [], 0
        if rows:
            yield tree(rows)

    def tree(batches: list[pa.RecordBatch]) -> tuple[list, BallTree]:
        table = pa.Table.from_batches(batches).combine_chunks()
        lengths = np.diff(table["terms"].combine_chunks().offsets.to_numpy())
        term, times = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
        # Python's integers hold the product at any size of the corpus.
        norms = np.array([75 + 25 * n * n_docs // n_terms for n in table["n"].to_pylist()], np.int64)
        values = weights[term] * (SCALE * times // (1000 * times + 12 * np.repeat(norms, lengths)))
        return table["doc_id"].to_pylist(), BallTree(np.cumsum(lengths) - lengths, term, values, len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in items]
        for ids, part in trees(batches):
            for item, bounds, own in zip(wanted, part.bounds(wanted.astype(float)), best):
                part.search(item, bounds, ids, own, k)
        found = [(i, None if no_id else doc_id, -score) for i, own in enumerate(best) for score, no_id, doc_id in own]
        columns, kinds = list(zip(*found)) or [[], [], []], [pa.int32(), to_arrow_type(id_type), pa.int64()]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["item", "doc_id", "score"])

    some = counted.where(F.size("terms") > 0)
    return some.mapInArrow(search, f"item int, doc_id {id_type.simpleString()}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The k documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    Equal scores rank by ascending doc_id, null last.  Rows of ``docs`` rank for themselves,
    also repeated ones; null and empty texts have no terms.  Equal rows of ``items`` count
    once, and items without terms find nothing.  Other columns are not looked at.
    """
    asked = written(
        items.select("item_id", "text").where(F.length("text") > 0).distinct(), "items"
    )
    n, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // (ITEMS_AT_ONCE // 2)), -(-chars // (CHARS_AT_ONCE // 2)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    spark, found = docs.sparkSession, None
    for block in range(blocks):
        rows = asked.where(F.col("block") == block).select("item_id", "text").collect()
        listed = spark.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)],
            f"item int, item_id {items.schema['item_id'].dataType.simpleString()}",
        )
        best = _search_block(docs, [terms(r["text"]) for r in rows], k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.join(F.broadcast(listed), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find benchmark text in a corpus."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
