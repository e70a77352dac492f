"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

from clvkit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _scores(docs, items):
    """(item, rank, doc, score), with whole-number arithmetic from the texts alone."""
    words = [(doc_id, _terms(text)) for doc_id, text in docs]
    n_docs, total = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    df = Counter(t for _, w in words for t in set(w))
    out = []
    for item_id, text in dict.fromkeys(items):
        found = []
        for doc_id, w in words:
            tf, m = Counter(w), 75 + (25 * len(w) * n_docs // total if total else 0)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in _terms(text)
            )
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0))
        found = sorted(found)[:20]
        out += [(item_id, i + 1, None if none else d, -s) for i, (s, none, d) in enumerate(found)]
    return out


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "ÄB", "x y", "中文", "don't", "A1", "a1"]
    text = lambda n: rng.choice(" \n,.").join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(2**60 + i, text(rng.randrange(1, 80))) for i in range(400)]
    docs += [docs[3]] * 30 + [(None, docs[3][1]), (5, None), (6, ""), (7, " .,"), (8, text(5_000))]
    items = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(1, "w3 w3 w50"), (1, "w3 w3 w50"), (2, None), (3, "?"), (None, "w9")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int")
    expected = sorted(_scores(docs, items), key=str)
    for cells, at_once in ((1 << 21, 256), (1, 60)):  # one tree a task; many trees and blocks
        monkeypatch.setattr(lexical_search, "TREE_CELLS", cells)
        monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
        found = lexical_search.rank_documents(table, asked)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert lexical_search.rank_documents(table.limit(0), asked).isEmpty()
    assert lexical_search.rank_documents(table, asked.limit(0)).isEmpty()


def test_bounds_hold_and_leave_documents_out():
    rng = random.Random(2)
    rows = [sorted(rng.sample(range(100 * (i % 4), 100 * (i % 4) + 100), 20)) for i in range(800)]
    import numpy as np

    columns, starts = np.array(sum(rows, [])), np.arange(0, 16_000, 20)
    weights = np.array([rng.randrange(-5, 10**9) for _ in columns])
    tree = lexical_search.BallTree(starts, columns, weights, 400)
    item = np.zeros(400, np.int64)
    item[rows[0][:10]] = 2
    scores = sorted(((-int((item[c] * weights[20 * i : 20 * i + 20]).sum()), False, i) for i, c in enumerate(map(np.array, rows))))
    best: list = []
    opened = tree.search(item, tree.bounds(item[None].astype(float))[0], list(range(800)), best, 5)
    assert best == scores[:5] and opened < (len(tree.cuts) - 1) / 3
