"""Near-duplicates, neighbours and paragraph sketches against brute force."""

import random
import re

import numpy as np
import xxhash

from clvkit.llm import simhash
from clvkit.llm.neighbours import nearest_neighbours
from clvkit.llm.paragraph_sketch import fingerprint, likeness, paragraph_differences, paragraph_digests, sketch


def _groups(values, distance):
    """Smallest index reachable from each fingerprint, comparing all pairs."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(3)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            values.append(value)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                value ^= 1 << bit
    # A crowd: all share most of their bits.
    values += [values[0] ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(a)]
    signed = [(simhash._signed(v),) for v in dict.fromkeys(values)]
    fingerprints = spark.createDataFrame(signed, "fp long")
    for distance in (4, 3, 0):
        expected = len(set(_groups([v[0] & (2**64 - 1) for v in signed], distance)))
        links = simhash.near_fingerprints(fingerprints, distance).collect()
        label = {v[0]: v[0] for v in signed}

        def root(v):
            while label[v] != v:
                v = label[v]
            return v

        for a, b in links:
            assert ((a ^ b) & (2**64 - 1)).bit_count() <= distance
            label[root(a)] = root(b)
        assert len({root(v[0]) for v in signed}) == expected


def test_fingerprints_equal_a_bit_by_bit_count(spark):
    rng = random.Random(4)
    # Texts made up for the test, with white space and letters beyond ASCII.
    spaces = [" ", "\t", "\n", "\x0b", "\x0c", "\r\n", "  "]
    words = ["Ab", "É", "ß", "\u00a0x", "\x1c", "語", "😀", "a", "Z"]
    texts = ["".join(rng.choice(words) + rng.choice(spaces) for _ in range(n)) for n in (1, 3, 4, 5, 40, 3000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, " \n", ""])], "doc_id long, text string")
    lower = {c: c + 32 for c in range(65, 91)}
    for row in docs.select("text", simhash.fingerprint(docs.text)).collect():
        found = re.findall("[^\x20\x09-\x0d]+", row[0].translate(lower))
        size = min(4, len(found))
        shingles = [" ".join(found[i : i + size]) for i in range(len(found) - size + 1)] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
        assert row[1] & (2**64 - 1) == sum(1 << b for b in range(64) if bits[b])


def test_near_duplicate_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text.upper()), (9, text + " end"), (5, None), (4, " \n"), (8, "other"), (8, "other"), (None, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = simhash.group_near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in found) == [
        (-1, 3), (3, 3), (4, 4), (5, 4), (7, 3), (8, 8), (8, 8), (9, 3)
    ]
    assert simhash.group_near_duplicates(docs.limit(0)).isEmpty()


def test_neighbours_find_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((600, 8)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (None, [9.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:5]
        mine = found[found["query_id"] == query].sort_values("rank")
        assert len(mine) == 5 and np.allclose(mine["score"], scores[mine["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(mine["vec_id"]))
    assert hits >= 0.9 * 5 * 30
    assert nearest_neighbours(table, table.limit(0)).isEmpty()


def test_sketches_recover_differences(spark):
    rng = random.Random(5)
    # Sentences made up for the test.
    lines = [f"line {rng.random()}" for _ in range(3000)]
    cases = [(lines, lines), (lines[:50], lines[10:60]), (lines, lines[1500:]), ([], lines[:3]), ([], [])]
    rows = [(i, "\n".join(a), "\n".join(b)) for i, (a, b) in enumerate(cases)] + [(9, None, "x\nx")]
    pairs = spark.createDataFrame(rows, "pair long, a string, b string").selectExpr("pair", "a", "b")
    pairs = pairs.select("pair", paragraph_digests(pairs.a).alias("old"), paragraph_digests(pairs.b).alias("new"))
    pairs = pairs.select("*", sketch(pairs.old).alias("old_sketch"), sketch(pairs.new).alias("new_sketch"))
    found = {r["pair"]: (r["removed"], r["added"]) for r in paragraph_differences(pairs).collect()}
    assert found == {0: (0, 0), 1: (10, 10), 2: (1500, 0), 3: (0, 3), 4: (0, 0), 9: (0, 1)}
    joined = pairs.join(paragraph_differences(pairs), "pair")
    shares = {r[0]: r[1] for r in joined.select("pair", likeness(*(joined[c] for c in ("old", "new", "removed", "added")))).collect()}
    assert shares[0] == shares[4] == 1 and shares[1] == 0.8 and shares[3] == 0


def test_fingerprints_subtract_to_the_differences(spark):
    """Two fingerprints, read back from text, leave only the paragraphs that differ."""
    # Lines made up for the test.
    lines = [f"made-up line {i}" for i in range(400)]
    rows = spark.createDataFrame([("\n".join(lines[:-2]),), ("\n".join(lines[1:]),)], "text string")
    rows = rows.select(paragraph_digests(rows.text).alias("digests"))
    (old, mine), (new, other) = rows.select("digests", fingerprint(sketch(rows.digests))).collect()

    def cells(text):
        return [(int(n), int(digest, 16), int(check, 16)) for n, digest, check in (c.split(":") for c in text.split("-"))]

    assert all(sum(n for n, _, _ in cells(mine)[t::3]) == len(old) for t in range(3))
    left = [[a[0] - b[0], a[1] ^ b[1], a[2] ^ b[2]] for a, b in zip(cells(mine), cells(other))]
    unsigned = {d % 2**64: 1 if d in old else -1 for d in set(old) ^ set(new)}
    assert len(unsigned) == 3
    for table in range(3):
        own = left[table::3]
        assert sum(n for n, _, _ in own) == sum(unsigned.values())
        mixed = 0
        for _, digest, _ in own:
            mixed ^= digest
        expected = 0
        for digest in unsigned:
            expected ^= digest
        assert mixed == expected
    assert any(abs(n) == 1 and unsigned.get(digest) == n for n, digest, _ in left)


def test_texts_in_one_line_keep_paragraphs_through_edits(spark):
    rng = random.Random(6)
    # Texts made up for the test, none with a space after a mark that ends a sentence.
    words = " ".join(f"word{rng.randrange(500)}" for _ in range(600))
    signs = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(3000))
    sentences = "。".join(signs[i : i + 30] for i in range(0, 3000, 30))
    for text in (words, signs, sentences, "code(a,b);" * 300):
        edited = "new " + text[: len(text) * 3 // 4] + "x" * (len(text) // 4)
        pairs = spark.createDataFrame([(text, edited)], "a string, b string")
        old, new = pairs.select(paragraph_digests(pairs.a), paragraph_digests(pairs.b)).first()
        assert len(set(old) & set(new)) >= (0.5 * len(old) if text[:5] != "code(" else 1)
