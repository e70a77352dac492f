"""Which paragraphs differ between two versions of a text, from invertible sketches.

Each paragraph digest is added to three cells of a table, chosen by hash.  A cell
keeps a count, the combined digests and a combined check value.  Subtracting one
version's table from the other's leaves only the paragraphs that differ.  A cell
with a single digest left reveals it; taking it out of its other cells reveals
more, until the table is empty.  Every text keeps a small table; only for versions
that differ too much to empty it are larger ones built.

Cells are rows, so a text of any length is only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.llm.tables import written

TABLES = 3
#: Cells in each table of the sketch that is kept with a text.
SKETCH_CELLS = 4
#: Stands for no cell of a table.
NO_CELL = -1
#: Shorter runs of sentences are not worth a paragraph of their own.
PARAGRAPH = r"[^\n]{80,}?(?:[.!?](?=\s|$)|[。！？｡؟।۔])|[^\n]+"
#: Longer paragraphs are cut at word boundaries, one in so many of which is marked.
LONG_PARAGRAPH = 240
WORDS_PER_CUT = 8
#: A word with the space before it; runs of over 32 characters count as single characters.
WORD = r"\s*(?:\S{1,32}+(?!\S)|\S)|\s+"
#: Up to a marked boundary, or to the longest size where none comes.
PIECE = r"[\s\S]{80,400}?\n|[\s\S]{1,400}"
CHECK = 7919
PASSES = 12
#: A small sketch holds few paragraphs, so it empties soon or not at all.
SKETCH_PASSES = 6


def _pieces(paragraph: Column) -> Column:
    """Cut a paragraph at word boundaries chosen by a hash of the words around them."""

    def marked(words: Column) -> Column:
        return F.zip_with(
            words,
            F.slice(words, F.lit(2), F.size(words)),
            lambda word, after: F.when(
                after.isNotNull() & (F.pmod(F.xxhash64(word, after), F.lit(WORDS_PER_CUT)) == 0),
                F.concat(word, F.lit("\n")),
            ).otherwise(word),
        )

    words = F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0))
    # A paragraph has no line breaks of its own, so they can stand for the marks.
    text = F.array_join(F.transform(F.array(words), marked)[0], "")
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.transform(pieces, lambda p: F.translate(p, "\n", ""))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text; none for null or empty ones.

    A paragraph ends at a line break, or at the first end of a sentence after 80
    characters.  Where that gives over 240 characters, it also ends at word boundaries
    that depend only on the words around them.  So a long text has several paragraphs
    whatever its form, and those away from an edit stay the same.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    pieces = F.transform(
        found, lambda p: F.when(F.length(p) > LONG_PARAGRAPH, _pieces(p)).otherwise(F.array(p))
    )
    return F.array_distinct(F.transform(F.flatten(pieces), lambda p: F.xxhash64(p)))


def _cell(digest: Column, table: int, cells: Column, seed: int) -> Column:
    return (F.pmod(F.xxhash64(digest, F.lit(TABLES * seed + table)), cells) * TABLES + table).cast("long")


def sketch(digests: Column) -> Column:
    """The twelve cells of a small sketch: an array of (n, digest, check).

    Two of them subtract cell by cell, whatever the sizes of their texts.
    """
    entry = F.transform(
        digests,
        lambda d: F.struct(
            d.alias("digest"),
            F.xxhash64(d, F.lit(CHECK)).alias("check"),
            F.array(*[_cell(d, t, F.lit(SKETCH_CELLS), 0) for t in range(TABLES)]).alias("cells"),
        ),
    )
    zero = F.lit(0).cast("long")

    def combined(entries: Column, cell: int) -> Column:
        return F.aggregate(
            entries,
            F.struct(F.lit(0).alias("n"), zero.alias("digest"), zero.alias("check")),
            lambda c, e: F.when(
                e["cells"][cell % TABLES] == cell,
                F.struct(
                    (c["n"] + 1).alias("n"),
                    c["digest"].bitwiseXOR(e["digest"]).alias("digest"),
                    c["check"].bitwiseXOR(e["check"]).alias("check"),
                ),
            ).otherwise(c),
        )

    # The array around the entries makes Spark hash each digest once, not for every cell.
    return F.transform(F.array(entry), lambda e: F.array(*[combined(e, i) for i in range(TABLES * SKETCH_CELLS)]))[0]


def fingerprint(cells: Column) -> Column:
    """A sketch as text: count, combined digests and combined check of each cell, in hex."""
    return F.array_join(
        F.transform(
            cells, lambda c: F.concat_ws(":", c["n"], F.lower(F.hex(c["digest"])), F.lower(F.hex(c["check"])))
        ),
        "-",
    )


def _row(cell: Column, n: Column, digest: Column, check: Column) -> Column:
    return F.struct(cell.cast("long").alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"))


def _no_cell() -> Column:
    """One row for each pair, even if nothing differs."""
    zero = F.lit(0).cast("long")
    return F.array(_row(F.lit(NO_CELL), F.lit(0), zero, zero))


def _subtracted(pairs: DataFrame) -> DataFrame:
    """The difference of the two sketches of each pair, one row for each cell that is not empty."""
    cells = F.zip_with(
        "old_sketch",
        "new_sketch",
        lambda old, new: F.struct(
            (old["n"] - new["n"]).alias("n"),
            old["digest"].bitwiseXOR(new["digest"]).alias("digest"),
            old["check"].bitwiseXOR(new["check"]).alias("check"),
        ),
    )
    rows = F.filter(
        F.transform(cells, lambda c, i: _row(i, c["n"], c["digest"], c["check"])),
        lambda r: (r["n"] != 0) | (r["digest"] != 0) | (r["check"] != 0),
    )
    return (
        pairs.select("pair", rows.alias("rows"))
        .repartition("pair")
        .select("pair", F.lit(SKETCH_CELLS).cast("long").alias("cells"), F.explode(F.concat(_no_cell(), "rows")).alias("r"))
        .select("pair", "cells", "r.*", F.lit(False).alias("found"))
    )


def _larger(pairs: DataFrame, seed: int, growth: int) -> DataFrame:
    """The difference of two larger sketches, with room for all paragraphs of both texts."""
    size = F.greatest(F.lit(4), F.ceil((F.size("old") + F.size("new")) * F.lit(2 / 3))).cast("long") * growth

    def rows(digests: str, sign: int) -> Column:
        return F.flatten(
            F.transform(
                digests,
                lambda d: F.array(*[
                    _row(_cell(d, t, F.col("cells"), seed), F.lit(sign), d, F.xxhash64(d, F.lit(CHECK)))
                    for t in range(TABLES)
                ]),
            )
        )

    entries = (
        pairs.repartition("pair")
        .withColumn("cells", size)
        .select("pair", "cells", F.explode(F.concat(_no_cell(), rows("old", 1), rows("new", -1))).alias("r"))
    )
    return _summed(entries.select("pair", "cells", "r.*", F.lit(False).alias("found")))


def _summed(rows: DataFrame) -> DataFrame:
    left = (F.col("n") != 0) | (F.col("digest") != 0) | (F.col("check") != 0)
    return (
        rows.groupBy("pair", "cells", "cell")
        .agg(
            F.sum("n").cast("int").alias("n"),
            F.bit_xor("digest").alias("digest"),
            F.bit_xor("check").alias("check"),
            F.max("found").alias("found"),
        )
        .where(left | (F.col("cell") == NO_CELL))
    )


def _peeled(table: DataFrame, seed: int, passes: int) -> DataFrame:
    """One try: per pair the digests found on either side, and whether cells were left."""
    for turn in range(passes):
        # One table at a time: a digest has one cell there, so it is taken out once.
        own = turn % TABLES
        single = (
            ~F.col("found")
            & (F.pmod("cell", F.lit(TABLES)) == own)
            & (F.col("cell") != NO_CELL)
            & (F.abs("n") == 1)
            & (F.xxhash64("digest", F.lit(CHECK)) == F.col("check"))
        )

        def row(cell: Column, n: Column, found: Column) -> Column:
            return F.struct(cell.alias("cell"), n.alias("n"), found.alias("found"))

        others = [
            row(_cell(F.col("digest"), t, F.col("cells"), seed), -F.col("n"), F.lit(False))
            for t in range(TABLES)
            if t != own
        ]
        rows = F.when(single, F.array(row(F.col("cell"), F.col("n"), F.lit(True)), *others)).otherwise(
            F.array(row(F.col("cell"), F.col("n"), F.col("found")))
        )
        table = _summed(
            table.select("pair", "cells", "digest", "check", F.explode(rows).alias("r")).select(
                "pair", "cells", "digest", "check", "r.cell", "r.n", "r.found"
            )
        )
    return table.groupBy("pair").agg(
        F.count(F.when(F.col("found") & (F.col("n") == 1), 1)).alias("removed"),
        F.count(F.when(F.col("found") & (F.col("n") == -1), 1)).alias("added"),
        F.count(F.when(~F.col("found") & (F.col("cell") != NO_CELL), 1)).alias("unsolved"),
    )


def paragraph_differences(pairs: DataFrame) -> DataFrame:
    """Paragraphs in only one of two versions: pair, removed, added.

    ``pairs`` has a unique ``pair`` id, the digests ``old`` and ``new``, and their sketches
    ``old_sketch`` and ``new_sketch``.  These are subtracted first, which is enough for
    versions that differ in a few paragraphs.  Pairs that do not come out empty are tried
    again with larger sketches, twice as large each time, until all do.  Every try reads
    ``pairs`` anew, so they should come from a written table.  No pairs give no rows.
    """
    left, solved, seed = pairs, None, 0
    while True:
        table = _larger(left, seed, 2 ** (seed - 1)) if seed else _subtracted(left)
        tried = written(_peeled(table, seed, PASSES if seed else SKETCH_PASSES), "sketches")
        done = tried.where("unsolved = 0").drop("unsolved")
        solved = done if solved is None else solved.union(done)
        failed = tried.where("unsolved > 0").select("pair")
        if failed.isEmpty():
            return solved
        left = pairs.select("pair", "old", "new").join(failed, "pair", "left_semi")
        seed += 1


def likeness(old: Column, new: Column, removed: Column, added: Column) -> Column:
    """Share of paragraphs that two versions have in common, from 0 to 1; 1 if both are empty."""
    total = F.size(old) + F.size(new)
    return F.when(total == 0, F.lit(1.0)).otherwise((total - removed - added) / total)
