"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

Every row becomes a leaf.  Leaves are ordered within their group (the source of a
document) and hashed upwards in runs of three until one node is left, the group's
subroot; the subroots are hashed the same way to the root.  The built levels are kept
as rows that name the place of their parent.  To check rows, a recursive query climbs
from every leaf to the root: at each level it appends the siblings of the node and
folds the hash in question with them.

Near the top all leaves share a few nodes.  Each block of neighbouring leaves has its
own copies of the nodes above it, so that no node is joined with more leaves than that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clvkit.llm.tables import in_order, written

RUN = 3
#: Leaves up to this many levels below a node share its row; above, each such block has a copy.
BLOCK_LEVELS = 8
BLOCK = RUN**BLOCK_LEVELS
LEVELS_AT_ONCE = 4
STEP = "tree long, level int, block long, first long, children array<binary>, parent long"

CLIMB = """
WITH RECURSIVE climb(tree, leaf_no, block, level, at, folded, siblings) AS (
  SELECT tree, leaf_no, leaf_no DIV {run}, 0, at, unhex(claimed), CAST(NULL AS BINARY)
  FROM {leaves}
  UNION ALL
  SELECT c.tree, c.leaf_no, IF(c.level + 1 < {block_levels}, c.block DIV {run}, c.block),
         c.level + 1, s.parent,
         unhex(sha2(array_join(transform(s.children,
           (h, i) -> IF(i = c.at - s.first, lower(hex(c.folded)), lower(hex(h)))), ''), 256)),
         unhex(array_join(transform(filter(s.children, (h, i) -> i <> c.at - s.first), h -> hex(h)), ''))
  FROM climb c JOIN {steps} s ON c.tree = s.tree AND c.level = s.level AND c.block = s.block
)
SELECT tree, leaf_no, level, folded, siblings FROM climb
"""


@dataclass
class Manifest:
    """Numbered leaves, the ways up from them (see ``_steps``), the subroots and the root."""

    leaves: DataFrame
    steps: DataFrame
    subroots: DataFrame
    root: str | None


def record_hash(*values: Column) -> Column:
    """SHA-256 of values as text, each with its length in bytes; nulls are told from empty texts."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _numbered(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, DataFrame]:
    """Number rows from 0 within their group, and groups from 0 in order.

    Only counts per range and group are ever looked at together, so a group may hold any
    share of the rows.  Returns the rows with ``tree`` (the group's number), ``leaf_no``
    and ``size`` (rows in the group), and the groups.
    """
    placed = in_order(rows, group, *order)
    pieces = placed.groupBy("part", group).agg(F.count("*").alias("n"), F.min("place").alias("start"))
    groups = in_order(pieces.groupBy(group).agg(F.sum("n").alias("size")), group)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = groups.groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("start"))
    shifts = ranges.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    groups = groups.join(shifts, "part").select(
        F.col(group).alias("of"), (F.col("place") + F.col("shift")).alias("tree"), "size"
    )
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start"))
    pieces = pieces.join(groups, F.col(group).eqNullSafe(F.col("of"))).select(
        F.col("part").alias("in_part"), "of", "tree", "size", "shift"
    )
    same = (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("of"))
    numbered = placed.join(pieces, same).withColumn("leaf_no", F.col("place") + F.col("shift"))
    return numbered.drop("place", "part", "in_part", "of", "shift"), groups


def _levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of nodes upwards until every tree has one node.

    ``nodes``: tree, at, hash and size, the nodes of that tree on their level.  Returns
    the runs of each level (tree, run, children, size) and the top nodes.  One shuffle
    brings together what a node has below it for several levels.
    """
    levels, tops, span = [], nodes.where("size = 1").select("tree", "hash"), RUN**LEVELS_AT_ONCE
    hashed = lambda run: F.unhex(F.sha2(F.array_join(F.transform(run, lambda h: F.lower(F.hex(h))), ""), 256))
    while largest > 1:
        parts = nodes.where("size > 1").groupBy("tree", F.expr(f"at DIV {span}").alias("part"))
        below = parts.agg(
            F.array_sort(F.collect_list(F.struct("at", "hash")))["hash"].alias("nodes0"), F.max("size").alias("size")
        )
        for i in range(LEVELS_AT_ONCE):
            starts = F.sequence(F.lit(0), F.expr(f"int((size(nodes{i}) - 1) DIV {RUN})"))
            runs = F.transform(starts, lambda k: F.slice(f"nodes{i}", k * RUN + 1, RUN))
            # A tree with one node left has no more runs.
            below = below.withColumn(f"runs{i}", F.when(F.col("size") > RUN**i, runs))
            below = below.withColumn(f"nodes{i + 1}", F.coalesce(F.transform(f"runs{i}", hashed), f"nodes{i}"))
        kept = [f"runs{i}" for i in range(LEVELS_AT_ONCE)]
        below = written(below.select("tree", "part", "size", F.col(f"nodes{LEVELS_AT_ONCE}")[0].alias("hash"), *kept), "levels")
        for i in range(LEVELS_AT_ONCE):
            if largest > RUN**i:
                size = F.expr(f"(size + {RUN**i - 1}) DIV {RUN**i}").alias("size")
                runs = below.select("tree", "part", size, F.posexplode(f"runs{i}").alias("place", "children"))
                run = F.col("part") * RUN ** (LEVELS_AT_ONCE - i - 1) + F.col("place")
                levels.append(runs.select("tree", run.alias("run"), "children", "size"))
        size = F.expr(f"(size + {span - 1}) DIV {span}").alias("size")
        nodes = below.select("tree", F.col("part").alias("at"), "hash", size)
        tops = tops.union(nodes.where("size = 1").select("tree", "hash"))
        largest = -(-largest // span)
    return levels, written(tops, "tops")


def build_manifest(rows: DataFrame, group: str, *order: str) -> Manifest:
    """Hash rows with a ``leaf`` (hex) to one root; other columns stay with the leaves.

    Groups are ordered as text by bytes and leaves by ``order``, nulls first; rows equal
    in all of it are ordered by their leaf.  Repeated rows are leaves of their own.
    Without rows the root is null.
    """
    leaves, groups = _numbered(rows, group, *order, "leaf")
    leaves, groups = written(leaves, "leaves"), written(groups, "groups")
    n_groups, largest = groups.agg(F.count("*"), F.max("size")).first()
    nodes = leaves.select("tree", F.col("leaf_no").alias("at"), F.unhex("leaf").alias("hash"), "size")
    levels, tops = _levels(nodes, largest or 0)
    upper, top = _levels(
        tops.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "hash", F.lit(n_groups).alias("size")), n_groups
    )
    sizes = groups.select("tree", F.col("size").alias("leaves"))
    subroots = tops.join(sizes, "tree").select("tree", "leaves", F.lower(F.hex("hash")).alias("subroot"))
    root = top.first()
    steps = _steps(sizes, levels, upper)
    return Manifest(leaves, written(steps, "steps"), subroots, root["hash"].hex() if root else None)


def _steps(sizes: DataFrame, levels: list[DataFrame], upper: list[DataFrame]) -> DataFrame:
    """The runs on every way up, one row for each block of leaves below them.

    A climb on ``level`` with ``block`` (leaf_no divided by the leaves in a block) finds
    its run's ``children``, of which the ``first`` has that place on the level, and the
    place of their ``parent`` on the next.
    """
    steps = sizes.sparkSession.createDataFrame([], STEP)
    for level, runs in enumerate(levels):
        copies = RUN ** max(0, level + 1 - BLOCK_LEVELS)
        last = F.expr(f"least((run + 1) * {copies}, (leaves - 1) DIV {RUN ** min(level + 1, BLOCK_LEVELS)} + 1) - 1")
        steps = steps.union(
            runs.join(sizes, "tree").select(
                "tree",
                F.lit(level),
                F.explode(F.sequence(F.col("run") * copies, last)),
                F.col("run") * RUN,
                "children",
                F.when(F.col("size") <= RUN, F.col("tree")).otherwise(F.col("run")),
            )
        )
    height = F.lit(0)  # of a group's subroot above its leaves
    for level in range(len(levels)):
        height = height + (F.col("leaves") > RUN**level).cast("int")
    for level, runs in enumerate(upper):
        leaves_in_block = F.pow(F.lit(RUN), F.least(height + level + 1, F.lit(BLOCK_LEVELS))).cast("long")
        blocks = F.ceil(F.col("leaves") / leaves_in_block).cast("long")
        steps = steps.union(
            sizes.withColumn("run", F.expr(f"tree DIV {RUN ** (level + 1)}"))
            .join(runs.drop("tree"), "run")
            .select(
                "tree",
                height + level,
                F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)),
                F.col("run") * RUN,
                "children",
                "run",
            )
        )
    return steps


def prove_leaves(manifest: Manifest, claimed: Column) -> DataFrame:
    """Climb from every leaf with the hash ``claimed`` for it, a column of the leaves.

    Adds to the leaves: subroot, root, proof_sha256 (of all true siblings on the way up)
    and folded_root, which equals the root only if the claimed hash is the leaf's.
    """
    spark = manifest.leaves.sparkSession
    at = F.when(F.col("size") == 1, F.col("tree")).otherwise(F.col("leaf_no"))
    start = manifest.leaves.select("tree", "leaf_no", at.alias("at"), claimed.alias("claimed"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # every leaf climbs, however many there are
    try:
        climb = spark.sql(CLIMB, leaves=start, steps=manifest.steps, run=RUN, block_levels=BLOCK_LEVELS)
        climbed = written(climb, "climb")
    finally:
        spark.conf.set(limit, before)
    path = F.array_sort(F.collect_list(F.when(F.col("level") > 0, F.struct("level", "siblings"))))
    proofs = climbed.groupBy("tree", "leaf_no").agg(
        F.lower(F.hex(F.max_by("folded", "level"))).alias("folded_root"),
        F.sha2(F.lower(F.array_join(F.transform(path, lambda s: F.hex(s["siblings"])), "")), 256).alias("proof_sha256"),
    )
    proven = manifest.leaves.join(proofs, ["tree", "leaf_no"])
    # One row for each block of leaves, so that no subroot is joined with a whole large group.
    blocks = F.sequence(F.lit(0).cast("long"), F.expr(f"(leaves - 1) DIV {BLOCK}"))
    subroots = manifest.subroots.select("tree", "subroot", F.explode(blocks).alias("block"))
    return (
        proven.withColumn("block", F.expr(f"leaf_no DIV {BLOCK}"))
        .join(subroots, ["tree", "block"])
        .drop("tree", "leaf_no", "size", "block")
        .withColumn("root", F.lit(manifest.root))
    )
