"""Secrets in texts: keyed values, access identifiers, hex strings and linked parts.

Strong patterns are reported wherever they match.  Weak candidates, such as a bare
40-character string or a service address, mean little alone.  They are reported
only where the part that completes them lies in the same scope: a secret near an
access identifier, an address near an identifier and a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.llm.tables import read_table

ASSIGN = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Weak parts: a bare secret of 40 characters, and the address of a service.  A secret may
#: directly follow ``=``, as in environment files.
BARE_SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?"
KINDS = ("assign", "access", "hex", "bare_secret", "endpoint")
MIN_VALUE = 6
SCOPE = 400  # characters between parts that belong together
CHUNK = 256


def _running_starts(lengths: Column) -> Column:
    """Sum of all earlier lengths for each entry.

    Works in chunks, since adding to an array copies it.
    """

    def starts(values: Column) -> Column:
        return F.aggregate(
            values,
            F.struct(F.array().cast("array<long>").alias("starts"), F.lit(0).cast("long").alias("sum")),
            lambda s, x: F.struct(
                F.concat(s["starts"], F.array(s["sum"])).alias("starts"), (s["sum"] + x).alias("sum")
            ),
        )

    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / CHUNK).cast("int")),
        lambda i: starts(F.slice(lengths, i * CHUNK + 1, F.lit(CHUNK))),
    )
    return F.flatten(
        F.zip_with(
            chunks,
            starts(F.transform(chunks, lambda c: c["sum"]))["starts"],
            lambda chunk, base: F.transform(chunk["starts"], lambda s: s + base),
        )
    )


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:long,kind:int,end:long>>")


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    # Gap and match alternate, so a match starts after all earlier gaps and matches.
    steps = F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
    located = F.zip_with(
        F.arrays_zip(matches.alias("match"), F.slice(_running_starts(steps), F.lit(1), F.size(matches)).alias("from")),
        F.slice(gaps, F.lit(1), F.size(matches)),
        lambda m, gap: F.struct(
            (m["from"] + F.length(gap)).alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            (m["from"] + F.length(gap) + F.length(m["match"])).alias("end"),
            m["match"].alias("match"),
        ),
    )
    if kind == "assign":
        located = F.filter(located, lambda m: F.length(F.regexp_extract(m["match"], pattern, 2)) >= MIN_VALUE)
    plain = F.transform(
        located, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))
    )
    return F.when(text.rlike(pattern), plain).otherwise(_no_spans())


def linked_parts(docs: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """Weak parts that complete each other, one row of ``key`` and ``linked`` per text.

    Parts join by interval: for every weak part, the nearest identifier and secret
    before and after it are known from one ordered pass, and it counts if they end or
    start within the scope.  Only texts with an access identifier are looked at.
    """
    body = F.col(text)
    parts = [
        spans(body, pattern, kind)
        for pattern, kind in zip((ASSIGN, ACCESS, BARE_SECRET, ENDPOINT), ("assign", "access", "bare_secret", "endpoint"))
    ]
    found = docs.where(body.rlike(ACCESS)).select(*key, F.explode(F.concat(*parts)).alias("p")).distinct()
    access, assign, bare, endpoint = (KINDS.index(k) for k in ("access", "assign", "bare_secret", "endpoint"))
    order = [F.col("p.start"), F.col("p.kind")]
    before = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*key).orderBy(*[c.desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def near(kinds: list[int]) -> Column:
        is_kind = F.col("p.kind").isin(kinds)
        earlier = F.max(F.when(is_kind, F.col("p.end"))).over(before)
        later = F.min(F.when(is_kind, F.col("p.start"))).over(after)
        return F.coalesce(F.col("p.start") - earlier <= SCOPE, F.lit(False)) | F.coalesce(
            later - F.col("p.end") <= SCOPE, F.lit(False)
        )

    marked = found.select(
        *key, "p", near([access]).alias("has_access"), near([assign, bare]).alias("has_secret")
    )
    complete = marked.where(
        F.col("has_access")
        & ((F.col("p.kind") == bare) | ((F.col("p.kind") == endpoint) & F.col("has_secret")))
    )
    return complete.groupBy(*key).agg(F.collect_list("p").alias("linked"))


def _searched(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, and its ``secrets`` beside it (see ``find_secrets``)."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce("text", F.lit("")).alias("body"),
    )
    strong = F.concat(
        *[
            spans(F.col("body"), pattern, kind)
            for pattern, kind in ((ASSIGN, "assign"), (ACCESS, "access"), (HEX, "hex"))
        ]
    )
    has_access = F.col("body").contains(ACCESS[:4])
    alone = rows.where(~has_access).select("row", F.array_sort(strong).alias("secrets"))
    keyed = rows.where(has_access).withColumn("digest", F.sha2("body", 256))
    linked = linked_parts(keyed, ["digest"], "body")
    together = (
        keyed.withColumn("strong", strong)
        .join(linked, "digest", "left")
        .select(
            "row", F.array_sort(F.concat("strong", F.coalesce("linked", _no_spans()))).alias("secrets")
        )
    )
    return alone.union(together)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to every row: spans (start, kind, end) in order, weak ones if linked.

    ``kind`` is an index into ``KINDS``.  Null and empty texts have no spans.  All
    rows and other columns stay; an earlier column ``secrets`` is replaced.  Equal texts
    have equal spans.
    """
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() != "secrets"]
    return _searched(docs).select(*kept, "secrets")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts; spans that overlap are replaced as one.

    Service addresses are no secrets and stay.  Rows and all other columns stay as they are.
    """
    hidden = F.filter("secrets", lambda s: s["kind"] != KINDS.index("endpoint"))
    start = F.struct(F.array().cast("array<string>").alias("kept"), F.lit(0).cast("long").alias("at"))
    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] < state["at"], F.struct(
            state["kept"].alias("kept"), F.greatest(state["at"], span["end"]).alias("at")
        )).otherwise(F.struct(F.concat(state["kept"], F.array(gap, F.lit(mask))).alias("kept"), span["end"].alias("at")))

    masked = F.aggregate(
        hidden,
        start,
        step,
        lambda state: F.concat(
            F.array_join(state["kept"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
        ),
    )
    whole = F.when(F.size(hidden) > 0, masked).otherwise(text)
    return _searched(docs).select(
        *[whole.alias(c) if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts of strong kinds, a digest of their spans and all spans.

    Spans are written ``kind:start:end`` in order of start, joined by commas.
    """
    found = find_secrets(docs.select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"] < 3)
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(items: Column) -> Column:
        return F.array_join(
            F.transform(items, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
        )

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, by kind and place."""
    return secret_report(read_table(spark, folder, "documents"))
