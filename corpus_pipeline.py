"""Prepares a document corpus for model training.

Toxic documents go, one document of each group of near-duplicates stays, secrets
are masked, and what is left is packed into training sequences.  Every stage reads
what the stage before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvkit.llm.packing import pack_documents
from clvkit.llm.secrets import mask_secrets
from clvkit.llm.simhash import group_near_duplicates
from clvkit.llm.tables import read_table, written
from clvkit.llm.toxicity import rate_toxicity

TOXIC = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and the whole row in one column, so that no name of its columns matters."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are less likely toxic than not; null and empty texts too."""
    rated = rate_toxicity(_packed(docs), read_table(spark, folder, "labels"))
    return rated.where(F.col("toxicity") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group; of equal rows, one."""
    first = group_near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.col("doc_id").alias("first_id")).distinct()
    kept = _packed(docs).join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    equal = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return kept.withColumn("copy", F.row_number().over(equal)).where("copy = 1").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask passwords, keys and tokens; all documents stay."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
