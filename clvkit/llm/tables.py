"""Shared helpers: reading input tables and cutting lineage with written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    A lost executor then costs only a re-read of this table, and results of
    tasks that name files or partitions stay the same for every later reader.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, by: str, parts: int = 16) -> DataFrame:
    """Join rows with the one row of their group, however many rows a group has.

    The rows of a group are dealt to ``parts`` by column ``by``.  A group's row is copied
    only to the parts in which the group occurs, so small groups cost no copies.
    """
    dealt = rows.withColumn("group_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    places = dealt.select(key, "group_part").distinct().join(groups, key)
    return dealt.join(places, [key, "group_part"]).drop("group_part")


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Write rows in order; ``place`` rises with it and ``part`` numbers its ranges."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(placed.withColumn("place", F.monotonically_increasing_id()), "ordered")
    return placed.withColumn("part", F.shiftright("place", 33))
