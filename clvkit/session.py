"""Session helpers: the shared work folder and lineage cuts.

Multi-pass work (model fits, exact quantiles, the whole run) reuses
intermediate tables.  They are cut from their lineage with a reliable
``checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``,
so that a lost executor never forces a re-read of the raw input.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from the session.  Only a local session without one gets a new
    private folder; a cluster session must name a shared folder, since a
    machine-local folder is invisible to the other executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="clvkit-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Where jobs leave their output, the same in every application.

    ``spark.clvkit.output.dir`` names it; unset, it is ``clvkit-output`` in the
    session's warehouse folder.
    """
    chosen = spark.conf.get("spark.clvkit.output.dir", None)
    return (chosen or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/clvkit-output").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return a DataFrame reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly to all cores before CPU-heavy work on a small table."""
    spark = df.sparkSession
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(spark.sparkContext.defaultParallelism, shuffled))
