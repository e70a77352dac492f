"""CSV files whose columns are found by header name, in whatever order each file has them."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvkit.session import checkpoint_dir

#: Quotes are doubled inside quoted fields, which may hold line breaks; spaces belong to the text.
#: Lines with too many or too few fields raise an error.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}


def read_named_csv(
    spark: SparkSession, path: str, names: Sequence[str], options: Mapping[str, str] | None = None
) -> DataFrame:
    """The columns ``names`` of all CSV files at ``path``, as text; an empty field is NULL.

    Each file starts with a header that holds all ``names``, in any order and beside
    any others; a file without one raises an error.  All files have equally many
    columns.  The headers, one row per file, are written to the shared folder first,
    so that Spark knows their size when it joins them to the lines.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **(options or {}), "header": False})
    width = len(reader.csv(path).columns)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    rows = reader.schema(schema).csv(path).select(
        F.col("_metadata.file_path").alias("file"), F.array(*schema.names).alias("fields")
    )
    is_header = F.size(F.array_except(F.array(*map(F.lit, names)), "fields")) == 0
    headers_path = f"{checkpoint_dir(spark).rstrip('/')}/csv-headers-{uuid.uuid4().hex}"
    rows.where(is_header).groupBy("file").agg(
        F.min("fields").alias("header"), F.max("fields").alias("other_header")
    ).write.parquet(headers_path)
    headers = spark.read.parquet(headers_path)

    problem = F.concat(F.lit(f"no single header with {', '.join(names)} in "), F.col("file"))
    single = F.col("header") == F.col("other_header")
    places = {f"place_{i}": F.array_position("header", F.lit(name)).cast("int") - 1 for i, name in enumerate(names)}
    is_line = F.when(single, F.col("fields") != F.col("header")).otherwise(F.raise_error(problem).cast("boolean"))
    lines = rows.join(headers.withColumns(places), "file", "left").where(is_line)
    return lines.select(
        *(F.nullif(F.get("fields", F.col(place)), F.lit("")).alias(name) for place, name in zip(places, names, strict=True))
    )
