"""Model parameter sets: fitted or stored, as literals or as columns.

A fitted or stored model is a small frozen dataclass that converts to and from
a one-row DataFrame.  Scoring functions take parameters as a mapping from name
to Column, so the same expression scores one literal set or, after a broadcast
cross join with the stored sets, every set at once.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BGNBD_NAMES = ("r", "alpha", "a", "b")
GAMMA_GAMMA_NAMES = ("p", "q", "v")
PARAM_NAMES = BGNBD_NAMES + GAMMA_GAMMA_NAMES


@dataclass(frozen=True)
class BGNBDParams:
    r: float
    alpha: float
    a: float
    b: float

    def cols(self) -> dict[str, Column]:
        return {k: F.lit(float(v)) for k, v in asdict(self).items()}


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float

    def cols(self) -> dict[str, Column]:
        return {k: F.lit(float(v)) for k, v in asdict(self).items()}

    @property
    def population_mean(self) -> float:
        return self.p * self.v / (self.q - 1.0)


@dataclass(frozen=True)
class FitResult:
    """Parameters of a penalised maximum-likelihood fit and how it ended."""

    params: BGNBDParams | GammaGammaParams
    objective: float
    converged: bool
    iterations: int

    def to_df(self, spark: SparkSession) -> DataFrame:
        names = [f.name for f in fields(self.params)]
        schema = ", ".join(f"{n} DOUBLE" for n in names) + ", objective DOUBLE, converged BOOLEAN, iterations INT"
        row = [float(getattr(self.params, n)) for n in names] + [
            float(self.objective),
            bool(self.converged),
            int(self.iterations),
        ]
        return spark.createDataFrame([tuple(row)], schema)


def column_params(names=PARAM_NAMES) -> dict[str, Column]:
    """Parameters read from columns of the same names."""
    return {n: F.col(n) for n in names}


def stored_params(model_params: DataFrame, param_set: str) -> tuple[BGNBDParams, GammaGammaParams]:
    """The stored parameter set ``param_set`` (one row of a fixed table)."""
    rows = model_params.where(F.col("param_set") == param_set).select(*PARAM_NAMES).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one parameter set named {param_set!r}, found {len(rows)}")
    row = rows[0]
    return (
        BGNBDParams(*(float(row[n]) for n in BGNBD_NAMES)),
        GammaGammaParams(*(float(row[n]) for n in GAMMA_GAMMA_NAMES)),
    )


def param_sets(model_params: DataFrame) -> DataFrame:
    """All stored parameter sets; Spark broadcasts them as long as they are small."""
    return model_params.select("param_set", *[F.col(c).cast("double").alias(c) for c in PARAM_NAMES])
