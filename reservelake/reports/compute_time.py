"""A power-law model of run compute time, for grid capacity planning and slow run detection."""

from dataclasses import asdict, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reservelake.schemas import COMPLETED, columns
from reservelake.sources.tables import SnapshotTable

SLOW_RUN_THRESHOLD = 2
# Singular values of the feature covariance below this fraction of the largest are treated as zero.
COLLINEARITY_TOLERANCE = 1e-12


def get_training_runs(metadata_df: DataFrame) -> DataFrame:
    """Return completed runs with positive metrics, deduplicating reloaded records."""
    metric_cols = ("model_point_count", "node_count", "total_compute_seconds")
    return (
        metadata_df.filter(F.col("status") == COMPLETED)
        .filter(" AND ".join(f"{col_name} > 0" for col_name in metric_cols))
        .select("run_id", *metric_cols)
        .distinct()
    )


@dataclass(frozen=True)
class ComputeTimeModel:
    """ln(seconds) = intercept + size_exponent * ln(rows) + node_exponent * ln(nodes)."""

    intercept: float
    size_exponent: float
    node_exponent: float

    @classmethod
    def fit(cls, runs_df: DataFrame) -> "ComputeTimeModel":
        """Fit OLS on the output of ``get_training_runs``, using single-pass means and covariances."""
        log_cols = [
            F.ln(name)
            for name in ("model_point_count", "node_count", "total_compute_seconds")
        ]
        moments = runs_df.agg(
            F.array(*(F.zeroifnull(F.avg(log_col)) for log_col in log_cols)),
            F.array(
                *(
                    F.zeroifnull(F.covar_pop(a, b))
                    for a in log_cols[:2]
                    for b in log_cols
                )
            ),
        ).first()
        means = np.array(moments[0])
        covariances = np.reshape(moments[1], (2, 3))
        slopes = np.linalg.lstsq(
            covariances[:, :2], covariances[:, 2], rcond=COLLINEARITY_TOLERANCE
        )[0]
        return cls(float(means[2] - slopes @ means[:2]), *slopes.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ComputeTimeModel":
        """Load the most recently saved model from ``path``."""
        return cls(*cls._table(spark, path).read().first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a one-row table."""
        model_df = spark.range(1).withColumns(
            {name: F.lit(value) for name, value in asdict(self).items()}
        )
        self._table(spark, path).write(model_df)

    def predicted_seconds(self) -> Column:
        """Predict seconds for planned or actual runs from ``model_point_count`` and ``node_count``."""
        return F.exp(
            self.intercept
            + self.size_exponent * F.ln("model_point_count")
            + self.node_exponent * F.ln("node_count")
        )

    def assess(self, runs_df: DataFrame) -> DataFrame:
        """Score the output of ``get_training_runs``.

        Adds ``predicted_seconds``, ``slowdown`` (actual / predicted time) and ``is_slow``.
        """
        return (
            runs_df.withColumn("predicted_seconds", self.predicted_seconds())
            .withColumn(
                "slowdown", F.col("total_compute_seconds") / F.col("predicted_seconds")
            )
            .withColumn("is_slow", F.col("slowdown") > SLOW_RUN_THRESHOLD)
        )

    @classmethod
    def _table(cls, spark: SparkSession, path: str) -> SnapshotTable:
        return SnapshotTable(
            spark, path, columns(**{f.name: DoubleType() for f in fields(cls)})
        )
