"""Linear models that are trained on the cluster, saved as coefficients, and applied as column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hoopstats.sources import storage
from hoopstats.sources.warehouse import Warehouse

# L2 regularisation keeps least squares solvable when features are constant or collinear.
_REG_PARAM = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column, an intercept, and holdout evaluation metrics.

    ``variance`` is the residual variance of a least-squares fit on its training rows, or None if there were none.
    """

    weights: dict[str, float]
    intercept: float = 0.0
    metrics: dict[str, float | None] = field(default_factory=dict)
    variance: float | None = None

    @classmethod
    def least_squares(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        sample_weight: str = "1",
    ) -> LinearModel:
        """Fit by weighted least squares. Empty input yields a model that predicts 0.

        A single aggregation computes the Gram matrix, and only that small system is solved on the driver.
        """
        columns = ["1", *features, label]
        upper_indices = np.triu_indices(len(columns))
        products = (
            f"sum(double({sample_weight}) * {columns[i]} * {columns[j]})"
            for i, j in zip(*upper_indices)
        )
        sums = df.selectExpr(*products).first()
        if not sums[0]:
            return cls({})
        moments = np.zeros((len(columns), len(columns)))
        moments[upper_indices] = moments.T[upper_indices] = np.array(sums) / sums[0]
        means = moments[0, 1:]
        covariance = moments[1:, 1:] - np.outer(means, means)
        weights = np.linalg.solve(
            covariance[:-1, :-1] + _REG_PARAM * np.eye(len(features)),
            covariance[:-1, -1],
        )
        intercept = means[-1] - weights @ means[:-1]
        variance = covariance[-1, -1] - weights @ covariance[:-1, -1]
        return cls(
            dict(zip(features, weights.tolist())),
            float(intercept),
            variance=max(float(variance), 0.0),
        )

    @classmethod
    def log_odds(
        cls, df: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel:
        """Fit the log odds of a boolean label by logistic regression with no intercept. Predicts 0 if fit on no rows."""
        if df.isEmpty():
            return cls({})
        labelled = df.withColumn("label", col(label).cast("double"))
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(labelled)
        model = LogisticRegression(fitIntercept=False, regParam=0.01, tol=1e-5).fit(
            vectors
        )
        return cls(dict(zip(features, model.coefficients.toArray().tolist())))

    def prediction(self) -> Column:
        """Return the intercept plus the weighted sum of the features, or null if any feature is null."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model as a JSON file in the warehouse's ``models`` folder."""
        storage.write_text(
            warehouse.spark,
            warehouse.folder("models", f"{name}.json"),
            json.dumps(asdict(self)),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> LinearModel:
        """Load a saved model."""
        return cls(
            **json.loads(
                storage.read_text(
                    warehouse.spark, warehouse.folder("models", f"{name}.json")
                )
            )
        )
