"""Predict and explain churn with a ridge logistic regression and a random forest.

Features must be non-null, and training rows must be labelled 0 (retained) or 1 (churned).
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count_if,
    exp,
    floor,
    lit,
    posexplode,
    try_divide,
)

from tallyloom.models.features import Scaling, checkpoint_deterministically
from tallyloom.sources import files
from tallyloom.workspace import run_concurrently

MODEL_TYPES = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
}

FOREST_TREES = 100
# Beyond this depth, holdout accuracy gains are within the margin of error and training is much slower.
FOREST_DEPTH = 10

# A fit has converged once a Newton step changes no coefficient by more than this.
STEP_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 10


def _prepare_training_data(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> tuple[Scaling, DataFrame, float | None]:
    """Return the fitted scaling, the training data in MLlib format, and the churn rate."""
    checkpointed_df = checkpoint_deterministically(
        df.select(key, label, *features), key
    )
    scaling = Scaling.fit(checkpointed_df, features)
    training_df = checkpointed_df.select(
        scaling.vector(), col(label).cast("double").alias("label")
    )
    return scaling, training_df, training_df.agg(avg("label")).first()[0]


def _has_both_classes(churn_rate: float | None) -> bool:
    return churn_rate is not None and 0 < churn_rate < 1


def _ridge_logistic(n_rows: int) -> LogisticRegression:
    # MLlib regularises the mean loss; regParam = 1 / n is equivalent to the summed loss with C = 1.
    return LogisticRegression(regParam=1 / n_rows, standardization=False)


@dataclass(frozen=True)
class ChurnModels:
    """The fitted scaling, the training churn rate, and the classifiers keyed by name.

    ``classifiers`` is empty unless the training data contains both classes.
    """

    scaling: Scaling
    churn_rate: float | None
    classifiers: Mapping[str, ProbabilisticClassificationModel]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        seed: int,
        forest_depth: int = FOREST_DEPTH,
    ) -> ChurnModels:
        """Fit the scaling and both classifiers on ``train`` only."""
        scaling, training_df, churn_rate = _prepare_training_data(
            train, key, features, label
        )
        if not _has_both_classes(churn_rate):
            return cls(scaling, churn_rate, {})
        estimators = {
            "logistic": _ridge_logistic(scaling.n_rows),
            "forest": RandomForestClassifier(
                numTrees=FOREST_TREES,
                maxDepth=forest_depth,
                featureSubsetStrategy="sqrt",
                seed=seed,
                # Cache each row's node ID per tree to avoid traversing from the root at every level.
                # Checkpointing this cache only pays off when a level takes several passes.
                cacheNodeIds=True,
                checkpointInterval=forest_depth + 2,
            ),
        }
        models = run_concurrently(
            train.sparkSession,
            lambda estimator: estimator.fit(training_df),
            estimators.values(),
        )
        return cls(scaling, churn_rate, dict(zip(estimators, models)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add each model's churn probability as ``p_<name>``.

        Without classifiers, fall back to the only label seen in training, or 0.5 if there was none.
        """
        if not self.classifiers:
            fallback = 0.5 if self.churn_rate is None else self.churn_rate
            return df.withColumns({f"p_{name}": lit(fallback) for name in MODEL_TYPES})
        scored_df = self._alike_together(df).select("*", self.scaling.vector())
        for name, model in self.classifiers.items():
            score_col = f"p_{name}"
            output_params = {
                model.probabilityCol: score_col,
                model.rawPredictionCol: "",
                model.predictionCol: "",
            }
            scored_df = model.transform(scored_df, output_params)
            scored_df = scored_df.withColumn(
                score_col, vector_to_array(col(score_col))[1]
            )
        return scored_df.drop("features")

    def _alike_together(self, df: DataFrame) -> DataFrame:
        """Sort each partition by binned features to improve cache locality in tree traversal."""
        importances = self.classifiers["forest"].featureImportances.toArray()
        scaled_features = self.scaling.standardised()
        sort_keys = [
            floor(scaled_features[index]) for index in np.argsort(-importances).tolist()
        ]
        return df.sortWithinPartitions(*sort_keys)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models to a new directory. The metadata is written last as a success marker."""
        run_concurrently(
            spark,
            lambda name: self.classifiers[name].save(f"{path}/{name}"),
            self.classifiers,
        )
        metadata = {"scaling": asdict(self.scaling), "churn_rate": self.churn_rate}
        files.create_text(spark, f"{path}/training.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnModels:
        """Load saved models from ``path``."""
        metadata = json.loads(files.read_text(spark, f"{path}/training.json"))
        names = list(MODEL_TYPES) if _has_both_classes(metadata["churn_rate"]) else []
        models = run_concurrently(
            spark, lambda name: MODEL_TYPES[name].load(f"{path}/{name}"), names
        )
        return cls(
            Scaling(**metadata["scaling"]),
            metadata["churn_rate"],
            dict(zip(names, models)),
        )


def classification_metrics(
    scored_df: DataFrame, label: str, probability: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, accuracy, and class 1 precision and recall at threshold 0.5.

    Rows with a null probability are excluded.
    """
    actual = col(label) == 1
    predicted = col(probability) > 0.5
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return (
        scored_df.groupBy(*by)
        .agg(
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & actual).alias("fn"),
            count_if(~predicted & ~actual).alias("tn"),
        )
        .withColumns(
            {
                "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
                "precision_1": try_divide(tp, tp + fp),
                "recall_1": try_divide(tp, tp + fn),
            }
        )
    )


@dataclass(frozen=True)
class LogisticSummary:
    """Logistic regression coefficients by term, with convergence diagnostics."""

    scaling: Scaling
    coefficients: dict[str, float]
    iterations: int
    last_step: float

    @property
    def converged(self) -> bool:
        """Whether the last Newton step was within tolerance."""
        return self.last_step <= STEP_TOLERANCE

    def odds_ratios(self) -> list[tuple[str, float | None, float | None, float]]:
        """Return each term's name, mean, standard deviation, and odds ratio per standard deviation."""
        means = self.scaling.means
        deviations = self.scaling.deviations
        return [
            (term, means.get(term), deviations.get(term), math.exp(coefficient))
            for term, coefficient in self.coefficients.items()
        ]


def fit_logistic_summary(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> LogisticSummary | None:
    """Fit the ridge logistic regression to convergence; return None unless both classes occur.

    MLlib stops when the loss plateaus, which can leave the coefficients of correlated features
    wrong in the third digit. A few Newton steps, each one pass over the data, refine the fit.
    """
    scaling, training_df, churn_rate = _prepare_training_data(df, key, features, label)
    if not _has_both_classes(churn_rate):
        return None
    model = _ridge_logistic(scaling.n_rows).fit(training_df)
    weights = np.append(model.coefficients.toArray(), model.intercept)
    step_sizes: list[float] = []
    while len(step_sizes) < _MAX_NEWTON_STEPS and not (
        step_sizes and step_sizes[-1] <= STEP_TOLERANCE
    ):
        step = _newton_step(training_df, weights)
        weights -= step
        step_sizes.append(float(np.abs(step).max()))
    coefficients = dict(zip([*features, "intercept"], weights.tolist()))
    return LogisticSummary(
        scaling,
        coefficients,
        model.summary.totalIterations + len(step_sizes),
        step_sizes[-1],
    )


def _newton_step(training_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute a Newton step, aggregating the gradient and Hessian by term (intercept last)."""
    x = [col("x")[term] for term in range(len(weights))]
    margin = sum(value * weight for value, weight in zip(x, weights.tolist()))
    probability, x_i = col("chance"), col("own")
    curvature = probability * (1 - probability) * x_i
    derivatives_df = (
        training_df.select(
            "label", array_append(vector_to_array(col("features")), 1.0).alias("x")
        )
        .withColumn("chance", 1 / (1 + exp(-margin)))
        .select("*", posexplode("x").alias("term", "own"))
        .groupBy("term")
        .agg(
            F.sum((probability - col("label")) * x_i),
            *[F.sum(curvature * x_j) for x_j in x],
        )
    )
    derivatives = np.array(sorted(derivatives_df.collect()))
    penalty = np.diag([1.0] * (len(weights) - 1) + [0.0])
    return np.linalg.solve(
        derivatives[:, 2:] + penalty, derivatives[:, 1] + penalty @ weights
    )
