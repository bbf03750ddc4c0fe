"""Training, evaluation, scoring and interpretation of member churn models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.columns import first_match, unpivot
from tallyloom.models.churn import (
    FOREST_DEPTH,
    MODEL_TYPES,
    ChurnModels,
    classification_metrics,
    fit_logistic_summary,
)
from tallyloom.models.features import is_held_out
from tallyloom.operators.joins import union_all
from tallyloom.plans.gym.members import (
    FEATURES,
    KEY_COL,
    LABEL_COL,
    find_incomplete_members,
)
from tallyloom.plans.inputs import load_table
from tallyloom.sources.outputs import write_output_tables
from tallyloom.sources.tables import create_literal_table, read_table
from tallyloom.workspace import create_scratch_dir

TEST_FRACTION = 0.2
DEFAULT_SEED = 0


def churn_model_job(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    test_fraction: float = TEST_FRACTION,
    forest_depth: int = FOREST_DEPTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a logistic regression and a random forest, and evaluate both on the test set.

    Outputs ``evaluation`` (metrics per model) and ``left_out`` (members excluded for missing
    values).
    """
    members = load_table(spark, data_dir, "gym_members")
    split_members = _assign_train_test_split(members, test_fraction, seed)
    models = _fit_models(split_members, seed, forest_depth)
    predictions = models.score(
        split_members.filter(col("split_name") == "test")
    ).select(
        LABEL_COL, unpivot({name: f"p_{name}" for name in MODEL_TYPES}, "model", "p")
    )
    placeholder_rows = create_literal_table(spark, zip(MODEL_TYPES), "model string")
    metrics = classification_metrics(
        union_all([predictions, placeholder_rows]), LABEL_COL, "p", ["model"]
    )

    n_train = lit(models.scaling.n_rows).cast("bigint")
    n_test = col("tp") + col("fp") + col("fn") + col("tn")
    evaluation = metrics.select(
        "model",
        (n_train + n_test).alias("n_members"),
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        *metrics.drop("model").columns,
    )
    excluded_members = find_incomplete_members(members, [*FEATURES, LABEL_COL])
    return write_output_tables(
        {"evaluation": evaluation, "left_out": excluded_members}, output_dir
    )["evaluation"]


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    test_fraction: float = TEST_FRACTION,
    forest_depth: int = FOREST_DEPTH,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save both models, then reload them and score all members with complete features.

    Outputs ``scores``, where ``split_name`` marks each member as part of the training set
    ('train'), part of the test set ('test') or unlabelled ('new').
    """
    members = _assign_train_test_split(
        load_table(spark, data_dir, "gym_members"), test_fraction, seed
    )
    model_dir = model_dir or create_scratch_dir(spark, "churn-models")
    _fit_models(members, seed, forest_depth).save(spark, model_dir)
    scores = ChurnModels.load(spark, model_dir).score(members).drop(*FEATURES)
    return write_output_tables({"scores": scores}, output_dir)["scores"]


def score_members(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Score a new member snapshot with saved models, without retraining."""
    members = read_table(spark, data_dir, "gym_members").dropna(subset=FEATURES)
    return ChurnModels.load(spark, model_dir).score(members).drop(*FEATURES)


def _assign_train_test_split(
    members: DataFrame, test_fraction: float, seed: int
) -> DataFrame:
    has_label = col(LABEL_COL).isin(0, 1)
    split_rules = [
        (has_label & is_held_out(KEY_COL, test_fraction, seed), "test"),
        (has_label, "train"),
    ]
    return members.dropna(subset=FEATURES).withColumn(
        "split_name", first_match(split_rules, "new")
    )


def _fit_models(members: DataFrame, seed: int, forest_depth: int) -> ChurnModels:
    train_df = members.filter(col("split_name") == "train")
    return ChurnModels.fit(train_df, KEY_COL, FEATURES, LABEL_COL, seed, forest_depth)


def churn_odds_ratios(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the churn odds ratio for a one standard deviation increase in each feature.

    Outputs ``odds_ratios`` and ``convergence`` (fit diagnostics). Both are empty unless the data
    contains both retained and churned members.
    """
    members = load_table(spark, data_dir, "gym_members").dropna(subset=FEATURES)
    summary = fit_logistic_summary(
        members.filter(col(LABEL_COL).isin(0, 1)), KEY_COL, FEATURES, LABEL_COL
    )
    outputs = {
        "odds_ratios": create_literal_table(
            spark,
            summary.odds_ratios() if summary else [],
            "term string, mean double, deviation double, odds_ratio double",
        ),
        "convergence": create_literal_table(
            spark,
            (
                [(summary.converged, summary.iterations, summary.last_step)]
                if summary
                else []
            ),
            "converged boolean, iterations int, last_step double",
        ),
    }
    return write_output_tables(outputs, output_dir)["odds_ratios"]
