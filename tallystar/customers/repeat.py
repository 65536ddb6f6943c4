"""Repeat purchase prediction.

Each training example is a point-in-time snapshot of a customer's history, labeled with whether
they purchased again within a given window. All labels are known by the cutoff. Snapshots are
spread over the available history and the window length is a feature, so the model can train on
short and long histories alike. It is then scored at the cutoff for the full horizon.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.sources.sales import CUSTOMER_KEYS
from tallystar.storage.scratch import materialize

HORIZON_DAYS = 180
TRAINING_SNAPSHOTS = 3
REGULARIZATION = 0.001

# Strength of the prior that shrinks coefficients toward zero, as a number of examples.
PRIOR_EXAMPLES = 5


def backtest(purchases: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each customer's purchase ``probability`` and actual outcome for the holdout period.

    The cutoff is ``horizon_days`` before the latest purchase. Purchases after the cutoff are
    used only for the ``returned`` label.
    """
    purchases_with_day = purchases.withColumn("day", F.unix_date("sale_date"))
    first_day, last_day = (
        purchases_with_day.agg(F.min("day"), F.max("day")).fillna(0).first()
    )
    cutoff = last_day - horizon_days
    step_days = max(
        min((cutoff - first_day) // (TRAINING_SNAPSHOTS + 1), horizon_days // 2), 1
    )
    snapshots = (
        _purchase_history_as_of(cutoff - n * step_days, horizon_days)
        for n in range(TRAINING_SNAPSHOTS + 1)
    )
    histories = materialize(
        purchases_with_day.groupBy(CUSTOMER_KEYS).agg(F.array(*snapshots).alias("at"))
    )

    def build_examples(*snapshot_windows: tuple[int, float]) -> DataFrame:
        """Build features and labels for existing customers per (snapshot index, window days)."""
        snapshot_cols = (
            F.col("at")[n].withField("days", F.lit(float(days)))
            for n, days in snapshot_windows
        )
        examples = histories.select(
            *CUSTOMER_KEYS, F.inline(F.array(*snapshot_cols))
        ).filter("purchases > 0")
        returned = F.coalesce(F.col("wait_days") <= F.col("days"), F.lit(False))
        return examples.withColumns(
            {**_build_features(horizon_days), "returned": returned}
        )

    label_windows = {
        n: min(n * step_days, horizon_days) for n in range(1, TRAINING_SNAPSHOTS + 1)
    }
    training_examples = build_examples(
        *(
            (n, days * fraction)
            for n, days in label_windows.items()
            for fraction in (0.5, 1)
        )
    )
    assembler = VectorAssembler(
        inputCols=list(_build_features(horizon_days)), outputCol="features"
    )
    predictions = _fit_model(training_examples, assembler).transform(
        assembler.transform(build_examples((0, horizon_days)))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select(*CUSTOMER_KEYS, "recency_days", "returned", probability)


def _purchase_history_as_of(snapshot_day: int, horizon_days: int) -> Column:
    """Summarize purchases as of an epoch day, including ``wait_days`` until the next purchase."""
    age_days = F.lit(snapshot_day) - F.col("day")
    past_age_days = F.when(age_days >= 0, age_days)
    return F.struct(
        F.min(past_age_days).alias("recency_days"),
        F.max(past_age_days).alias("tenure_days"),
        F.count(past_age_days).alias("purchases"),
        F.count_if(past_age_days < horizon_days // 2).alias("latest_purchases"),
        F.min(F.when(age_days < 0, -age_days)).alias("wait_days"),
    )


def _build_features(horizon_days: int) -> dict[str, Column]:
    recency = F.col("recency_days")
    smoothed_interval = (F.col("tenure_days") - recency + horizon_days) / F.col(
        "purchases"
    )
    return {
        "root_recency": F.sqrt(recency),
        "log_latest_purchases": F.log1p("latest_purchases"),
        "log_gaps_missed": F.log1p(recency / smoothed_interval),
        # Longer windows have diminishing returns because some customers have churned permanently.
        "time_given": F.col("days") / (F.col("days") + horizon_days / 9),
    }


def _fit_model(
    examples: DataFrame, assembler: VectorAssembler
) -> LogisticRegressionModel:
    """Fit a logistic regression, adding a row of feature means per class so a fit always exists."""
    feature_cols = assembler.getInputCols()
    num_examples, *means = (
        examples.agg(F.count("*"), *map(F.avg, feature_cols)).fillna(0).first()
    )
    synthetic_examples = examples.sparkSession.range(2).select(
        *map(F.lit, means), F.col("id") == 1
    )
    training_data = examples.select(*feature_cols, "returned").union(synthetic_examples)
    training_data = training_data.withColumn("label", F.col("returned").cast("double"))
    estimator = LogisticRegression(
        regParam=REGULARIZATION + PRIOR_EXAMPLES / (num_examples + 2)
    )
    return estimator.fit(assembler.transform(training_data))
