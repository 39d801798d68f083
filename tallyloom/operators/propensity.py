"""Train and evaluate propensity models for binary outcomes."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, expr, lit

from tallyloom.sources.scratch import materialize


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression of the 0/1 `label_col` on `features`, which are non-null SQL expressions.

    Returns the model as a column expression that can score any DataFrame on which the features can be
    computed. Identical examples are first aggregated into one weighted row, so the solver's cost depends
    only on the distinct examples. If either class is missing, the model is the smoothed base rate.
    """
    feature_cols = [expr(f"double({feature})") for feature in features]
    weighted_df = materialize(
        train_df.groupBy(
            array(*feature_cols).alias("values"), F.col(label_col).alias("label")
        ).count()
    )
    class_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        return lit((class_counts.get(1, 0) + 1) / (total + 2))

    estimator = LogisticRegression(
        weightCol="count", regParam=1 / total, maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(F.col("values")))
    )
    terms = (
        col * weight
        for col, weight in zip(
            feature_cols, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of metrics: calibration, Brier scores for the model and a constant baseline, and ROC AUC.

    AUC uses probabilities truncated to four decimal places, so its window processes at most 10,001 rows.
    """
    bins = predictions.groupBy(expr(f"floor({probability_col} * 10000) AS band")).agg(
        expr(f"double(sum({label_col})) AS yes"),
        expr(f"double(count(*) - sum({label_col})) AS no"),
        expr(f"sum({probability_col}) AS expected"),
        expr(f"sum(pow({probability_col} - {label_col}, 2)) AS error"),
    )
    return bins.selectExpr(
        "*", "sum(no) OVER (ORDER BY band) - no / 2 AS outranked"
    ).selectExpr(
        "bigint(sum(yes + no)) AS rows",
        "sum(yes) / sum(yes + no) AS actual_share",
        "sum(expected) / sum(yes + no) AS mean_probability",
        "sum(error) / sum(yes + no) AS squared_error",
        "sum(yes) * sum(no) / pow(sum(yes + no), 2) AS constant_guess_error",
        "try_divide(sum(yes * outranked), sum(yes) * sum(no)) AS roc_area",
    )
