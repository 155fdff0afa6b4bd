"""Fit MLlib linear models and return them as column expressions, so scoring needs no vectors."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, exp, expr, lit


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column:
    """Fit a logistic regression on a boolean label and return its probability expression.

    If either class is missing from the training data, skip fitting and return the Laplace-smoothed
    positive rate as a constant.
    """
    total_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    estimator = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4)
    model = estimator.fit(_labelled_vectors(train_df, feature_cols, label_col))
    return 1 / (1 + exp(-_weighted_sum(model, feature_cols)))


def fit_ridge_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> Column | None:
    """Fit a ridge regression and return its prediction, or None if the label never varies."""
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return None
    estimator = LinearRegression(regParam=penalty, solver="normal")
    return _weighted_sum(
        estimator.fit(_labelled_vectors(train_df, feature_cols, label_col)),
        feature_cols,
    )


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into the ``features`` vector column that MLlib expects."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _labelled_vectors(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    return with_feature_vector(df, feature_cols).selectExpr(
        "features", f"double({label_col}) AS label"
    )


def _weighted_sum(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the model's linear predictor as a column expression.

    Coefficients are rounded to six decimal places to remove floating-point noise caused by
    summation order, so that reruns are reproducible.
    """
    weights = zip(feature_cols, model.coefficients.toArray(), strict=True)
    terms = [f"{weight:.6f}D * double({name})" for name, weight in weights]
    return expr(" + ".join([f"{model.intercept:.6f}D", *terms]))
