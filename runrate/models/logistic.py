"""Logistic regression that returns the fitted model as a native column expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, greatest, lit, log1p

from runrate.functions.columns import fill_null

# L2 penalty strong enough to prevent overfitting on a few hundred examples.
_RIDGE = 0.01
_TOLERANCE = 1e-5
_WEIGHT_DIGITS = 6


def indicators(name: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a column. Values outside ``categories`` set no indicator."""
    return {f"{name}_{category}": col(name) == category for category in categories}


def log_scale(value: Column | str) -> Column:
    """Apply ``log1p`` to a count or amount, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)))


def fit_probability(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit on ``examples`` and return a probability expression for rows with the same schema.

    Null features are imputed as 0. Unless both classes are present, fitting is skipped and every
    row gets the Laplace-smoothed positive rate.
    """
    feature_cols = [
        fill_null(feature.cast("double"), 0.0) for feature in features.values()
    ]
    row_count, positive_count = examples.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))

    model = LogisticRegression(regParam=_RIDGE, tol=_TOLERANCE, family="binomial").fit(
        examples.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            label.cast("double").alias("label"),
        )
    )
    # Round off floating-point noise caused by task ordering so that scores are reproducible.
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    intercept = lit(round(model.intercept, _WEIGHT_DIGITS))
    log_odds = sum(
        (feature * weight for feature, weight in zip(feature_cols, weights)), intercept
    )
    return 1 / (1 + exp(-log_odds))
