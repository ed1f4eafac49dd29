"""Shared Spark MLlib helpers for feature assembly and model fitting."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns into an MLlib `features` vector."""
    return array_to_vector(F.array(*feature_cols)).alias("features")


def predict_class_probabilities(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    classes: Sequence[str],
) -> DataFrame:
    """Fit a multinomial logistic regression and add `probabilities` to `test_df`, in the order of `classes`.

    One all-zero example per class acts as a prior, so classes missing from `train_df` keep a non-zero probability.
    """
    class_index = F.array_position(F.lit(list(classes)), F.col(label_col)) - 1
    prior = train_df.sparkSession.range(len(classes), numPartitions=1).select(
        "id", *[F.lit(0.0) for _ in feature_cols]
    )
    examples = train_df.select(class_index.alias("label"), *feature_cols).union(prior)
    regression = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
    model = regression.fit(examples.select("label", feature_vector(feature_cols)))
    scored = model.transform(test_df.select("*", feature_vector(feature_cols)))
    return scored.select(
        *test_df.columns, vector_to_array("probability").alias("probabilities")
    )
