"""Imputation of missing product lines."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    when,
)

from tierhouse.functions.text import UNKNOWN

# L2 penalty expressed in rows: a word needs about this many occurrences to get a meaningful weight.
_PRIOR_ROWS = 4.0
# Each feature group has its own hash space, so no term is dropped and words cannot collide with category or cost.
_FEATURE_DIMENSIONS = {"words": 1 << 15, "category": 1 << 12, "cost": 1 << 10}


def impute_product_lines(products: DataFrame, holdout_start: date) -> DataFrame:
    """Predict the product line of dimension rows from name, category and cost with multinomial logistic regression.

    Unlabelled rows get the role `missing`. Labelled rows that start on or after `holdout_start` are held out
    for evaluation with the role `test`; the remaining labelled rows are used for training.
    """
    role = when(col("product_line") == UNKNOWN, "missing").when(
        col("start_date") >= lit(holdout_start), "test"
    )
    features_df = _with_features(products).withColumn("role", role)
    training_df = features_df.where(col("role").isNull())
    scoring_df = features_df.dropna(subset="role").drop("product_line")
    label_counts = dict(training_df.groupBy("product_line").count().collect())
    labels = sorted(label_counts)

    if len(labels) < 2:
        predictions = scoring_df.withColumn(
            "predicted_line", lit(labels[0] if labels else UNKNOWN)
        )
    else:
        penalty = _PRIOR_ROWS / sum(label_counts.values())
        # Fitting an intercept stalls the solver when classes are balanced; category and cost act as one instead.
        params = {
            "fitIntercept": False,
            "standardization": False,
            "maxIter": 40,
            "tol": 1e-4,
        }
        stages = [
            LogisticRegression(family="multinomial", regParam=penalty, **params),
            IndexToString(
                inputCol="prediction", outputCol="predicted_line", labels=labels
            ),
        ]
        indexed_df = StringIndexerModel.from_labels(
            labels, inputCol="product_line", outputCol="label"
        ).transform(training_df)
        predictions = Pipeline(stages=stages).fit(indexed_df).transform(scoring_df)
    return predictions.select("product_key", "product_number", "role", "predicted_line")


def _with_features(products: DataFrame) -> DataFrame:
    """Add a hashed `features` vector from the name tokens, category and log2 cost bucket."""
    terms = {
        "words": regexp_extract_all(
            lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
        ),
        "category": array(coalesce("category_id", lit(""))),
        "cost": array(floor(log2(greatest("cost", lit(1))))),
    }
    df = products
    for group, num_features in _FEATURE_DIMENSIONS.items():
        hasher = HashingTF(
            inputCol="terms",
            outputCol=f"{group}_features",
            numFeatures=num_features,
            binary=True,
        )
        df = hasher.transform(df.withColumn("terms", terms[group]))
    df = VectorAssembler(
        inputCols=[f"{group}_features" for group in _FEATURE_DIMENSIONS],
        outputCol="features",
    ).transform(df)
    # Replace the assembler's column metadata, which names every feature and would be serialized with each task.
    return df.select(
        *products.columns, col("features").alias("features", metadata={"hashed": True})
    )
