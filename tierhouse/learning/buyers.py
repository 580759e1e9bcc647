"""Buyer segmentation and repeat-purchase propensity models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    count_if,
    datediff,
    exp,
    explode,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tierhouse.reports.buyers import compute_rfm_metrics, filter_valid_purchases
from tierhouse.sources.scratch import materialize

_RFM_COLUMNS = ["recency_days", "order_count", "total_sales"]
_SEED = 7
# Number of past horizons used to train the repeat-purchase model. Two half-year horizons cover every season.
_TRAINING_HORIZONS = 2


def segment_buyers(sales: DataFrame, as_of: date, num_segments: int = 5) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardized recency, frequency and monetary (RFM) metrics.

    Segments are numbered from 0 in ascending order of spend, so their meaning is stable across runs.
    """
    buyers = materialize(compute_rfm_metrics(sales, as_of), "buyers")
    log_metrics = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    stats = buyers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_metrics
        )
    ).first()
    if not any(varies for _, _, varies in stats):
        return buyers.withColumn("segment", lit(0))

    scaled = [
        (col - mean) / stddev if varies else lit(0.0)
        for col, (mean, stddev, varies) in zip(log_metrics, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=5e-3).fit(features_df)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *buyers.columns, get(segment_ids, "prediction").alias("segment")
    )


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Predict the probability that each customer who bought before `cutoff` orders within the following `horizon`.

    A logistic regression is trained on buyer snapshots from one and two horizons earlier, so sales on or after
    the cutoff never leak into training. `bought_again` is the actual outcome, for evaluation.
    """
    snapshots = materialize(_build_snapshots(sales, cutoff, horizon), "buyer-snapshots")
    features = _build_features()
    features_df = snapshots.withColumns(features)
    # Collapse identical examples into one weighted row, so the cost per iteration doesn't grow with the buyer count.
    examples = (
        features_df.where(F.col("cutoff") < lit(cutoff))
        .groupBy(*features, "bought_again")
        .count()
    )
    examples = materialize(
        examples.orderBy(*features, "bought_again"), "repeat-examples"
    )
    label_counts = dict(examples.groupBy("bought_again").sum("count").collect())

    scoring_df = features_df.where(F.col("cutoff") == lit(cutoff))
    if len(label_counts) < 2:
        probability = lit(
            (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
        )
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1 / sum(label_counts.values()),
            maxIter=40,
            tol=1e-5,
        )
        model = estimator.fit(
            assembler.transform(
                examples.withColumn("label", F.col("bought_again").cast("double"))
            )
        )
        # Score with a column expression to stay in generated code and avoid serializing the model to tasks.
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(features, model.coefficients)
        )
        probability = F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
    return scoring_df.select(
        "customer_id",
        "last_order_date",
        "bought_again",
        probability.alias("probability"),
    )


def _build_snapshots(sales: DataFrame, cutoff: date, horizon: timedelta) -> DataFrame:
    """Aggregate each buyer's history as of the scoring and training cutoffs, labelled by whether an order followed."""
    order_date = F.col("sls_order_dt")
    as_of = F.col("cutoff")
    order_dates = (
        filter_valid_purchases(sales)
        .select(F.col("sls_cust_id").alias("customer_id"), order_date)
        .distinct()
    )
    cutoffs = lit(
        [cutoff - horizon * offset for offset in range(_TRAINING_HORIZONS + 1)]
    )
    age_days = datediff(as_of, order_date)
    grouped = order_dates.withColumn("cutoff", explode(cutoffs)).groupBy(
        "customer_id", as_of
    )
    snapshots = grouped.agg(
        F.min(when(age_days > 0, order_date)).alias("first_order_date"),
        F.max(when(age_days > 0, order_date)).alias("last_order_date"),
        count_if(age_days > 0).alias("order_days"),
        count_if(age_days.between(1, 365)).alias("recent_order_days"),
        bool_or(age_days.between(1 - horizon.days, 0)).alias("bought_again"),
    )
    return snapshots.where(F.col("order_days") > 0)


def _build_features() -> dict[str, Column]:
    """Build log-transformed features, rounded to the nearest 0.2 to bound the number of distinct examples."""
    recency = datediff("cutoff", "last_order_date")
    tenure = datediff("cutoff", "first_order_date")
    raw_features = {
        "silence": recency,
        "long_silence": greatest(recency / 180, lit(1)),
        "tenure": tenure,
        "frequency": F.col("order_days"),
        "recent_frequency": F.col("recent_order_days"),
        "missed_orders": recency * F.col("order_days") / (tenure - recency + 90),
    }
    return {name: F.round(log1p(value) * 5) / 5 for name, value in raw_features.items()}
