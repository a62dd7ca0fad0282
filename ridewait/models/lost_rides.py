"""Predict, at request time, the probability that a ride is never picked up."""

from math import tau
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid, zone_column, zone_row
from ridewait.functions.messages import PICKUP, REQUEST, is_type
from ridewait.functions.times import DAY, SECOND, time_bucket
from ridewait.operators.rides import first_message_agg

# Cap on the linear initial-ETA feature. Longer ETAs add risk only through the log feature.
_PICKUP_TIMEOUT_SECONDS = 1_200
_DAILY_HARMONICS = 2


def label_requests(messages: DataFrame) -> DataFrame:
    """Return each ride's request with a ``no_pickup`` label, true if it was never picked up."""
    rides_df = (
        messages.where(is_type(REQUEST, PICKUP))
        .groupBy("ride_id")
        .agg(
            first_message_agg(REQUEST, "zone", "wait_time").alias("request"),
            F.bool_and(is_type(REQUEST)).alias("no_pickup"),
        )
    )
    return rides_df.where(F.isnotnull("request")).select(
        "ride_id",
        F.col("request.ts").alias("request_ts"),
        "request.zone",
        "request.wait_time",
        "no_pickup",
    )


def score_risk(
    train_df: DataFrame, requests: DataFrame, grid: Grid = CITY_GRID
) -> DataFrame:
    """Add ``risk`` to ``requests`` using a logistic regression fitted on the labelled ``train_df``.

    If either class is missing from the training data, every request gets the same smoothed rate.
    """
    features = _feature_columns(grid)
    examples_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("no_pickup").cast("int").alias("label"),
    )
    num_examples, num_positive = examples_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_examples):
        return requests.withColumn(
            "risk", F.lit((num_positive + 1) / (num_examples + 2))
        )

    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(examples_df)
    terms = map(mul, features, model.coefficients.toArray().tolist())
    return requests.withColumn("risk", 1 / (1 + F.exp(-sum(terms, model.intercept))))


def _feature_columns(grid: Grid) -> list[Column]:
    """Build initial-ETA, quadratic grid position and cyclical time-of-day features."""
    zone, wait = F.col("zone"), F.col("wait_time")
    east = F.zeroifnull((zone_column(zone, grid) + 0.5) / grid.num_cols - 0.5)
    south = F.zeroifnull((zone_row(zone, grid) + 0.5) / grid.num_rows - 0.5)
    angle = time_bucket("request_ts", SECOND) * (tau / DAY)
    return [
        F.log1p(wait),
        F.least(wait / _PICKUP_TIMEOUT_SECONDS, F.lit(1.0)),
        zone.isNull().cast("double"),
        east,
        south,
        east**2 + south**2,
        *(
            trig_func(angle * n)
            for n in range(1, _DAILY_HARMONICS + 1)
            for trig_func in (F.sin, F.cos)
        ),
    ]
