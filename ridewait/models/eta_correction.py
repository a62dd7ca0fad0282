"""Model and correct the bias in vehicle ETAs.

Vehicles plan routes without traffic data, so their error is multiplicative and varies by hour. The
model is a small lookup table of correction factors keyed by hour of day and message type.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewait.functions.times import hour_of_day
from ridewait.operators.rides import label_estimates

ETA_MODEL_SCHEMA = "hour_of_day int, msg_type string, factor double"

_KEYS = ["hour_of_day", "msg_type"]
# Prior weight, in rides, for shrinking each factor towards the overall one for its message type.
_PRIOR_RIDES = 5
_MAX_RATIO = 20


def fit_eta_model(messages: DataFrame) -> DataFrame:
    """Fit the median actual-to-estimated wait ratio, weighted per ride rather than per message."""
    ride_ratios_df = (
        label_estimates(messages)
        .groupBy("ride_id", hour_of_day("ts").alias("hour_of_day"), "msg_type")
        .agg(F.try_divide(F.sum("actual_wait"), F.sum("wait_time")).alias("ratio"))
    )
    # Clipping and rounding keep cardinality low, which allows an exact, deterministic median.
    ratio = F.rint(F.least("ratio", F.lit(_MAX_RATIO)) * 1_000) / 1_000
    medians_df = (
        ride_ratios_df.where(F.isnotnull("ratio"))
        .groupBy(*_KEYS)
        .agg(F.count("*").alias("rides"), F.median(ratio).alias("ratio"))
    )
    num_rides = F.col("rides")
    weighted_ratio = F.col("rides") * F.col("ratio")
    msg_type_window = Window.partitionBy("msg_type")
    overall_ratio = F.sum(weighted_ratio).over(msg_type_window) / F.sum(num_rides).over(
        msg_type_window
    )
    factor = (weighted_ratio + _PRIOR_RIDES * overall_ratio) / (
        num_rides + _PRIOR_RIDES
    )
    return medians_df.select(*_KEYS, factor.alias("factor"))


def read_eta_model(spark: SparkSession, path: str) -> DataFrame:
    """Load an ETA correction model from Parquet."""
    return spark.read.schema(ETA_MODEL_SCHEMA).parquet(path)


def correct_etas(estimates: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``corrected_eta`` to batch or streaming estimates. Missing factors default to 1."""
    return (
        estimates.withColumn("hour_of_day", hour_of_day("ts"))
        .join(F.broadcast(model), _KEYS, "left")
        .withColumn(
            "corrected_eta", F.col("wait_time") * F.coalesce("factor", F.lit(1.0))
        )
        .drop("hour_of_day", "factor")
    )
