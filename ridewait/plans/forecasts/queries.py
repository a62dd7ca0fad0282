"""Models trained on rides before ``split`` and applied to rides on or after it.

Results include the actual outcome alongside each prediction for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.messages import REQUEST
from ridewait.functions.times import timestamp_ntz_literal
from ridewait.models.demand import forecast_demand, count_hourly_requests
from ridewait.models.eta_correction import fit_eta_model, read_eta_model
from ridewait.models.lost_rides import label_requests, score_risk
from ridewait.models.rhythms import cluster_hourly_profiles, compute_hourly_profiles
from ridewait.models.waits import fit_wait_table, predict_waits
from ridewait.operators.rides import filter_in_grid, get_first_messages
from ridewait.plans import inputs
from ridewait.session import materialize, new_workspace_path
from ridewait.sources.tables import read_table
from ridewait.streaming.promises import EtaCorrector
from ridewait.streaming.replay import replay

SPLIT = date(2013, 1, 22)


def wait_time_model(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Predict each ride's wait from location and time only, before any ETA is available."""
    rides = materialize(inputs.rides(spark, data_dir).drop("longitude", "latitude"))
    medians = fit_wait_table(
        rides.where(F.col("pickup_ts") < timestamp_ntz_literal(split)), 0.5
    )
    predictions = predict_waits(
        rides.where(F.col("start_ts") >= timestamp_ntz_literal(split)), medians
    )
    actual = F.col("wait_time").alias("actual_wait")
    return predictions.select("ride_id", "zone", actual, "predicted_wait")


def wait_p90_model(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Estimate the p90 wait to quote to riders for every zone and hour of day."""
    training_rides = inputs.rides(spark, data_dir).where(
        F.col("pickup_ts") < timestamp_ntz_literal(split)
    )
    return fit_wait_table(training_rides, 0.9).withColumnRenamed(
        "wait", "promised_wait"
    )


def eta_correction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of the stored log's ETA errors, then correct every ETA on the topic."""
    model_dir = new_workspace_path(spark)
    fit_eta_model(inputs.messages(spark, data_dir)).write.parquet(model_dir)
    job = EtaCorrector(
        spark, new_workspace_path(spark), model=read_eta_model(spark, model_dir)
    )
    return replay(job, read_table(spark, data_dir, "topic_records"))


def no_pickup_risk(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Score the risk that a ride is never picked up, using only features of its request."""
    requests = materialize(label_requests(inputs.messages(spark, data_dir)))
    is_training = F.col("request_ts") < timestamp_ntz_literal(split)
    scored = score_risk(requests.where(is_training), requests.where(~is_training))
    return scored.select("ride_id", "request_ts", "no_pickup", "risk")


def demand_forecast(
    spark: SparkSession, data_dir: str, split: date = SPLIT
) -> DataFrame:
    """Forecast a week of hourly requests per zone, so that cars can be dispatched in advance."""
    requests = filter_in_grid(
        get_first_messages(inputs.messages(spark, data_dir), REQUEST)
    )
    hourly_counts = materialize(count_hourly_requests(requests))
    joined = forecast_demand(hourly_counts, split).join(
        hourly_counts, ["zone", "hour_start"], "left"
    )
    actual = F.zeroifnull("requests").alias("actual_requests")
    return joined.select("zone", "hour_start", actual, "forecast_requests")


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly profile into four groups that can each share a dispatch plan."""
    return cluster_hourly_profiles(
        compute_hourly_profiles(inputs.rides(spark, data_dir))
    )
