"""Model the expected or quoted wait time for each zone and hour of day.

Log wait time is modelled as the sum of an hour effect, a zone effect, and the effects of two
overlapping districts that contain the zone. Ridge regularization shrinks zones with few rides
toward their districts. A wait percentile is the prediction plus the same percentile of the
residuals. The regression trains on one weighted row per zone and hour, regardless of ride count.
"""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid, zone_column, zone_row
from ridewait.functions.messages import ASSUMED_MEAN_WAIT
from ridewait.functions.times import hour_of_day
from ridewait.models.cells import ZONE_AND_HOUR, build_zone_hour_grid
from ridewait.session import empty_dataframe, materialize

WAIT_TABLE_SCHEMA = "zone int, hour_of_day int, train_count bigint, wait double"

# Seconds added before the log transform, so that waits near zero do not dominate the fit.
_LOG_OFFSET = 30
# Regularization strength, expressed as a number of pseudo-observations with zero effect.
_PRIOR_RIDES = 10
_DISTRICT_SIDE = 4


def fit_wait_table(
    rides: DataFrame, quantile: float, grid: Grid = CITY_GRID
) -> DataFrame:
    """Estimate the ``wait`` at the given ``quantile`` for every zone and start hour.

    ``rides`` must be served rides with a zone. Returns an empty table if there are none.
    """
    spark = rides.sparkSession
    examples = materialize(
        rides.select(
            "zone",
            hour_of_day("start_ts").alias("hour_of_day"),
            F.ln(F.col("wait_time") + _LOG_OFFSET).alias("label"),
        )
    )
    observed = examples.groupBy(*ZONE_AND_HOUR).agg(
        F.count("*").alias("train_count"), F.avg("label").alias("label")
    )
    full_grid = build_zone_hour_grid(spark, grid).join(observed, ZONE_AND_HOUR, "left")
    cells = materialize(full_grid.fillna({"train_count": 0}))
    if cells.where(F.col("train_count") > 0).isEmpty():
        return empty_dataframe(spark, WAIT_TABLE_SCHEMA)

    predictions = _predict_cells(cells, grid).select(
        *ZONE_AND_HOUR, "train_count", "prediction"
    )
    # Rounding leaves a few thousand distinct residuals, allowing an exact, deterministic percentile.
    residual = F.rint((F.col("label") - F.col("prediction")) * 1_000) / 1_000
    fitted = examples.join(F.broadcast(predictions), ZONE_AND_HOUR)
    (residual_quantile,) = fitted.agg(F.percentile(residual, quantile)).first()
    wait = F.greatest(
        F.exp(F.col("prediction") + residual_quantile) - _LOG_OFFSET, F.lit(0.0)
    )
    return predictions.select(*ZONE_AND_HOUR, "train_count", wait.alias("wait"))


def predict_waits(rides: DataFrame, wait_table: DataFrame) -> DataFrame:
    """Look up ``predicted_wait`` by zone and start hour, defaulting to the assumed mean wait."""
    lookup = wait_table.select(*ZONE_AND_HOUR, F.col("wait").alias("predicted_wait"))
    return (
        rides.withColumn("hour_of_day", hour_of_day("start_ts"))
        .join(F.broadcast(lookup), ZONE_AND_HOUR, "left")
        .fillna({"predicted_wait": float(ASSUMED_MEAN_WAIT)})
    )


def _district_id(offset: int, grid: Grid) -> Column:
    row, column = (
        F.floor((axis_index(F.col("zone"), grid) + offset) / _DISTRICT_SIDE)
        for axis_index in (zone_row, zone_column)
    )
    return row * (grid.num_cols // _DISTRICT_SIDE + 2) + column


def _predict_cells(cells: DataFrame, grid: Grid) -> DataFrame:
    districts = {
        "district": _district_id(0, grid),
        "overlap": _district_id(_DISTRICT_SIDE // 2, grid),
    }
    input_cols = [*ZONE_AND_HOUR, *districts]
    onehot_cols = [f"is_{name}" for name in input_cols]
    cells = cells.withColumns(districts)
    encoder = OneHotEncoder(
        inputCols=input_cols, outputCols=onehot_cols, dropLast=False
    ).fit(cells)
    assembler = VectorAssembler(inputCols=onehot_cols, outputCol="features")
    cells = assembler.transform(encoder.transform(cells))

    training = cells.where(F.col("train_count") > 0)
    moments = (
        F.sum(F.col("train_count") * F.col("label") ** power) for power in range(3)
    )
    ride_count, label_sum, label_sq_sum = training.agg(*moments).first()
    # MLlib divides the loss by the total weight, and the penalty by the label standard deviation.
    label_stddev = (
        max(label_sq_sum / ride_count - (label_sum / ride_count) ** 2, 0.0) ** 0.5
    )
    regression = LinearRegression(
        weightCol="train_count",
        regParam=_PRIOR_RIDES * label_stddev / ride_count,
        standardization=False,
        solver="normal",
    )
    return regression.fit(training).transform(cells)
