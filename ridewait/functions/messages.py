"""Constants and column expressions for message types and wait times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewait.functions.times import DAY

# Wire-format type codes, in ride lifecycle order, and their full names.
REQUEST, UPDATE, PICKUP = "REQ", "ETA", "PKP"
TYPE_NAMES = {REQUEST: "REQUEST", UPDATE: "ETA_UPDATE", PICKUP: "PICKUP"}

MAX_WAIT = DAY
ASSUMED_MEAN_WAIT = 300
# Tolerance in seconds for floating-point error when comparing mean wait times.
WAIT_TOLERANCE = 1e-6


def is_type(*codes: str) -> Column:
    """Check whether the row's ``msg_type`` is one of ``codes``."""
    return F.col("msg_type").isin(*codes)


def is_valid_wait(wait: Column) -> Column:
    """Check whether a wait time is between zero and one day, inclusive. NaN is invalid."""
    return wait.between(0, MAX_WAIT)


def decode_message_type(code: Column) -> Column:
    """Return the full name of a type code, or null if the code is unknown."""
    name_by_code = F.map_from_arrays(
        F.lit(list(TYPE_NAMES)), F.lit(list(TYPE_NAMES.values()))
    )
    return F.try_element_at(name_by_code, code)


def type_rank(code: Column) -> Column:
    """Return a sort key that orders requests before updates, and updates before pickups."""
    return F.array_position(F.lit(list(TYPE_NAMES)), code)


def imputed_wait(
    trip_id: Column, mean: float = ASSUMED_MEAN_WAIT, seed: int = 42
) -> Column:
    """Sample a wait time in whole seconds from an exponential distribution.

    Hashing the trip ID and seed makes it deterministic across runs, partitionings and task retries.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), trip_id.cast("string")))
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-mean * F.ln(uniform)).cast("int")


def verdict(delta: Column, tolerance: float = WAIT_TOLERANCE) -> Column:
    """Classify wait time minus baseline as ``worse``, ``better``, ``same`` or ``no_baseline``."""
    return (
        F.when(delta.isNull(), "no_baseline")
        .when(delta > tolerance, "worse")
        .when(delta < -tolerance, "better")
        .otherwise("same")
    )
