"""Column expressions for occupancy status and peak hours."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bayledger.functions.times import hour_of_day

# The two valid statuses. Matching is case-sensitive and whitespace is not trimmed.
OCCUPIED = "Occupied"
VACANT = "Vacant"

# Morning and evening peak hours, which apply to every day of the week, and the period labels.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
PEAK_LABEL = "Peak hours"
OFF_PEAK_LABEL = "Off-peak"


def is_occupied(status: Column) -> Column:
    """Return 1 for ``Occupied``, else 0. Never null, so a null status still counts in a rate's denominator."""
    return status.eqNullSafe(OCCUPIED).cast("smallint")


def is_valid_status(status: Column) -> Column:
    """Return true for the two valid statuses and false for anything else, including null."""
    return status.isNotNull() & status.isin(OCCUPIED, VACANT)


def peak_hour_flag(time: Column, peak_hours: Sequence[int] = PEAK_HOURS) -> Column:
    """Return 1 if the timestamp falls in a peak hour (09:59 still counts), or 0 if it does not or is null."""
    return (time.isNotNull() & hour_of_day(time).isin(*peak_hours)).cast("smallint")


def period_label(flag: Column) -> Column:
    """Map a ``peak_hour_flag`` to its period label."""
    return F.when(flag == 1, PEAK_LABEL).otherwise(OFF_PEAK_LABEL)
