"""Truncate years and timezone-naive timestamps to calendar periods.

``date_trunc`` is avoided because it converts through the session time zone, which shifts
timestamps that fall in a daylight saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, pmod, trunc, try_subtract


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return try_subtract(year, pmod(year, lit(10)))


def week_of(moment: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(moment.cast("date"), "week")


def hour_of(moment: Column) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(moment))
