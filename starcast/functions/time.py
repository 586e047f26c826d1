"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight_micros = micros - F.pmod(micros, MICROSECONDS_PER_DAY)
    return F.date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))
