"""Money columns.

Amounts are kept as ``DECIMAL(10,2)`` so that sums and averages are exact and
rounding is half-up on the decimal value.  Sums widen to ``DECIMAL(20,2)``.
A value that does not fit becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def money(c) -> Column:
    """A raw amount as ``DECIMAL(10,2)``, rounded half up; overflow gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def round_money(c, dtype: DecimalType = MONEY) -> Column:
    """Round an exact (decimal) aggregate to cents and fix its type."""
    if isinstance(c, str):
        return F.round(F.col(c), 2).try_cast(dtype).alias(c)
    return F.round(c, 2).try_cast(dtype)
