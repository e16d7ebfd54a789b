"""Column specification for a table of time series."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tickwatch.functions.columns import all_not_null
from tickwatch.functions.numbers import is_finite
from tickwatch.functions.times import ntz_to_micros


@dataclass(frozen=True)
class Series:
    """One series per value of `keys`. Equal times are ordered by `tie_breaks`, then by value."""

    keys: tuple[str, ...]
    time: str
    value: str
    tie_breaks: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for points within a series."""
        return (self.time, *self.tie_breaks, self.value)

    def points(self, df: DataFrame) -> DataFrame:
        """Return rows with non-null keys and time and a finite value. Duplicates are kept."""
        return df.filter(all_not_null(*self.keys, self.time) & is_finite(self.value))

    def micros(self, df: DataFrame) -> Column:
        """Return the time in microseconds, whether or not the column has a time zone."""
        is_ntz = isinstance(df.schema[self.time].dataType, TimestampNTZType)
        return ntz_to_micros(self.time) if is_ntz else F.unix_micros(self.time)
