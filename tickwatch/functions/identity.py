"""Deterministic event IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.columns import ColumnOrName, as_column
from tickwatch.functions.numbers import number_text
from tickwatch.functions.times import time_text

# Do not change: stored event IDs were hashed with this separator.
_SEPARATOR = "||"


def event_id(
    coin_id: ColumnOrName = "id",
    price: ColumnOrName = "price",
    event_time: ColumnOrName = "event_ts",
) -> Column:
    """Return the SHA-256 hex digest of a quote's coin ID, price and event time, skipping nulls.

    The ID depends only on the quote, so a redelivered or stale quote gets the same ID.
    """
    key_parts = [
        as_column(coin_id).cast("string"),
        number_text(price),
        time_text(event_time),
    ]
    return F.sha2(F.concat_ws(_SEPARATOR, *key_parts), 256)
