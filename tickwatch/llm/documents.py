"""Helpers for reading the `doc_id` and `text` columns and filtering documents by id."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.operators.joins import broadcast_if_small
from tickwatch.session import materialize_scratch_table

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_ids_and_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text(), *extra_columns
    )


def map_texts(
    texts: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to rows containing full document texts.

    The JVM and Python each keep several copies of a batch off-heap, so this sets a small Arrow
    batch size on the session unless one is already configured.
    """
    if texts.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        texts.sparkSession.conf.set(_ARROW_BATCH_BYTES, "10m")
    return texts.mapInArrow(func, schema)


def _join_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    distinct_ids = broadcast_if_small(
        materialize_scratch_table(ids_df.select("doc_id").distinct())
    )
    return df.join(distinct_ids, df["doc_id"].eqNullSafe(distinct_ids["doc_id"]), how)


def semi_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `ids_df`, using null-safe equality."""
    return _join_ids(df, ids_df, "left_semi")


def anti_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids_df`, using null-safe equality."""
    return _join_ids(df, ids_df, "left_anti")
