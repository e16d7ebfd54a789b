"""Schema definitions for the pipeline's messages, files and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIME = TimestampType()
LONG = LongType()

QUOTE_METRICS = (
    "price",
    "volume_24h",
    "volume_change_24h",
    "percent_change_1h",
    "percent_change_24h",
)


def build_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema of nullable `fields`, appended to the fields of `base` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([*(base or []), *new_fields])


QUOTE_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    symbol=STRING,
    price=DOUBLE,
    last_updated=TIME,
    volume_24h=DOUBLE,
    volume_change_24h=DOUBLE,
    percent_change_1h=DOUBLE,
    percent_change_24h=DOUBLE,
)

LISTING_RESPONSE_SCHEMA = build_schema(response_id=LONG, fetched_at=TIME, body=STRING)

MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=LONG,
    received_at=TIME,
    msg_key=STRING,
    msg_value=STRING,
)

OUTPUT_FILE_SCHEMA = build_schema(file_path=STRING, modified_at=TIME, content=STRING)

LOADED_FILE_SCHEMA = build_schema(file_path=STRING)

# Row schema of a tick file. The date comes from the partition folder name.
TICK_CSV_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    symbol=STRING,
    price=DOUBLE,
    event_ts=TIME,
    volume_24h=DOUBLE,
    volume_change_24h=DOUBLE,
    percent_change_1h=DOUBLE,
    percent_change_24h=DOUBLE,
    processing_time=TIME,
    event_id=STRING,
)

# Row schema of an alert file in the current layout. The date comes from the partition folder name.
ALERT_CSV_SCHEMA = build_schema(
    id=LONG,
    event_id=STRING,
    event_ts=TIME,
    curr_val=DOUBLE,
    past_vals=STRING,
    column_name_for_val_tracked=STRING,
    past_timestamps=STRING,
    mean=DOUBLE,
    std=DOUBLE,
    z_score=DOUBLE,
    alert_id=STRING,
)

EVENT_SCHEMA = build_schema(
    StructType([TICK_CSV_SCHEMA["event_id"], *TICK_CSV_SCHEMA[:-1]]), event_dt=DATE
)

ALERT_SCHEMA = build_schema(
    alert_id=STRING,
    event_id=STRING,
    id=LONG,
    event_ts=TIME,
    curr_price=DOUBLE,
    past_prices=STRING,
    past_timestamps=STRING,
    mean=DOUBLE,
    std=DOUBLE,
    z_score=DOUBLE,
    event_dt=DATE,
)

# The loader also stores the name of the scored metric, which older alerts lack.
LOADED_ALERT_SCHEMA = build_schema(ALERT_SCHEMA, metric_name=STRING)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema` by column name, adding missing columns as null and dropping extras."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    return conform_to_schema(create_combinations_df(spark), schema).limit(0)


def create_combinations_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create the Cartesian product of the given values, as the base of a report with fixed rows."""
    df = spark.range(0, 1, 1, 1).select()
    for name, values in columns.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df
