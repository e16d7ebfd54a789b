"""Read and parse listing service responses, each a nested JSON body with a page of coin quotes."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructField, StructType

from tickwatch.functions.columns import evaluate_once
from tickwatch.functions.json_fields import json_value, parse_object, wire_schema
from tickwatch.schemas import DOUBLE, QUOTE_SCHEMA, build_schema

# These fields are at the top level of each `data` element; the rest are nested under quote.USD.
_COIN_FIELDS = ("id", "name", "symbol")

_ELEMENT_SCHEMA = build_schema(
    wire_schema(
        StructType([field for field in QUOTE_SCHEMA if field.name in _COIN_FIELDS])
    ),
    quote=build_schema(
        USD=wire_schema(
            StructType([f for f in QUOTE_SCHEMA if f.name not in _COIN_FIELDS])
        )
    ),
)
_BODY_SCHEMA = build_schema(
    status=build_schema(error_code=DOUBLE), data=ArrayType(_ELEMENT_SCHEMA)
)


def read_responses(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read one response per `.json` file under `path`, in batch or streaming mode.

    `response_id` is a hash of the file path, and `fetched_at` is the file's modification time.
    """
    files_df = reader.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace `body` with `readable`, `error_code` and the `data` array; absent values are null."""
    parsed = F.col("_parsed")
    # Spark nulls the whole array if any element is not an object. Fall back to parsing each element
    # separately, but only for those bodies.
    raw_elements = F.from_json("body", "data array<string>")["data"]
    fallback_data = F.transform(
        raw_elements, lambda element: parse_object(element, _ELEMENT_SCHEMA)
    )
    return (
        responses_df.withColumn(
            "_parsed", evaluate_once(parse_object(F.col("body"), _BODY_SCHEMA))
        )
        .withColumns(
            {
                "readable": parsed.isNotNull(),
                "error_code": parsed["status"]["error_code"],
                "data": F.when(
                    parsed.isNotNull(), F.coalesce(parsed["data"], fallback_data)
                ),
            }
        )
        .drop("body", "_parsed")
    )


def quote_field(element: Column, field: StructField) -> Column:
    """Extract a quote field from a `data` element, leaving `last_updated` as a string."""
    parent = element if field.name in _COIN_FIELDS else element["quote"]["USD"]
    return json_value(parent[field.name], field.dataType).alias(field.name)


def explode_quotes(responses_df: DataFrame) -> DataFrame:
    """Explode each response's `data` array into flat quote rows with their array `position`.

    Invalid responses produce no rows. Fields that are missing or have the wrong type are null.
    """
    metadata_columns = ["response_id", "fetched_at"]
    return (
        parse_responses(responses_df)
        .select(*metadata_columns, F.posexplode("data").alias("position", "element"))
        .select(
            *metadata_columns,
            "position",
            *(quote_field(F.col("element"), field) for field in QUOTE_SCHEMA)
        )
    )
