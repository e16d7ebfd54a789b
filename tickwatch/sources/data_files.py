"""Parse the data files in `schemas.OUTPUT_FILE_SCHEMA` rows, using each file's own header."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.functions.columns import evaluate_once, matches_fully
from tickwatch.functions.csv_fields import parse_field, split_fields
from tickwatch.functions.times import parse_date
from tickwatch.schemas import EVENT_SCHEMA, LOADED_ALERT_SCHEMA
from tickwatch.sources.warehouse import ALERTS_TABLE, EVENTS_TABLE

# Files are split into chunks of this many lines to distribute parsing across tasks.
_CHUNK_LINES = 2_000


@dataclass(frozen=True)
class FileKind:
    """A source folder and its target table. `headings` lists column aliases in priority order."""

    folder: str
    table: str
    schema: StructType
    headings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def line(self) -> StructType:
        """The table schema without `event_dt`, which comes from the partition folder name."""
        return StructType(
            [column for column in self.schema if column.name != "event_dt"]
        )


TICK_FILE_KIND = FileKind("raw_output", EVENTS_TABLE, EVENT_SCHEMA)
ALERT_FILE_KIND = FileKind(
    "alerts",
    ALERTS_TABLE,
    LOADED_ALERT_SCHEMA,
    headings={
        "curr_price": ("curr_price", "curr_val"),
        "past_prices": ("past_prices", "past_vals"),
        "metric_name": ("column_name_for_val_tracked",),
    },
)
FILE_KINDS = (TICK_FILE_KIND, ALERT_FILE_KIND)


def is_data_file(*kinds: FileKind) -> Column:
    """Check whether `file_path` is a non-hidden CSV directly in a date partition of `kinds`."""
    folder_pattern = "|".join(kind.folder for kind in kinds or FILE_KINDS)
    return matches_fully(
        F.col("file_path"), rf"(?:{folder_pattern})/event_dt=[^/]*/[^./][^/]*\.csv"
    )


def top_folder() -> Column:
    """Extract the first segment of `file_path`."""
    return F.substring_index("file_path", "/", 1)


def target_table() -> Column:
    """Return the name of the table that a data file is loaded into."""
    return F.when(
        top_folder() == TICK_FILE_KIND.folder, TICK_FILE_KIND.table
    ).otherwise(ALERT_FILE_KIND.table)


def folder_date() -> Column:
    """Parse the partition date from `file_path`, returning null if it is invalid."""
    return parse_date(F.regexp_extract("file_path", "/event_dt=([^/]*)/", 1))


def header_line() -> Column:
    """Extract the first line of `content`."""
    return F.substring_index("content", "\n", 1)


def data_line_count() -> Column:
    """Count the non-empty lines of `content`, excluding the header."""
    return F.regexp_count("content", F.lit(r"\n[^\n]")).cast("bigint")


def _split_into_chunks(content: Column) -> Column:
    """Split the lines after the header into chunks, returned as an array of arrays."""

    def chunk_lines(lines: Column) -> Column:
        starts = F.sequence(
            F.lit(2), F.greatest(F.size(lines), F.lit(2)), F.lit(_CHUNK_LINES)
        )
        return F.transform(starts, lambda start: F.slice(lines, start, _CHUNK_LINES))

    return F.transform(F.array(F.split(content, "\n")), chunk_lines)[0]


def _header_positions(kind: FileKind) -> Column:
    """Build a struct of each column's zero-based index in `_header`, or null if it is absent."""

    def build_position_sql(column: str) -> str:
        aliases = kind.headings.get(column, (column,))
        positions = ", ".join(
            f"nullifzero(array_position(_header, '{name}'))" for name in aliases
        )
        return f"int(coalesce({positions})) - 1 AS {column}"

    return F.expr(f"struct({', '.join(map(build_position_sql, kind.line.names))})")


def parse_data_lines(files_df: DataFrame, kind: FileKind) -> DataFrame:
    """Return one row per data line with its file, `event_dt`, `line_number` and string fields.

    `fields` is a struct of the table's columns, null where missing from the header or the line.
    `fits_header` indicates whether the line has as many fields as the header. A file may span
    multiple input rows, as produced by `read_in_chunks`.
    """
    line_offset = (
        F.zeroifnull("skipped_lines")
        if "skipped_lines" in files_df.columns
        else F.lit(0)
    )
    chunks_df = files_df.filter(is_data_file(kind)).select(
        "file_path",
        "modified_at",
        header_line().alias("_header"),
        line_offset.alias("_skipped"),
        F.posexplode(_split_into_chunks(F.col("content"))).alias("_chunk", "_lines"),
    )
    metadata_columns = ["file_path", "modified_at", "event_dt"]
    header_layout = {"_width": F.size("_header"), "_positions": _header_positions(kind)}
    fields_sql = ", ".join(
        f"get(_values, _positions.{name}) AS {name}" for name in kind.line.names
    )
    return (
        chunks_df.repartition("file_path", "_skipped", "_chunk")
        .withColumn("_header", evaluate_once(split_fields(F.col("_header"))))
        .withColumns({"event_dt": folder_date(), **header_layout})
        .select(
            *metadata_columns,
            *header_layout,
            "_skipped",
            "_chunk",
            F.posexplode("_lines"),
        )
        .filter("col != ''")
        .withColumn("_values", evaluate_once(split_fields(F.col("col"))))
        .selectExpr(
            *metadata_columns,
            f"_skipped + _chunk * {_CHUNK_LINES} + pos + 2 AS line_number",
            "size(_values) = _width AS fits_header",
            f"struct({fields_sql}) AS fields",
        )
    )


def typed_rows(files_df: DataFrame, kind: FileKind) -> DataFrame:
    """Parse the files into rows of `kind.schema`, with file metadata and `line_number`.

    A value is null if it is missing, is a null token or cannot be parsed as its column's type.
    """
    typed_columns = [
        parse_field(F.col(f"fields.{column.name}"), column.dataType).alias(column.name)
        for column in kind.line
    ]
    metadata_columns = ["file_path", "modified_at", "line_number"]
    typed_df = parse_data_lines(files_df, kind).select(
        *metadata_columns, "event_dt", *typed_columns
    )
    return typed_df.select(*kind.schema.names, *metadata_columns)
