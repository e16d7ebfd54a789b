"""Read CSV files of any name and size in chunks, each a standalone CSV with a header."""

import io
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _iter_chunks(
    stream: io.BufferedReader, chunk_bytes: int
) -> Iterator[tuple[bytes, int]]:
    header, skipped_lines = stream.readline(), 0
    while True:
        lines = stream.read(chunk_bytes) + stream.readline()
        yield header + lines, skipped_lines
        if not stream.peek():
            return
        skipped_lines += lines.count(b"\n")


def _read(
    root: str, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = FileSystem.from_uri(
        quote(root.replace("s3a://", "s3://", 1), safe="/:@")
    )
    for file_row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        with filesystem.open_input_stream(
            f"{base_path}/{file_row['file_path'][0].as_py()}"
        ) as stream:
            for content, skipped_lines in _iter_chunks(
                io.BufferedReader(stream), chunk_bytes
            ):
                chunk = file_row.append_column("content", [content])
                yield chunk.append_column("skipped_lines", [skipped_lines])


def read_in_chunks(files_df: DataFrame, root: str, chunk_bytes: int) -> DataFrame:
    """Read each file (`file_path`, `modified_at`) under `root` into rows of about `chunk_bytes`.

    Each row's `content` is the file's header followed by complete lines, and `skipped_lines` is the
    number of data lines in earlier chunks. Tasks open the files through PyArrow file systems.
    """
    schema = (
        "file_path string, modified_at timestamp, content binary, skipped_lines long"
    )
    chunks_df = files_df.mapInArrow(partial(_read, root, chunk_bytes), schema)
    return chunks_df.withColumn("content", F.col("content").cast("string"))
