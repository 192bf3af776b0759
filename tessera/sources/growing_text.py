"""A stream source for one text file that other programs keep appending to.

Spark's own file source takes a file as complete once it has seen it.  This one remembers the byte up to
which it has read, so every line is delivered once, however the file grew between and during runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

CHUNK_BYTES = 32 << 20      # read by one task
BLOCK_BYTES = 1 << 16       # looked through at a time for a line break
BATCH_LINES = 10_000


@dataclass
class Chunk(InputPartition):
    """The lines that start at a byte in ``start`` to ``end - 1``."""

    start: int
    end: int


class GrowingTextReader(DataSourceStreamReader):
    """Complete lines of a file, with byte positions as offsets; an unfinished last line waits for its end."""

    def __init__(self, path: str, chunk_bytes: int):
        self.path, self.chunk_bytes = re.sub("^file:/+", "/", path), chunk_bytes

    def opened(self):
        files, name = FileSystem.from_uri(self.path)
        return files.open_input_file(name)

    def initialOffset(self) -> dict:
        return {"byte": 0}

    def latestOffset(self) -> dict:
        with self.opened() as file:
            end = file.size()
            while end:
                start = max(0, end - BLOCK_BYTES)
                at = file.read_at(end - start, start).rfind(b"\n")
                if at >= 0:
                    return {"byte": start + at + 1}
                end = start
        return {"byte": 0}

    def partitions(self, start: dict, end: dict) -> list[Chunk]:
        first, last = start["byte"], end["byte"]
        return [Chunk(at, min(at + self.chunk_bytes, last)) for at in range(first, last, self.chunk_bytes)]

    @staticmethod
    def line_start(file, at: int) -> int:
        """The first start of a line at byte ``at`` or after it."""
        at -= 1
        while at >= 0:
            block = file.read_at(BLOCK_BYTES, at)
            found = block.find(b"\n")
            if found >= 0 or not block:
                return at + found + 1
            at += len(block)
        return 0

    def read(self, partition: Chunk) -> Iterator[pa.RecordBatch]:
        with self.opened() as file:
            start, end = self.line_start(file, partition.start), self.line_start(file, partition.end)
            lines = file.read_at(end - start, start).split(b"\n")[:-1] if start < end else []
        for at in range(0, len(lines), BATCH_LINES):
            texts = [line.decode(errors="replace") for line in lines[at:at + BATCH_LINES]]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["value"])


class GrowingText(DataSource):
    """``spark.readStream.format("growing_text").option("path", file)``: one row (value) per complete line."""

    @classmethod
    def name(cls) -> str:
        return "growing_text"

    def schema(self) -> str:
        return "value string"

    def streamReader(self, schema) -> GrowingTextReader:
        return GrowingTextReader(self.options["path"], int(self.options.get("chunkBytes", CHUNK_BYTES)))


def growing_lines(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """A stream of the complete lines (value) of the file at ``path``, which may go on growing."""
    spark.dataSource.register(GrowingText)
    return spark.readStream.format("growing_text").option("path", path).option("chunkBytes", chunk_bytes).load()
