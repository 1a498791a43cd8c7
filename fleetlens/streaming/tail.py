"""Lines of growing files, as they are added.

The source's offset is the length that each file has been read to.  A line belongs to the
byte range that holds its newline, so ranges can be cut anywhere: a line that is still being
written waits, one that crosses a cut is read once, and a large file is read by many tasks.
Files are reached through Arrow's file systems (local or mounted folders, S3, HDFS).
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RANGE_BYTES = 32 << 20
# A further file costs a task about as much as reading so many bytes.
OPEN_BYTES = 1 << 16
# Bytes read at once in search of the start of a line.
LOOK_BACK = 1 << 16


def _file_system(path: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def lines_ending_in(file, begin: int, end: int) -> tuple[list[int], list[bytes]]:
    """Positions and bytes of the lines of an open file whose newline lies in ``[begin, end)``."""
    start = begin
    while start > 0:
        low = max(0, start - LOOK_BACK)
        file.seek(low)
        found = file.read(start - low).rfind(b"\n")
        if found >= 0:
            start = low + found + 1
            break
        start = low
    file.seek(start)
    *lines, _ = file.read(end - start).split(b"\n")
    positions = []
    for line in lines:
        positions.append(start)
        start += len(line) + 1
    return positions, lines


class ByteRanges(InputPartition):
    """What one task reads: ``(file name, begin, end)`` of one range or of several short ones."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = ranges


class TailReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.path, self.range_bytes = options["path"], int(options.get("range_bytes", RANGE_BYTES))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        from pyarrow.fs import FileSelector

        system, folder = _file_system(self.path)
        files = system.get_file_info(FileSelector(folder, allow_not_found=True))
        return {f.base_name: f.size for f in files if f.is_file and f.base_name[0] not in "._"}

    def partitions(self, start: dict, end: dict) -> list[ByteRanges]:
        parts, room = [], 0
        for name, size in sorted(end.items()):
            for at in range(start.get(name, 0), size, self.range_bytes):
                upto = min(at + self.range_bytes, size)
                if upto - at > room:
                    parts.append(ByteRanges([]))
                    room = self.range_bytes
                parts[-1].ranges.append((name, at, upto))
                room -= upto - at + OPEN_BYTES
        return parts

    def read(self, partition: ByteRanges) -> Iterator:
        import pyarrow as pa

        system, folder = _file_system(self.path)
        for name, begin, end in partition.ranges:
            with system.open_input_file(f"{folder}/{name}") as file:
                positions, lines = lines_ending_in(file, begin, end)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(lines), pa.string()), pa.array(positions, pa.int64()), pa.array(lines, pa.binary())],
                                             names=["file_name", "position", "line"])

    def commit(self, end: dict) -> None:
        pass


class TailSource(DataSource):
    """``spark.readStream.format("file_tail")``: options ``path``, a folder, and ``range_bytes``, read by one task at most."""

    @classmethod
    def name(cls) -> str:
        return "file_tail"

    def schema(self) -> str:
        return "file_name string, position long, line binary"

    def streamReader(self, schema) -> TailReader:
        return TailReader(self.options)


def added_lines(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``file_name, position, line`` of every finished line in the folder's files; ``position`` counts the bytes before it."""
    from pyspark import cloudpickle

    # The reader runs in Python processes that may not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TailSource)
    lines = spark.readStream.format("file_tail").option("path", folder).option("range_bytes", range_bytes).load()
    return lines.withColumn("line", F.col("line").cast("string"))
