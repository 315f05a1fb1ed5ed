"""A user-defined stream source written with PySpark's Python data source
API: a micro-batch is a range of sequence numbers split into partitions, so
the feed is replayable from the offsets kept in the checkpoint."""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import LongType, StructField, StructType


class _Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class SequenceStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.tasks = int(options.get("partitions", 2))
        self.total = int(options.get("totalRows", 10_000))

    def initialOffset(self) -> dict:
        return {"seq": 0}

    def latestOffset(self) -> dict:
        """Everything up to ``totalRows`` is available."""
        return {"seq": self.total}

    def partitions(self, start: dict, end: dict):
        lo, hi = start["seq"], end["seq"]
        step = max(1, -(-(hi - lo) // self.tasks))
        return [_Range(a, min(hi, a + step)) for a in range(lo, hi, step)]

    def read(self, partition: _Range):
        for i in range(partition.start, partition.end):
            yield (i,)

    def commit(self, end: dict) -> None:
        pass


class SequenceSource(DataSource):
    """``spark.readStream.format("tidemark_sequence")``: ids 0..totalRows-1,
    each micro-batch read by ``partitions`` tasks."""

    @classmethod
    def name(cls) -> str:
        return "tidemark_sequence"

    def schema(self) -> StructType:
        return StructType([StructField("seq", LongType())])

    def streamReader(self, schema: StructType) -> SequenceStreamReader:
        return SequenceStreamReader(self.options)


def register_sequence_source(spark) -> None:
    spark.dataSource.register(SequenceSource)
