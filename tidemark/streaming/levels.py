"""Results of a growing stream, kept as levelled runs: the work of a trigger depends on its new rows alone.

Every micro-batch writes what its own rows give, such as counts or the newest
state of the keys it touched, as a run.  ``FAN_OUT`` runs of a level are merged
into one of the next, so few runs make up the whole at any time, and reading it
merges those.  Which runs there are follows from the number of micro-batches, so
a batch that is replayed after a failure writes the same ones again.  No state is
kept in the query, and late rows count.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.sinks import nothing_written

FAN_OUT = 8


def runs_up_to(last: int) -> list[tuple[int, int]]:
    """``(level, last micro-batch)`` of the fewest runs that hold micro-batches 0 to ``last``."""
    found, begin, level = [], 0, 0
    while FAN_OUT ** (level + 1) <= last + 1:
        level += 1
    while begin <= last:
        while begin + FAN_OUT ** level > last + 1:
            level -= 1
        begin += FAN_OUT ** level
        found.append((level, begin - 1))
    return found


@dataclass(frozen=True)
class LevelledTable:
    """The runs under ``path``; ``merge`` makes one row of all rows with the same keys."""

    path: str
    merge: Callable[[DataFrame], DataFrame]

    def run_path(self, level: int, batch_id: int) -> str:
        return f"{self.path}/level={level}/batch_id={batch_id}"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store what one micro-batch gives, and merge the levels that it fills."""
        rows.write.mode("overwrite").parquet(self.run_path(0, batch_id))
        level = 0
        while (batch_id + 1) % FAN_OUT ** (level + 1) == 0:
            parts = [self.run_path(level, batch_id - i * FAN_OUT ** level) for i in range(FAN_OUT)]
            merged = self.merge(rows.sparkSession.read.schema(rows.schema).parquet(*parts))
            level += 1
            merged.write.mode("overwrite").parquet(self.run_path(level, batch_id))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The merged rows of all micro-batches, or of those ``before`` one; None if there are none yet."""
        try:
            runs = spark.read.parquet(self.path)
        except AnalysisException as exc:
            if nothing_written(exc):
                return None
            raise
        if before is None:
            before = 1 + max(int(batch) for file in runs.inputFiles() for batch in re.findall(r"/level=0/batch_id=(\d+)/", file))
        paths = [self.run_path(*run) for run in runs_up_to(before - 1)]
        return self.merge(spark.read.schema(runs.drop("level", "batch_id").schema).parquet(*paths)) if paths else None
