"""Rows kept for each micro-batch, merged over time so that a batch opens few folders.

A batch's rows form a segment. When ``fanout`` neighbouring segments of one
size are complete, they are also written as a single one of the next size, so batch
N reads at most ``fanout - 1`` segments of each size and each row is written once
per size. Which segments cover the batches before N follows from N alone: there is
no manifest to keep in step, and a batch that runs again replaces its own segments only.

Segments that went into a larger one are not read again once the next batch is
complete. They stay in place, for the table's owner to delete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FANOUT = 8


class Segments:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fanout: int = FANOUT,
    ):
        """``merge`` reduces the rows of several segments to those worth keeping, such as the latest for each key."""
        self.spark = spark
        self.path = path
        self.key = key
        self.merge = merge
        self.fanout = fanout

    def paths_before(self, batch_id: int) -> list[str]:
        """The fewest segments that hold all batches before ``batch_id``, oldest first."""
        paths, start, size = [], 0, 1
        while size * self.fanout <= batch_id:
            size *= self.fanout
        while start < batch_id:
            if start + size <= batch_id:
                paths.append(self._path(start, size))
                start += size
            else:
                size //= self.fanout
        return paths

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of all batches before ``batch_id``, not merged with each other; None for the first batch."""
        paths = self.paths_before(batch_id)
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of ``batch_id``, then each larger segment that this batch completes."""
        self._write(rows, batch_id, 1)
        size, end = self.fanout, batch_id + 1
        while end % size == 0:
            part = size // self.fanout
            parts = [self._path(start, part) for start in range(end - size, end, part)]
            self._write(self.merge(self.spark.read.parquet(*parts)), end - size, size)
            size *= self.fanout

    def _path(self, start: int, size: int) -> str:
        return f"{self.path}/batches-{start}-to-{start + size - 1}"

    def _write(self, rows: DataFrame, start: int, size: int) -> None:
        # Ranges of keys, so that scans skip files and row groups by their smallest and largest key.
        ordered = rows.repartitionByRange(self.key).sortWithinPartitions(self.key)
        ordered.write.mode("overwrite").parquet(self._path(start, size))
