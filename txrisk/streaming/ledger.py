"""Exactly-once "first copy wins" merging for micro-batches.

A ledger is a Parquet table partitioned by ``_date`` (UTC date of the event
time) and ``_batch`` (the micro-batch id). For batch N, the fresh rows are the
first-received copy of each id in the batch, minus ids stored by batches before
N. A copy can name another date than the stored row, so ids are compared with those
of the whole ledger. They are kept beside it as merged ``Segments``, in a folder
that readers of the table skip, and only the batch's range of ids is read.

Writing the fresh rows replaces the ``_batch=N`` partitions (dynamic partition
overwrite), so a batch that is replayed after a failure yields the same rows and
leaves exactly one copy: Structured Streaming's at-least-once ``foreachBatch``
becomes exactly-once per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from txrisk.functions.time import utc_date
from txrisk.sources.ingest import ROWS_PER_FILE
from txrisk.streaming.segments import Segments


class Ledger:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str = "transaction_id",
        order: str = "received_at",
        time_col: str = "tx_datetime",
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.order = order
        self.time_col = time_col
        self.ids = Segments(spark, f"{path}/_ids", key)

    def stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """First copy of each id in ``batch`` whose id no earlier batch stored."""
        cols = [c for c in batch.columns if c != self.key]
        first = batch.repartition(self.key).groupBy(self.key).agg(*[F.min_by(c, self.order).alias(c) for c in cols])
        earlier = self.ids.before(batch_id)
        if earlier is None:
            return first
        low, high = batch.agg(F.min(self.key), F.max(self.key)).first()
        return first.join(earlier.where(F.col(self.key).between(low, high)), self.key, "left_anti")

    def commit(self, fresh: DataFrame, batch_id: int) -> None:
        """Store ``fresh`` (read several times, so best persisted) as batch ``batch_id``, replacing any earlier attempt of it."""
        # A date's rows come together first. Otherwise every task would write a small file for every date.
        file = F.pmod(F.xxhash64(self.key), F.lit(1 + fresh.count() // ROWS_PER_FILE))
        (
            fresh.withColumn("_date", utc_date(self.time_col))
            .withColumn("_batch", F.lit(int(batch_id)).cast("bigint"))
            .repartition("_date", file)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_date", "_batch")
            .parquet(self.path)
        )
        self.ids.commit(fresh.select(self.key), batch_id)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop("_batch", "_date")
