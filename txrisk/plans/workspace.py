"""Where jobs write their outputs: under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# A row of a customer's timeline takes up to a kilobyte while its look-back totals are computed.
ROWS_PER_TASK = 500_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting, it is the checkpoint folder set on the Spark context. On a
    local master a fresh scratch folder becomes that folder if there is none. A
    cluster needs the setting, because its executors can't see a machine-local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job``."""
    return f"{shared_root(spark)}/txrisk/{job}/{uuid.uuid4().hex}"


def tasks_for(stored: DataFrame, rows_each: int = ROWS_PER_TASK) -> int | None:
    """Tasks for a step that needs far more memory than its rows take up in files.

    Spark joins small partitions by their compressed size, and such a step would then spill. ``stored``
    is a Parquet scan, whose rows are counted from the file footers. None leaves a small table to Spark.
    """
    rows = stored.count()
    if rows <= rows_each:
        return None
    return max(int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + rows // rows_each)


def materialize(spark: SparkSession, df, job: str, name: str, compression: str = "snappy"):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where a job consumes the same costly intermediate (such as the
    de-duplicated feed) in several branches: the written table cuts the lineage,
    is computed once, survives the loss of executors, and each branch still gets
    column pruning and pushed filters from the Parquet scan. Tables of long texts
    take less room with ``compression`` zstd.
    """
    path = f"{run_dir(spark, job)}/{name}.parquet"
    df.write.mode("overwrite").parquet(path, compression=compression)
    return spark.read.parquet(path)
