"""The raw transaction feed: declared-schema reads and delivery de-duplication.

The feed repeats some deliveries (exact copies, or the same transaction arriving
again later). Every report counts a transaction once, using the copy that was
received first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import PAYMENTS_SCHEMA
from txrisk.sources.tables import table_path

PAYMENTS_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]


class SchemaMismatchError(ValueError):
    """Raised when files do not carry the declared column types."""


def check_schema(df: DataFrame, expected=PAYMENTS_SCHEMA) -> None:
    """Fail when a declared column is missing or stored with another type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: found {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError("files do not match the declared schema: " + "; ".join(problems))


def read_payments(spark: SparkSession, path: str, strict: bool = True, every_file: bool = False) -> DataFrame:
    """Read raw transaction files; with ``strict`` the stored types must equal the declared ones.

    Types are taken from one file, or with ``every_file`` from all, which fails where two differ.
    """
    df = spark.read.option("mergeSchema", every_file).parquet(path)
    if strict:
        check_schema(df)
    return df.select(*PAYMENTS_COLUMNS)


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payments(spark, table_path(data_dir, "payments"))


def first_received(
    payments: DataFrame,
    columns: Sequence[str] | None = None,
    with_copies: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """One row per ``transaction_id``: the copy with the earliest ``received_at``.

    Few transactions arrive twice, so rows are brought together by id first: combining
    them before would hold almost every row of a file in memory. With ``with_copies`` the result also
    has ``copies`` (rows carrying the id) and ``last_received_at``. Rows are dealt over ``tasks``
    tasks; without it, Spark chooses by their size.
    """
    keep = [c for c in (columns or PAYMENTS_COLUMNS) if c != "transaction_id"]
    if "received_at" not in keep:
        keep.append("received_at")
    # One min_by per column, not of a struct, so that Spark aggregates by hash instead of sorting.
    # Copies with an equal received_at carry equal values.
    aggs = [F.min_by(c, "received_at").alias(c) for c in keep]
    if with_copies:
        aggs += [F.count(F.lit(1)).alias("copies"), F.max("received_at").alias("last_received_at")]
    rows = payments.select("transaction_id", *keep)
    rows = rows.repartition(tasks, "transaction_id") if tasks else rows.repartition("transaction_id")
    return rows.groupBy("transaction_id").agg(*aggs)


def timed_transactions(payments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """First-received copies with a non-null ``tx_datetime``: the rows every daily report counts."""
    cols = list(columns or PAYMENTS_COLUMNS)
    if "tx_datetime" not in cols:
        cols.append("tx_datetime")
    return first_received(payments, cols).where(F.col("tx_datetime").isNotNull())


def dedupe_transactions(payments: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per transaction with its copy count."""
    return first_received(payments, PAYMENTS_COLUMNS, with_copies=True).select(
        *PAYMENTS_COLUMNS, "copies", "last_received_at"
    )


def dedupe_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: de-duplicated raw feed with ``copies`` and ``last_received_at``."""
    return dedupe_transactions(load_payments(spark, data_dir))

