"""Grouped reports over de-duplicated transactions.

Every report here is a grouped aggregation with map-side partial aggregation,
so a busy customer or a hot day only adds partial rows, never a whole group in
one task. Joins with the profile tables happen after the aggregation, on
per-terminal or per-customer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.time import seconds_between, utc_date, utc_hour


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _share(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def _amount_sum(cond: Column | None = None) -> Column:
    amt = F.col("tx_amount") if cond is None else F.when(cond, F.col("tx_amount"))
    return F.coalesce(F.sum(amt), F.lit(0.0))


def daily_fraud_summary(tx: DataFrame) -> DataFrame:
    """Per UTC date: rows, customers, spend, fraud rows, labelled rows, fraud share and fraud spend."""
    fraud = F.col("tx_fraud") == 1
    return (
        tx.groupBy(utc_date("tx_datetime").alias("tx_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("customer_id").alias("customers"),
            _amount_sum().alias("amount_sum"),
            _count_if(fraud).alias("fraud_rows"),
            F.count("tx_fraud").alias("labelled_rows"),
            _amount_sum(fraud).alias("fraud_amount"),
        )
        .select(
            "tx_date",
            "rows",
            "customers",
            "amount_sum",
            "fraud_rows",
            "labelled_rows",
            _share(F.col("fraud_rows"), F.col("labelled_rows")).alias("fraud_share"),
            "fraud_amount",
        )
    )


def hourly_fraud_profile(tx: DataFrame) -> DataFrame:
    """Per UTC hour of day: rows, labelled rows, fraud rows, fraud share and mean amount."""
    return (
        tx.groupBy(utc_hour("tx_datetime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("tx_fraud").alias("labelled_rows"),
            _count_if(F.col("tx_fraud") == 1).alias("fraud_rows"),
            F.avg("tx_amount").alias("mean_amount"),
        )
        .select(
            "hour",
            "rows",
            "labelled_rows",
            "fraud_rows",
            _share(F.col("fraud_rows"), F.col("labelled_rows")).alias("fraud_share"),
            "mean_amount",
        )
    )


def terminal_fraud_summary(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per terminal used: volume, customers, fraud count and share, time range and registry data."""
    per_terminal = (
        tx.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("customer_id").alias("customers"),
            _count_if(F.col("tx_fraud") == 1).alias("fraud_rows"),
            F.count("tx_fraud").alias("_labelled"),
            F.min("tx_datetime").alias("first_tx"),
            F.max("tx_datetime").alias("last_tx"),
        )
    )
    registry = terminals.select("terminal_id", "merchant_category", "country")
    return per_terminal.join(registry, "terminal_id", "left").select(
        "terminal_id",
        "rows",
        "customers",
        "fraud_rows",
        _share(F.col("fraud_rows"), F.col("_labelled")).alias("fraud_share"),
        "first_tx",
        "last_tx",
        "merchant_category",
        "country",
    )


def customer_activity_summary(tx: DataFrame) -> DataFrame:
    """Per customer: rows, active days, terminals, spend, largest amount, fraud rows, time range."""
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(utc_date("tx_datetime")).alias("active_days"),
        F.countDistinct("terminal_id").alias("terminals"),
        _amount_sum().alias("amount_sum"),
        F.max("tx_amount").alias("max_amount"),
        _count_if(F.col("tx_fraud") == 1).alias("fraud_rows"),
        F.min("tx_datetime").alias("first_tx"),
        F.max("tx_datetime").alias("last_tx"),
    )


def late_arrival_report(tx: DataFrame, bound_seconds: float = 3600.0) -> DataFrame:
    """Per UTC date: rows, rows received more than ``bound_seconds`` late, share, worst delay, late fraud."""
    delay = seconds_between("received_at", "tx_datetime")
    late = delay > F.lit(float(bound_seconds))
    return (
        tx.select(
            utc_date("tx_datetime").alias("tx_date"),
            delay.alias("_delay"),
            late.alias("_late"),
            F.col("tx_fraud"),
        )
        .groupBy("tx_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("_late")).alias("late_rows"),
            F.max("_delay").alias("max_delay_seconds"),
            _count_if(F.col("_late") & (F.col("tx_fraud") == 1)).alias("late_fraud_rows"),
        )
        .select(
            "tx_date",
            "rows",
            "late_rows",
            (F.col("late_rows") / F.col("rows")).alias("late_share"),
            "max_delay_seconds",
            "late_fraud_rows",
        )
    )


def cardholder_spend_vs_profile(tx: DataFrame, cardholders: DataFrame, feed_days: float = 56.0) -> DataFrame:
    """Observed spend and frequency of each cardholder against their profile's amount and spread."""
    observed = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("observed_rows"), F.avg("tx_amount").alias("observed_mean")
    )
    prof = cardholders.select("customer_id", "segment", "mean_amount", "std_amount")
    joined = prof.join(observed, "customer_id", "left")
    rows = F.coalesce(F.col("observed_rows"), F.lit(0).cast("bigint"))
    z = F.when(
        (F.col("std_amount") != 0) & F.col("observed_mean").isNotNull(),
        (F.col("observed_mean") - F.col("mean_amount")) / F.col("std_amount"),
    )
    return joined.select(
        "customer_id",
        F.lower(F.regexp_replace(F.col("segment"), r"^\s+|\s+$", "")).alias("segment"),
        rows.alias("observed_rows"),
        "observed_mean",
        (rows / F.lit(float(feed_days))).alias("observed_per_day"),
        F.col("mean_amount").alias("profile_mean"),
        z.alias("amount_z"),
    )


def orphan_references(
    payments: DataFrame, cardholders: DataFrame, terminals: DataFrame, score_log: DataFrame
) -> DataFrame:
    """References that point nowhere: unknown customers, terminals and scored transactions.

    Distinct referenced ids are checked against each registry first; only the
    (usually few) dangling ids are joined back to the rows that carry them.
    """

    def dangling(rows: DataFrame, ref: str, registry: DataFrame, reg_key: str) -> DataFrame:
        ids = rows.select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        known = registry.select(F.col(reg_key).alias("_ref"))
        missing = ids.join(known, "_ref", "left_anti")
        return rows.join(missing, rows[ref] == missing["_ref"], "left_semi")

    pay = payments.select("transaction_id", "customer_id", "terminal_id")
    unknown_customer = dangling(pay, "customer_id", cardholders, "customer_id").select(
        F.lit("unknown_customer").alias("kind"),
        F.col("transaction_id").alias("source_id"),
        F.col("customer_id").alias("ref_id"),
    )
    unknown_terminal = dangling(pay, "terminal_id", terminals, "terminal_id").select(
        F.lit("unknown_terminal").alias("kind"),
        F.col("transaction_id").alias("source_id"),
        F.col("terminal_id").alias("ref_id"),
    )
    scores = score_log.select("score_id", "transaction_id")
    unknown_tx = dangling(scores, "transaction_id", payments, "transaction_id").select(
        F.lit("unknown_transaction").alias("kind"),
        F.col("score_id").alias("source_id"),
        F.col("transaction_id").alias("ref_id"),
    )
    return unknown_customer.unionByName(unknown_terminal).unionByName(unknown_tx)


# Columns of the raw feed in file order, the rows of the quality report.
RAW_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
    "received_at",
]


def raw_quality_report(payments: DataFrame, terminals: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per raw column: rows, nulls and suspect values, over every delivered row.

    Suspect values: non-positive amounts, labels other than 0/1, rows received
    more than ``late_seconds`` after the transaction, rows whose id is
    delivered more than once, and rows naming an unregistered terminal.
    """
    base = payments.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in RAW_COLUMNS],
        _count_if(F.col("tx_amount") <= 0).alias("sus_tx_amount"),
        _count_if(F.col("tx_fraud").isNotNull() & ~F.col("tx_fraud").isin(0, 1)).alias("sus_tx_fraud"),
        _count_if(seconds_between("received_at", "tx_datetime") > F.lit(float(late_seconds))).alias(
            "sus_tx_datetime"
        ),
    )
    repeated = (
        payments.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("sus_transaction_id"))
    )
    per_terminal = payments.where(F.col("terminal_id").isNotNull()).groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    unregistered = (
        per_terminal.join(terminals.select("terminal_id"), "terminal_id", "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sus_terminal_id"))
    )
    suspects = {"tx_amount", "tx_fraud", "tx_datetime"}
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"null_{c}").alias("null_count"),
            (F.col(f"sus_{c}") if c in suspects else F.lit(0).cast("bigint")).alias("suspect_count"),
        )
        for c in RAW_COLUMNS
    ]
    per_column = base.select("rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "rows", "e.null_count", "e.suspect_count"
    )
    keyed = repeated.select(
        F.lit("transaction_id").alias("column_name"), F.col("sus_transaction_id").alias("_extra")
    ).unionByName(
        unregistered.select(F.lit("terminal_id").alias("column_name"), F.col("sus_terminal_id").alias("_extra"))
    )
    return per_column.join(keyed, "column_name", "left").select(
        "column_name",
        "rows",
        "null_count",
        F.coalesce(F.col("_extra"), F.col("suspect_count")).alias("suspect_count"),
    )


def approx_daily_distinct(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact rows and HyperLogLog++ estimates of distinct customers and terminals."""
    return tx.groupBy(utc_date("tx_datetime").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
        F.approx_count_distinct("terminal_id", rsd).alias("est_terminals"),
    )


def approx_quantiles(
    df: DataFrame, group: str, value: str, levels=(0.5, 0.9, 0.99, 0.999), accuracy: int = 100_000
) -> DataFrame:
    """Per group: n and approximate ``value`` quantiles at ``levels`` (rank error about n / accuracy)."""
    q = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(levels), accuracy).alias("_q"),
    )
    return q.select(
        group,
        "n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in levels])).alias("_i", "p"),
        "_q",
    ).select(group, "p", "n", F.col("_q")[F.col("_i")].alias("value"))



def terminal_compromise_alerts(
    tx: DataFrame, days: int = 28, min_labelled: int = 5, max_share: float = 0.2
) -> DataFrame:
    """Per terminal and active UTC day: trailing fraud share over ``days`` days, and whether it alerts.

    Rows are first reduced to one per (terminal, day); the trailing sums run
    over those daily rows, so a terminal costs one row per active day.
    """
    daily = (
        tx.where(F.col("terminal_id").isNotNull())
        .groupBy("terminal_id", utc_date("tx_datetime").alias("tx_date"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("tx_fraud").alias("_labelled"),
            _count_if(F.col("tx_fraud") == 1).alias("_fraud"),
        )
    )
    trailing = (
        Window.partitionBy("terminal_id")
        .orderBy(F.unix_date("tx_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    out = daily.select(
        "terminal_id",
        "tx_date",
        F.sum("_rows").over(trailing).alias("rows_window"),
        F.sum("_labelled").over(trailing).alias("labelled_window"),
        F.sum("_fraud").over(trailing).alias("fraud_rows_window"),
    )
    share = _share(F.col("fraud_rows_window"), F.col("labelled_window"))
    return out.withColumn("fraud_share_window", share).withColumn(
        "alert",
        (F.col("labelled_window") >= F.lit(min_labelled)) & F.coalesce(share > F.lit(max_share), F.lit(False)),
    )
