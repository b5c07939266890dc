"""Column names, declared schemas and the model's input order."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared schema of the raw transaction feed, in file order.
PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("tx_datetime", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("terminal_id", T.LongType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.LongType()),
        T.StructField("tx_time_days", T.LongType()),
        T.StructField("tx_fraud", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
    ]
)

# The four ratio features, derived from the feature table before assembly.
RATIO_COLUMNS = [
    "ratio_amount_to_avg_today",
    "ratio_amount_5m_to_today",
    "ratio_count_1h_to_today",
    "ratio_terminals_per_tx_5m",
]

# The 19 feature columns the retraining job reads, in model order.
FEATURE_COLUMNS = [
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "customer_amount_sum_today",
    "customer_tx_count_today",
    "customer_avg_amount_today",
    "customer_tx_count_5m",
    "customer_tx_count_1h",
    "customer_amount_sum_5m",
    "customer_amount_sum_1h",
    "customer_unique_terminals_5m",
    "customer_unique_terminals_1h",
    "customer_unique_terminals_24h",
    "customer_terminal_diversity_5m",
    "customer_terminal_diversity_1h",
    "customer_has_prev_tx",
    "customer_seconds_since_prev_tx",
    "hour_sin",
    "hour_cos",
]

# The 23 model inputs: slot i of the feature vector is MODEL_INPUTS[i].
MODEL_INPUTS = RATIO_COLUMNS + FEATURE_COLUMNS

TIME_COLUMN = "tx_datetime"
LABEL_COLUMN = "tx_fraud"

# Columns a feature table must carry for retraining.
REQUIRED_COLUMNS = [TIME_COLUMN, LABEL_COLUMN] + FEATURE_COLUMNS

# Integer columns that hold 0/1 codes.
BINARY_CODE_COLUMNS = ["tx_fraud", "customer_has_prev_tx"]

# Feature table layout written by the feature builder, in column order.
FEATURE_TABLE_COLUMNS = [
    "transaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_fraud",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "customer_amount_sum_today",
    "customer_tx_count_today",
    "customer_avg_amount_today",
    "customer_tx_count_5m",
    "customer_tx_count_1h",
    "customer_amount_sum_5m",
    "customer_amount_sum_1h",
    "customer_unique_terminals_5m",
    "customer_unique_terminals_1h",
    "customer_unique_terminals_24h",
    "customer_terminal_diversity_5m",
    "customer_terminal_diversity_1h",
    "customer_has_prev_tx",
    "customer_seconds_since_prev_tx",
    "hour_sin",
    "hour_cos",
]
