"""txrisk: transaction fraud analytics on Spark.

Composable DataFrame operators for card-payment fraud work: cleaning the raw
feed, per-customer velocity features, time-based splits, class balancing,
random-forest training and tuning, threshold selection under a false-positive
budget, evaluation, model-score monitoring and streaming ingestion.
"""

__version__ = "0.1.0"
