"""DataFrame operators: windows, splits, metrics, reports and the model."""
