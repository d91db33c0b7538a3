"""Job plans: datasets, thresholds, features and models, ETAs, backtests and reports."""
