"""Models trained on the game logs: forecasting, playing-style clustering, imputation and outlier detection."""
