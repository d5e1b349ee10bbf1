"""Models trained on transactions for imputation and forecasting."""
