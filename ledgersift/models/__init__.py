"""Statistical models trained on transaction data."""
