"""Statistical models trained on trade flows."""
