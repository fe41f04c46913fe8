"""Daily sales forecasting: features, a per-store baseline, a boosted model, trends and scoring."""
