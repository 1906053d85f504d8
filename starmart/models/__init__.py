"""Models trained on sales data. Predictions are returned alongside their held-out actuals."""
