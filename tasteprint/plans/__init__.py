"""End-to-end plans: the three profile models and the daily run."""
