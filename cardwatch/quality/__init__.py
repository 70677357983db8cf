"""Data quality checks for the feeds and master data used by the fraud rules."""
