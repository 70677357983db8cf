"""The four fraud rules, their variants and tuning utilities."""
