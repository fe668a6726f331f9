"""Column expressions shared across jobs: clickstream helpers and statistical tests."""
