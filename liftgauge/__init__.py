"""PySpark jobs for A/B test analytics on e-commerce clickstream data."""
