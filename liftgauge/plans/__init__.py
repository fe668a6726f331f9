"""Multi-step jobs that keep persisted tables up to date and are safe to rerun after an interruption."""
