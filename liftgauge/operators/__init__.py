"""Batch jobs that transform raw actions into sessions, facts, readouts and further analyses."""
