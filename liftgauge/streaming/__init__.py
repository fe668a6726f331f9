"""Structured Streaming jobs that ingest files from a landing directory.

Each ``follow_*`` function starts a query that processes the files that have arrived since its last run, and then
stops; schedule it to match the delivery frequency. Each ``stream_*`` function runs a backfill: it replays a stored
table through such a query, and returns the final result.

A micro-batch writes only to directories named after its batch id, and reads only those of earlier batches. Batches
are therefore idempotent: if Spark retries one after an interruption, it writes the same rows to the same location.
Keep a destination's checkpoint and tables together, since they share the batch ids.
"""
