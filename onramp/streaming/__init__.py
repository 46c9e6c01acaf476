"""Incremental versions of the ingestion jobs on Structured Streaming.

Each stream reads landed files as they arrive, keeps its progress and state
in a checkpoint under the shared folder (so a restart neither loses nor
double-counts input), and publishes its result table per micro-batch.
"""
