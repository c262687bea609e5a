"""Structured Streaming jobs: continuous ingest and running totals.

Every query keeps its progress in a checkpoint folder, so a stopped or failed
query resumes where it left off; sinks are either Spark's exactly-once file
sink or idempotent ``foreachBatch`` writes keyed by the batch id.
"""
