"""Structured Streaming versions of the scoring reports.

Review records arrive as files in a folder.  Each query keeps its progress
(and its aggregation state) in a checkpoint folder, so a stopped or failed
query resumes where it left off: the file sink and the per-batch publishing
are idempotent per micro-batch id, which gives exactly-once output.
"""
