"""Structured Streaming jobs: file ingest, continuous index sync, answering and counts.

Every stream keeps a checkpoint under the given folder.  Sinks written from
`foreachBatch` write one folder per batch id with overwrite, so a retried
micro-batch replaces its own output and is applied once.
"""
