"""Jobs: each reads the tables of a folder (`<folder>/<name>.parquet`) and returns a DataFrame.

These bind the operators to the service's tables: file_drops, doc_chunks,
index_entries, ask_requests, endpoint_replies, question_vectors,
chat_history, model_versions, and the shared corpus tables documents and
benchmark.  Jobs that write (ingest, index builds and syncs, compaction,
streams) put their output under `spark.checkpoint.dir`.
"""
