"""quarry: document question answering as Spark DataFrame and Structured Streaming jobs.

Files land in a folder, are cut into overlapping word chunks, embedded into an
incrementally synced Parquet vector index, and whole tables or streams of
questions are joined to their nearest passages to build prompts, answers and
their sources.  Every step is a DataFrame transformation; Python runs only
inside Arrow-batched tasks where a model or a matrix product is needed.
"""

__version__ = "0.1.0"
