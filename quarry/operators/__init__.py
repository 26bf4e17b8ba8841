"""DataFrame -> DataFrame operators of the ingest, index, retrieval and answer stages."""
