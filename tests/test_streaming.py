import tempfile

from quarry.plans import index


def test_stream_sync_in_many_batches_equals_batch_sync(spark, sf001, tmp_path):
    """Feed the chunk table as several files so the stream runs several micro-batches."""
    from quarry.operators import index as ix
    from quarry.streaming import index_sync as SI

    src = tmp_path / "chunks"
    rows = spark.read.parquet(f"{sf001}/doc_chunks.parquet")
    rows.repartition(5, "source").write.parquet(str(src))
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(src))
    history = spark.read.parquet(f"{sf001}/index_entries.parquet").select(*ix.ENTRY_COLUMNS)
    index_dir, ckpt = str(tmp_path / "index"), str(tmp_path / "ckpt")
    q = SI.start_sync(stream, lambda: spark.read.parquet(str(src)), history, index_dir, ckpt)
    q.awaitTermination()
    SI.delete_vanished_sources(rows, history, index_dir)
    cols = ["chunk_id", "source", "content_hash", "model_id"]
    s = ix.live_index(SI.index_history(history, index_dir)).select(*cols)
    b = index.sync_vector_index(spark, sf001).select(*cols)
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0
