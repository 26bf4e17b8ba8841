"""The binary file source over a real folder, and the ingest stream on top of it."""

import os

from pyspark.sql import functions as F

from quarry.sources.files import read_landing_folder
from quarry.streaming import ingest as SG


def write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_folder_reads_whole_files_and_skips_hidden_ones(spark, tmp_path):
    land = str(tmp_path / "landing")
    # Made-up files for the test: a many-line file, a nested one, bad bytes, hidden and empty ones.
    write(land, "policy.txt", b"line one\nline two\n\nline three\n")
    write(land, "hr/remote.TXT", b"work\tfrom\xc2\xa0home")
    write(land, "bad.txt", b"A\xffB")
    write(land, "_tmp_upload_1.txt", b"partial")
    write(land, ".~lock.policy.txt#", b"lock")
    write(land, "empty.txt", b"")
    rows = {os.path.basename(r.path): r for r in read_landing_folder(spark, land).collect()}
    assert set(rows) == {"policy.txt", "remote.TXT", "bad.txt"}
    assert bytes(rows["policy.txt"].content) == b"line one\nline two\n\nline three\n"
    assert rows["policy.txt"].length == 30


def test_ingest_stream_over_a_folder_adds_only_new_files(spark, tmp_path):
    land, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "chunks"), str(tmp_path / "ckpt")
    # Made-up documents for the test; the first spans two chunks.
    write(land, "a.txt", " ".join(f"a{i}" for i in range(801)).encode())
    write(land, "b.txt", b"short   file\r\nwith CRLF")

    def run():
        q = SG.start_ingest(read_landing_folder(spark, land, stream=True), table, ckpt)
        q.awaitTermination()

    run()
    first = SG.read_chunk_table(spark, table)
    assert sorted(r.chunk_id.rsplit("/", 1)[-1] for r in first.collect()) == ["a.txt::0", "a.txt::1", "b.txt::0"]
    assert first.where(F.col("content") == "short file with CRLF").count() == 1
    run()
    assert SG.read_chunk_table(spark, table).count() == 3
    write(land, "c.txt", b"one more")
    run()
    after = SG.read_chunk_table(spark, table)
    assert after.count() == 4
    assert after.where(F.col("content") == "one more").count() == 1
