"""Jobs without reference SQL, checked against brute force in pandas and Python."""

import hashlib
import json
import math
import os

import numpy as np
import pandas as pd

from quarry.plans import answers, files, index, logs, retrieval

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"


def readable(folder):
    drops = pd.read_parquet(os.path.join(folder, "file_drops.parquet"))
    name = drops["path"].str.rsplit("/", n=1).str[-1]
    return drops, drops[~name.str.startswith(("_", ".")) & (drops["length"] > 0)]


def test_decoding_blank_and_quarantine_rules(spark, sf001):
    drops, ok = readable(sf001)
    texts = [(p, bytes(c).decode("utf-8", "replace")) for p, c in zip(ok["path"], ok["content"])]
    got = sorted((r.source, r.content) for r in files.decode_documents(spark, sf001).collect())
    assert got == sorted(texts)
    kept = sorted((p, t) for p, t in texts if t.split())
    assert sorted((r.source, r.content) for r in files.drop_empty_documents(spark, sf001).collect()) == kept

    def reason(path, length, content):
        name = path.rsplit("/", 1)[-1]
        raw = bytes(content)
        if name.startswith(("_", ".")):
            return "hidden"
        if length == 0:
            return "empty"
        if not raw.decode("utf-8", "replace").split():
            return "blank"
        try:
            raw.decode("utf-8")
        except UnicodeDecodeError:
            return "invalid_utf8"
        return None

    want = sorted(
        (p, r) for p, l, c in zip(drops["path"], drops["length"], drops["content"]) if (r := reason(p, l, c))
    )
    assert sorted((r.path, r.reason) for r in files.file_quarantine(spark, sf001).collect()) == want


def test_encoded_requests_parse_back(spark, sf001):
    clean = {(r.request_id, r.record_pos): r.query for r in logs.clean_questions(spark, sf001).collect()}
    enc = logs.encode_requests(spark, sf001).collect()
    assert len(enc) == len(clean)
    for r in enc:
        assert json.loads(r.body) == {"dataframe_records": [{"query": clean[(r.request_id, r.record_pos)]}]}


def test_latency_percentiles_within_allowed_rank_error(spark, sf001):
    m = logs.request_reply_match(spark, sf001).toPandas()
    reqs = pd.read_parquet(os.path.join(sf001, "ask_requests.parquet")).drop_duplicates("request_id")
    m = m[m["first_status"] == 200].merge(reqs[["request_id", "sent_at"]], on="request_id")
    m["hour"] = m["sent_at"].dt.floor("h").dt.tz_localize(None)
    m["ms"] = m["latency_us"] / 1000.0
    got = {r.window_start: r for r in logs.reply_latency_hourly(spark, sf001).collect()}
    for hour, g in m.groupby("hour"):
        vals = np.sort(g["ms"].to_numpy())
        r = got[hour.to_pydatetime()]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            target = math.ceil(q * len(vals))
            positions = np.nonzero(np.isclose(vals, v))[0] + 1
            assert any(abs(p - target) <= max(1, 0.01 * len(vals)) for p in positions)


def test_approximate_distinct_within_five_percent(spark, sf001):
    exact = {r.day: r.n_distinct for r in logs.distinct_questions(spark, sf001).collect()}
    approx = {r.day: r.n_distinct for r in logs.approx_distinct_questions_daily(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_served_bodies(spark, sf001):
    validity = {r.request_id: r for r in logs.validate_questions(spark, sf001).collect()}
    for r in answers.serve_requests(spark, sf001).collect():
        body = json.loads(r.body)
        if validity[r.request_id].reject_reason is None:
            assert r.status_code == 200 and list(body) == ["predictions"]
            assert len(body["predictions"]) == validity[r.request_id].n_records
            assert all(isinstance(p, str) for p in body["predictions"])
        else:
            assert r.status_code == 400 and body["error_code"] == "BAD_REQUEST"
            assert validity[r.request_id].reject_reason in body["message"]
    assert len(validity) == answers.serve_requests(spark, sf001).count()


def test_sync_keeps_unchanged_rows_and_numbers_the_new_sync(spark, sf001):
    stored = pd.read_parquet(os.path.join(sf001, "index_entries.parquet"))
    s = int(stored["sync_id"].max()) + 1
    live_before = {r.chunk_id: r for r in index.live_index(spark, sf001).collect()}
    changes = {r.chunk_id: r.change_type for r in index.chunk_changes(spark, sf001).collect()}
    after = {r.chunk_id: r for r in index.sync_vector_index(spark, sf001).collect()}
    for key, row in after.items():
        if key in changes:
            assert changes[key] in ("insert", "update") and row.sync_id == s and row.model_id == "embed-base-v2"
        else:
            old = live_before[key]
            assert (row.sync_id, row.content_hash, row.model_id) == (old.sync_id, old.content_hash, old.model_id)
            assert list(row.embedding) == list(old.embedding)
    assert not {k for k, t in changes.items() if t == "delete"} & after.keys()


def test_index_cells_are_a_kmeans_fixed_point(spark, sf001):
    pdf = retrieval.cluster_index_vectors(spark, sf001).toPandas()
    live = pd.read_parquet(os.path.join(sf001, "index_entries.parquet")).sort_values("sync_id").groupby("chunk_id").tail(1)
    live = live[~live["deleted"] & (live["model_id"] == "embed-base-v2")]
    vec = {k: np.asarray(v, float) for k, v in zip(live["chunk_id"], live["embedding"]) if v is not None and len(v) == 64}
    vec = {k: v / np.linalg.norm(v) for k, v in vec.items() if np.linalg.norm(v) > 0}
    assert set(pdf["chunk_id"]) == set(vec)
    cents = {c: np.asarray(v) for c, v in zip(pdf["cell"], pdf["centroid"])}
    k = len(cents)
    assert sorted(cents) == list(range(k))
    c = np.stack([cents[i] for i in range(k)])
    for cell in range(k):
        members = np.stack([vec[x] for x in pdf.loc[pdf["cell"] == cell, "chunk_id"]])
        assert np.allclose(members.mean(axis=0), c[cell], atol=1e-4)
    x = np.stack([vec[x] for x in pdf["chunk_id"]])
    d = ((x[:, None, :] - c[None]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(x)), pdf["cell"].to_numpy()] <= d.min(axis=1) + 1e-9)


def test_chat_reply_answers_each_waiting_conversation(spark, sf001):
    hist = pd.read_parquet(os.path.join(sf001, "chat_history.parquet"))
    last = hist.sort_values("turn").groupby("conv_id").tail(1)
    waiting = last[(last["role"] == "user") & last["content"].map(lambda t: bool(t.split()))]
    got = {r.conv_id: r for r in answers.chat_reply(spark, sf001).collect()}
    assert set(got) == set(waiting["conv_id"])
    for conv, turn in zip(waiting["conv_id"], waiting["turn"]):
        assert got[conv].turn == turn + 1 and got[conv].role == "assistant" and got[conv].content


def test_hit_rate_by_language_covers_every_item(spark, sf001):
    from quarry.plans import corpus

    overall = corpus.retrieval_hit_rate(spark, sf001).first()
    by_lang = corpus.retrieval_hit_rate_by_language(spark, sf001).collect()
    assert sum(r.n_items_with_gold for r in by_lang) >= overall.n_items_with_gold
    assert sum(r.n_hit for r in by_lang) >= overall.n_hit
    assert all(0 <= r.hit_rate <= 1 for r in by_lang)
