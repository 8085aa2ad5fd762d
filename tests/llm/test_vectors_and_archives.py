"""Whitening, hard negatives and web archives against plain versions.

The tables hold nulls, repeated rows, ties, vectors of other lengths and further
columns named like the operators' own working columns.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import hard_negatives, queries, web_archives, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, x int, anchor string, block int, slice int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(8)
    centres = random.normal(0, 0.3, (5, 12))
    found = [(centres[k % 5] + random.normal(0, 0.05 + k % 3 / 10, 12)).tolist() for k in range(400)]
    found += [found[7]] * 60  # many copies, with any label
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.1] * 11, [0.5, -0.2], [], [0.0] * 12]
    return found + odd


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(k, v, None if k % 31 == 5 else k // 2 % 4, "a", 1, "b", 2, 3) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def fixed(vector):
    if vector is None or any(c is None or not math.isfinite(c) for c in vector):
        return None
    return [math.floor(256 * float(np.float32(c))) for c in vector] + [0] * (12 - len(vector))


def test_whitening(table, vectors):
    known = {k: fixed(v) for k, v in enumerate(vectors) if fixed(v)}
    different = np.unique(np.array(list(known.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(different.T, bias=True))
    model = whitening.fit(table)
    rows = whitening.whiten(table, model).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(k, c) for k in known for c in range(1, 5)]
    sums, n = different.sum(0), len(different)
    for r in rows:
        x = np.array(known[r.vec_id])
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum()) and r.identity_error < 1e-9
        want = (x - sums / n) @ axes[:, -r.component] / values[-r.component] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)


def test_whitening_where_nothing_varies(table):
    for rows in (table.limit(0), table.filter("vec_id = 3"), table.filter("vec_id >= 400 and vec_id < 420")):
        assert whitening.whiten(rows, whitening.fit(rows)).count() == 0


def test_slicing_the_spectrum():
    random = np.random.default_rng(2)
    turn, _ = np.linalg.qr(random.normal(size=(9, 9)))
    for wanted in ([5, 5, 5, 3, 3, 1, 0, 0, 0], [1e5, 1, 0.999999, 0.5, 0.4, 0.3, 0.2, 0.1, 0], [2, 1, 0, 0, 0, 0, 0, 0, 0]):
        matrix = turn @ np.diag(np.array(wanted, float)) @ turn.T
        matrix = (matrix + matrix.T) / 2
        for shift in (-0.5, 0.05, 0.45, 1.5, 4):
            assert whitening.eigenvalues_below(matrix, shift) == sum(w < shift for w in wanted)
        values, vectors = whitening.leading_components(matrix, 4)
        assert values == pytest.approx([w for w in wanted[:4] if w > 0], rel=1e-6)
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * wanted[0])


def mined(vectors, labels, anchors):
    known = {k: np.array(fixed(v)) for k, v in enumerate(vectors) if fixed(v) and labels[k] is not None}
    for a in anchors:
        if a not in known:
            continue
        scores = sorted((-int(known[a] @ x), k) for k, x in known.items())
        for score, positive in [(-s, k) for s, k in scores if labels[k] == labels[a] and k != a][:5]:
            near = [(-s, k) for s, k in scores if labels[k] != labels[a] and 50 * score <= -100 * s <= 95 * score]
            yield from ((a, positive, rank, k, score, s) for rank, (s, k) in enumerate(near[:3], 1))


def test_hard_negatives(table, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SLICE", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 16)
    labels = [None if k % 31 == 5 else k // 2 % 4 for k in range(len(vectors))]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 9 == 0).collect()
    want = sorted(mined(vectors, labels, range(0, len(vectors), 9)))
    assert len(want) > 500 and sorted(map(tuple, found)) == want
    for none in (table.limit(0), table.filter("vec_id = 9"), table.withColumn("label", F.lit(None).cast("int"))):
        assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 9 == 0).count() == 0


def test_bounds_leave_out_rows_and_lose_none():
    random = np.random.default_rng(6)
    centres = random.integers(-200, 200, (6, 8))
    rows = np.concatenate([centre + random.integers(-3, 4, (50, 8)) for centre in centres])
    scored = 0
    for anchor, places, scores in hard_negatives.bounded_scores(rows[::5], rows, lambda k, low, high: high >= 100_000):
        exact = rows @ rows[::5][anchor]
        assert (scores == exact[places]).all() and set(np.flatnonzero(exact >= 100_000)) <= set(places)
        scored += len(places)
    assert scored < 60 * 300 / 3


PAGES = "page_id bigint, url string, html string, id string, key string, digest string, bytes int"


def test_web_archives(spark, scratch):
    trap = "before\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nafter\r\n\r\n"
    html = ["<p>one</p>", None, "", "<p>one</p>", trap, "<p>é 漢字 😀</p>", "x" * 300_000, "<p>one</p>", trap]
    pages = [(k, None if k == 2 else f"http://a.example/{k}\r\nX: y", text, "a", "b", "c", 1) for k, text in enumerate(html)]
    pages += [pages[5], (None, "http://b.example/", "no id", "a", "b", "c", 1)]
    spark.createDataFrame(pages, PAGES).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r for r in queries.archived_pages(spark, scratch).collect()}
    for k, text in [*enumerate(html), (None, "no id")]:
        data = (text or "").encode()
        last = max((i for i, other in enumerate(html) if (other or "") == (text or "")), default=None)
        want = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if last == k else ("revisit", last)))
        assert found[k][1:] == want
    assert len(found) == len(html) + 1

    web_archives.write_archives(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/again", least_revisit_bytes=11)
    captures = web_archives.assemble_captures(web_archives.read_records(spark, f"{scratch}/again")).collect()
    payloads = {r.metadata.fields.get("page_id"): r.response.payload for r in captures}
    assert len(captures) == len(html) + 1 and payloads["0"] == payloads["3"] == b"<p>one</p>" and payloads["8"] == trap.encode()
    assert payloads["4"] is None and all(r.request.method == "GET" for r in captures)
    web_archives.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert web_archives.assemble_captures(web_archives.read_records(spark, f"{scratch}/none")).count() == 0


def test_archives_of_other_writers():
    """Here the response names the request; the records were made up for the test."""

    def record(headers: str, block: bytes) -> bytes:
        return f"WARC/1.0\r\n{headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    content = record("WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:w>", b"software: none")
    content += record("warc-type: request\r\nWARC-Record-ID: <urn:q>\r\nContent-Type: application/http", b"POST / HTTP/1.1\r\n\r\na=1")
    answer = "WARC-Type: response\r\nWARC-Record-ID: <urn:r>\r\nWARC-Concurrent-To: <urn:q>\r\nContent-Type: application/http; msgtype=response"
    content += record(answer, b"HTTP/1.1 200 OK\r\n\r\nbody")
    for packed in (content, gzip.compress(content), b"".join(gzip.compress(part) for part in (content[:300], content[300:]))):
        records = list(web_archives.parse_archive(packed))
        assert [r["type"] for r in records] == ["warcinfo", "request", "response"]
        assert records[1]["method"] == "POST" and records[2]["payload"] == b"body" and records[2]["concurrent_to"] == ["<urn:q>"]
    assert [r["type"] for r in web_archives.parse_archive(content[:-9])] == ["warcinfo", "request"]
