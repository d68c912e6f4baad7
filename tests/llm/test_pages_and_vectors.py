"""URL rules, WARC archives and vector search on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import math

import numpy as np

from spotgrid.llm import neighbours, urls, warc
from spotgrid.session import scratch_path

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "shop.example.net", "/en/a")]


def test_longest_rule_decides(spark):
    cases = {
        "http://A.Example.NET/en/x?q=://": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://shop.example.net/en/ab#top": ("shop.example.net", "/en/ab", "shop.example.net/en/a", "block"),
        "http://other.net/": ("other.net", "/", "net/", "block"),
        "http://other.net?x": ("other.net", "", None, "allow"),
        "http://dotnet/": ("dotnet", "/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in cases], "url string, rule string")
    for r in urls.judge_urls(pages, RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert {r.verdict for r in urls.judge_urls(pages, [], default="block").collect()} == {"block"}


def test_archive_round_trip(spark):
    long = "é" * 80
    pages = [(3, "http://a/1", long), (1, "http://a/2", long), (2, "http://a\r\nX: y", "short"), (4, None, "short"),
             (5, "http://a/5", None), (6, "http://a/6", "WARC/1.1\r\n\r\n" * 20), (None, "http://a/7", long)]
    path = scratch_path(spark, "warc-test")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    rows = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        row, payload = rows[f"<urn:page:{'' if page is None else page}>"], (html or "").encode()
        assert row.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert row.payload_length == len(payload)
        if html == long and page != 1:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", "<urn:page:1>", None)
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    revisits = warc.read_warc(spark, path, "record_type string, target_uri string").where("record_type = 'revisit'")
    assert sorted(r.target_uri for r in revisits.collect()) == ["http://a/1", "http://a/7"]
    reader = warc.WarcReader(path, ["record_type"])
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit"), warc.EqualTo(("payload_length",), 5)]))
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 2


def test_compressed_archives(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    bodies = ["a" * 200_000, "", "WARC/1.1\r\n", "é"]
    records = [record.format("resource" if i % 2 else "metadata", i, len(b.encode()), b).encode() for i, b in enumerate(bodies)]
    (tmp_path / "each.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))  # one gzip member a record
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    found = sorted((r.record_id, bytes(r.payload).decode()) for r in warc.read_warc(spark, str(tmp_path)).collect())
    assert found == sorted((str(i), b) for i, b in enumerate(bodies) for _ in range(2))
    some = warc.read_warc(spark, str(tmp_path), "record_type string, record_id string").where("record_type = 'resource'")
    assert sorted(r.record_id for r in some.collect()) == ["1", "1", "3", "3"]


def test_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 64))
    vectors[100:200] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 64), (9002, [math.nan] * 64), (9003, [1.0, None] * 32), (9020, [math.inf] * 64),
           (9004, [1.0]), (None, [1.0] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()
    by_query = {}
    for r in found:
        assert r.vec_id != r.query_id and r.vec_id < 3000
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
        by_query.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -math.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:20]
        assert sorted(by_query[query]) == list(range(1, 21))
        hits += len({*best.tolist()} & {*by_query[query].values()})
    assert hits >= 0.9 * 150 * 20
    assert [by_query[120][r] for r in range(1, 21)] == list(range(100, 120))
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few.where("vec_id = 0"), k=20).count() == 2
    assert neighbours.nearest(few.limit(0), few, k=20).count() == 0
