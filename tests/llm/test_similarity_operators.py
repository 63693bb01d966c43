"""Near-duplicates, nearest vectors and the web archive against direct computations on small rows."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import xxhash

from hitroll.llm import nearest, simhash, vector_graph, web_archive


def _components(codes: list[int], bits: int) -> list[int]:
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(codes))]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two THREE four five É".split()
    shingles = ["one two three four", "two three four five", "three four five É"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(" \n".join(words)) == want
    assert simhash.fingerprint("Two\tWords") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("part", [simhash.PART, 7])
def test_links_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(8)
    codes = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):  # chains of neighbours at two to six bits
        code = rng.choice(codes)
        for _ in range(rng.randrange(2, 7)):
            code ^= 1 << rng.randrange(64)
        codes.append(code)
    codes = sorted(set(codes))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    edges = simhash._edges(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), 4).collect()
    place = {c: i for i, c in enumerate(signed)}
    root = list(range(len(codes)))
    for _ in range(len(codes)):
        before = list(root)
        for e in edges:
            a, b = place[e.src], place[e.dst]
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert root == _components(codes, 4)


def test_copies_and_textless_rows_are_grouped(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, long), (3, long + " more"), (4, None), (9, ""), (7, "another text altogether here"), (7, "another text altogether here"), (None, long)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (3, 3), (4, 4), (5, 3), (7, 7), (7, 7), (9, 4)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_graph_search_finds_the_nearest():
    x = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    edges, entry = vector_graph.build(x)
    found = vector_graph.beam_search(x, edges, entry, x[:200])[0][:, :10]
    true = np.argsort(-x[:200] @ x.T, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true)]) >= 0.9


def test_nearest_rows_with_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(20)] + [(30, [0.0, 1.0]), (31, [3.0, 4.0]), (31, [3.0, 4.0])]
    rows += [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0]), (43, [None, 1.0]), (None, [1.0, 0.0]), (44, []), (45, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.search(nearest.build_index(vectors), vectors.filter("vec_id in (3, 30, 40, 45)")).collect()
    by_query = {q: [(r.vec_id, round(r.score, 6)) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (3, 30, 40, 45)}
    assert by_query[3] == [(i, 1.0) for i in (0, 1, 2, 4, 5)]
    assert by_query[30] == [(31, 0.8), (0, 0.0), (1, 0.0), (2, 0.0), (3, 0.0)]
    assert by_query[40] == by_query[45] == []
    assert nearest.build_index(vectors.filter("false")).count() == 0


def test_nearest_equals_brute_force_among_parallel_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 1_500)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 8)).round(2)
    at = 0
    for size in (10, 60, 2000):  # multiples of one direction each, some of them rounded
        x[at : at + size] = (rng.integers(1, 9, (size, 1)) / rng.choice([1, 3], (size, 1))) * x[at]
        at += size
    ids = rng.permutation(len(x))
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<double>")
    asked = {int(i): v for i, v in zip(ids, x) if i % 50 == 0}
    found = {i: [] for i in asked}
    for r in nearest.search(nearest.build_index(vectors), vectors.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    right = 0
    for i, q in asked.items():
        score = nearest.cosines(q[None], x)
        best = sorted((-s, j) for s, j in zip(score, ids) if j != i)[:5]
        assert len(found[i]) == 5
        right += sum(a == b for (a, _), (_, b) in zip(found[i], best))
        if -best[4][0] > 1 - 1e-12:  # among parallel vectors nothing may be missed
            assert [s for _, s in found[i]] == pytest.approx([-s for s, _ in best], abs=1e-15)
    assert right >= 0.95 * 5 * len(asked)


def test_line_breaks_in_urls_are_no_header_fields(spark, tmp_path):
    url = "http://a/\u2028WARC-Refers-To: <urn:record:77>\u0085x"
    web_archive.write_archive(spark.createDataFrame([(1, url, "p")], "page_id long, url string, html string"), str(tmp_path))
    got = web_archive.read_records(spark, str(tmp_path)).collect()[0]
    assert (got.url, got.refers_to, got.record_type) == (url, None, "response")


def test_archive_restores_every_record(spark, tmp_path):
    rows = [(1, "http://a", "<p>é"), (2, "http://b", "<p>é"), (3, None, None), (4, "http://d", ""), (4, "http://d", ""), (None, "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path))
    got = sorted(web_archive.read_records(spark, str(tmp_path)).collect(), key=str)
    assert len(got) == len(rows)
    first = next(r for r in got if r.key == "1")
    payload = "<p>é".encode()
    assert (first.record_type, first.refers_to, first.payload_bytes) == ("revisit", "2", len(payload))
    assert first.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert sorted(r.record_type for r in got if r.payload_bytes == 0) == ["response", "revisit", "revisit"]
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 3
    for r in web_archive.restore_records(spark, str(tmp_path)).collect():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and len(rest) == length + 4 and rest.endswith(b"\r\n\r\n")
        if b"WARC-Type: response" in head:
            assert rest[:-4].endswith(bytes(r.payload))


def test_damaged_payloads_are_reported(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/payloads").collect()
    other = spark.createDataFrame([(stored[0].sha256, bytearray(b"other"))], "sha256 string, payload binary")
    other.write.mode("append").parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_payloads(spark, str(tmp_path)).collect()
