"""Similarity operators against brute-force comparison of all pairs."""

import gzip
import random

import numpy as np
import pytest

from linelens.llm import archives, passages, shingle_join, vector_links


def _components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([2, 5, 12, 60, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 400)}"
            texts.append(" ".join(copy).title())
    texts += [None, "", " \t", "one", "ONE"]
    rows = [(k, t) for k, t in enumerate(texts)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    linked = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = _components(range(len(sets)), linked)
    docs = spark.createDataFrame(rows + [(None, "one")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in shingle_join.similar_documents(docs, words, percent).collect()}
    for k in range(len(sets)):
        assert (got[k]["n_shingles"], got[k]["n_links"], got[k]["component_id"]) == (
            len(sets[k]),
            sum(k in pair for pair in linked),
            root[k],
        )
    assert got[None]["component_id"] is None and got[None]["n_links"] == 0


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 64))
    vectors = np.concatenate([base + s * rng.standard_normal(base.shape) for s in (0, 0.1, 0.2, 0.25)] + [base[:1] + 0.02 * rng.standard_normal((300, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    rows = [(k, v.tolist()) for k, v in enumerate(vectors * 7)]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64]
    rows += [(1000 + k, v) for k, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vector_links.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    found = sum(got[k]["n_links"] for k in range(len(unit)))
    total = close.sum() - len(unit)
    assert 0.99 * total <= found <= total
    assert all(got[k]["n_links"] <= close[k].sum() - 1 for k in range(len(unit)))
    assert all(got[1000 + k]["n_links"] == 0 and got[1000 + k]["kept"] for k in range(len(odd)))


def test_repeated_passages_are_found_and_located(spark):
    rng = random.Random(5)
    text = lambda n: [f"v{rng.randint(0, 5000)}" for _ in range(n)]
    passage, docs = text(60), []
    for k in range(30):
        before = text(rng.randint(0, 200))
        docs.append((k, before, passage if k < 12 else text(60), text(rng.randint(0, 200))))
    rows = [(k, " ".join(a + b + c)) for k, a, b, c in docs] + [(50, None), (51, ""), (52, "few words")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = passages.repeated_passages(table).collect()
    got = {r["doc_id"]: r for r in found if r["first_id"] == 0}
    assert set(got) == set(range(1, 12)) == {r["doc_id"] for r in found}
    for k, row in got.items():
        start = len(docs[k][1])
        assert any(s.start <= start + 10 and s.end >= start + 50 for s in row["spans"])


def test_passages_of_lines_that_stand_elsewhere_are_found(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(f"v{rng.randint(0, 10**6)}" for _ in range(n))
    lines = [text(20) for _ in range(300)]
    rows = [(k, f"{text(60)} {line} {text(60)}") for k, line in enumerate(lines)]
    for k in range(100):
        passage = " ".join(rng.sample(lines, 3))
        rows += [(1000 + k, f"{text(60)} {passage} {text(60)}"), (2000 + k, f"{text(60)} {passage} {text(60)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_id"]) for r in found} == {(2000 + k, 1000 + k) for k in range(100)}


def test_compact_windows_are_the_nodes_of_the_cartesian_tree():
    values = np.random.default_rng(6).permutation(300).astype(np.uint64)
    first, length = np.array([0, 120, 125, 300]), 20
    got = set(zip(*(x.tolist() for x in passages.compact_windows(values, first, length))))
    want = set()
    for t, (a, b) in enumerate(zip(first, first[1:])):
        own = values[a:b]
        for c in range(len(own)):
            low = max([k + 1 for k in range(c) if own[k] < own[c]], default=0)
            high = min([k - 1 for k in range(c + 1, len(own)) if own[k] < own[c]], default=len(own) - 1)
            if high - low + 1 >= length:
                want.add((t, c, low, high))
    assert got == want


def test_legacy_archives_become_warc_records(spark, tmp_path):
    # A made-up archive of each version; both hold the same page.
    body = b"<p>" + b"long page " * 20 + b"WARC/1.1\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nX-Capture-Order: %d\r\nContent-Length: %d\r\n\r\n"
    fields = {1: b"URL IP-address Archive-date Content-type Archive-length\n", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}
    (tmp_path / "arc").mkdir()
    for version, more in ((1, b""), (2, b"200 - - 0 x.arc ")):
        block = b"%d 0 test\n" % version + fields[version]
        data = b"filedesc://x.arc 0.0.0.0 20200102030405 text/plain %d\n" % len(block) + block + b"\n"
        for order, payload in ((10 - version, body), (20 + version, b"small"), (30 + version, b"")):
            record = head % (order, len(payload)) + payload
            data += b"http://x.test/a b 192.0.2.1 20200102030405 text/html " + more + b"%d\n" % len(record) + record + b"\n"
        # The second file is packed, in members that end anywhere.
        packed = b"".join(gzip.compress(data[k : k + 100]) for k in range(0, len(data), 100))
        (tmp_path / "arc" / f"v{version}.arc").write_bytes(packed if version == 2 else data)
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = {r["order"]: r for r in archives.read_archives(spark, str(tmp_path / "warc")).collect()}
    assert {k: r["record_type"] for k, r in records.items()} == {8: "response", 9: "revisit", **{k: "response" for k in (21, 22, 31, 32)}}
    assert records[9]["refers_to"] == records[8]["record_id"] and records[9]["payload_bytes"] == len(body)
    assert records[8]["url"] == "http://x.test/a b" and records[8]["captured_at"] == "2020-01-02T03:04:05Z"


def test_index_entries_travel_packed_and_meet_in_any_number_of_buckets(spark, monkeypatch):
    import random

    import numpy as np
    import pyarrow as pa

    from linelens.llm import shingle_join

    values = np.array([3, 2**40 + 5, 0], dtype=np.uint64)
    data = shingle_join.packed(values, shingle_join.KEY_BYTES)
    assert len(data) == 3 * shingle_join.KEY_BYTES < 3 * 8
    assert shingle_join.unpacked(pa.chunked_array([[data, data[:6]]]), 6).tolist() == [*values.tolist(), 3]

    rng = random.Random(4)
    texts = [[str(rng.randrange(10**6)) for _ in range(60)] for _ in range(20)]
    texts += [words[:-1] + ["end"] for words in texts[:10]]  # near copies made for the test
    docs = spark.createDataFrame([(n - 5, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    want = [(n - 5, n - 5 if n < 20 else n - 25) for n in range(30)]
    for entries in (100, 10**9):
        monkeypatch.setattr(shingle_join, "BUCKET_ENTRIES", entries)
        found = shingle_join.similar_documents(docs.repartition(3)).select("doc_id", "component_id")
        assert sorted(tuple(r) for r in found.collect()) == want


def test_indexing_memory_does_not_grow_with_the_batch(monkeypatch):
    import tracemalloc

    import pyarrow as pa

    monkeypatch.setattr(shingle_join, "HELD_ENTRIES", 20_000)
    bands = shingle_join.size_bands(200, 80)
    plans = [shingle_join.allocate(low, 20 * (after - 1) // 100, 1000) for low, after in zip(bands, bands[1:])]
    index = shingle_join.SetIndex(5, 80, np.array(bands), plans, np.zeros(0, dtype=np.uint64), 7, 0, 4)
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(150)) for _ in range(1200)]

    def batch(n):
        return pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array((texts * 5)[:n])], names=["node", "text"])

    def peak(n):
        rows = batch(n)
        tracemalloc.start()
        for _ in index.rows([rows]):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1200)  # makes tables that stay
    assert peak(6000) < 1.3 * peak(1200)

    # Node 1200 repeats the text of node 0 and is indexed much later.
    found = {}
    for rows in index.rows([batch(1201)]):
        for bucket, entries, nodes, _ in zip(*(c.to_pylist() for c in rows.columns)):
            entries, nodes = (shingle_join.unpacked(pa.chunked_array([[x]]), width) for x, width in ((entries, shingle_join.KEY_BYTES), (nodes, 4)))
            for entry, node in zip(entries.tolist(), nodes.tolist()):
                found.setdefault((bucket, entry), set()).add(node)
    assert {0, 1200} in found.values()
    assert set.union(*found.values()) == set(range(1201))
