"""Per-document corpus operators against libraries and known answers."""

import base64
import hashlib
import json
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from linelens.llm import boilerplate, bpe, decontaminate, quality, queries, secret_scan, token_counts

ODD = ["", None, " ", "a", "It's  <|endoftext|>\n\n x\t", "ÀÉ中文 ﬁİſẞ Σίσυφος 👍\x00\x85 ½²", "word " * 3000, "a\x00b", "x" * 5000]


def _texts():
    letters = "aZé'st  \n\t　中ﬁ👍0½_!<|>"
    rng = random.Random(1)
    return ODD + ["".join(rng.choice(letters) for _ in range(30)) for _ in range(200)]


def _docs(spark, texts):
    # The clashing column names must not disturb the operators.
    rows = [(k, t, "s", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids int")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer_library(spark):
    path, texts = _tokenizer("byte_bpe_50k.json"), _texts()
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(_docs(spark, texts), path).collect()}
    library = Tokenizer.from_file(path)
    want = {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)}
    assert got == want


def test_bpe_round_trip_equals_the_tokenizer_library(spark):
    path, texts = _tokenizer("word_bpe_49k.json"), _texts()
    library = Tokenizer.from_file(path)
    for row in bpe.round_trip(_docs(spark, texts), path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_bpe_round_trip_takes_one_python_worker_per_task(spark):
    coded = bpe.round_trip(_docs(spark, ["a", None]), _tokenizer("word_bpe_49k.json"))
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def _der(tag, body):
    size = len(body)
    return bytes([tag, size]) + body if size < 128 else bytes([tag, 0x82]) + size.to_bytes(2, "big") + body


def test_secrets_are_reported_with_their_structure(spark):
    # All credentials here are made up for the test.
    key = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([1 + k]) * 40) for k in range(8)))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    jwt = f"{part({'alg': 'HS256'})}.{part({'sub': 'made-up'})}.c2ln"
    texts = [
        'é Api_Key = "abcdef-123456"',
        "secret=token: abcdefghijklmnop",
        "AKIA" + "A1" * 7 + " AKIASHORT",
        "0123456789abcdef 0123",
        f"see {jwt} here",
        "x " + base64.b64encode(key).decode(),
        "k " + key.hex(),
        "eyJhbGciOiJub25l.eyJub3Rqc29u.x " + base64.b64encode(b"M" * 60).decode(),
    ]
    got = {r["doc_id"]: [(s.kind, s.start, s.end) for s in r["secrets"]] for r in secret_scan.find_secrets(_docs(spark, texts + ODD[:3])).collect()}
    assert got[0] == [("assign", 2, len(texts[0]) - 1)]
    assert got[1] == [] and got[7] == [] and got[8] == got[9] == got[10] == []
    assert got[2] == [("access", 0, 18)] and got[3] == [("hex", 0, 16)]
    assert ("token", 4, 4 + len(jwt)) in got[4]
    assert ("key", 2, len(texts[5])) in got[5] and ("key", 2, len(texts[6])) in got[6]


def test_private_keys_are_found_however_their_lines_end():
    # All keys here are made up for the test.
    key = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([1 + k]) * 40) for k in range(8)))
    part = lambda data: len(data).to_bytes(4, "big") + data
    ssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + b"\0\0\0\1" + part(b"p" * 51) + part(b"s" * 136)
    for data in (key, ssh):
        code = base64.b64encode(data).decode()
        lines = [code[k : k + 64] for k in range(0, len(code), 64)]
        for end in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    "):
            body = end.join(lines)
            pem = f"-----BEGIN PRIVATE KEY-----{end}{body}{end}-----END PRIVATE KEY-----"
            for value in (pem, body):
                text = f'{{"k": "x{end}{value}{end}and more"}}'
                at = text.index(value)
                assert [s for s in secret_scan.secret_spans(text) if s[0] == "key"] == [("key", at, at + len(value))]
    for code in (key.hex().upper(), key.hex()):
        assert ("key", 2, 2 + len(code)) in secret_scan.secret_spans(f"k {code} x")
    assert not [s for s in secret_scan.secret_spans("k " + key.hex().upper()[:-2]) if s[0] == "key"]


def test_texts_full_of_unfinished_secrets_take_time_in_proportion():
    # Made-up beginnings of keys and tokens, each of which says or seems to go on to the end.
    ssh = base64.b64encode(b"openssh-key-v1\0\0\0\x80\0xxxxx").decode()
    der = base64.b64encode(b"\x30\x83\x00\xf0\x00\x02\x01\x00\x04\x83\x00\x80\x00xx").decode()
    for start in (f"{ssh}\n", f"{der}\n", "-----BEGIN PRIVATE KEY-----\n", "eyJ"):
        begun = time.process_time()
        secret_scan.secret_spans(start * 60_000)
        assert time.process_time() - begun < 20  # comparing each start with all the rest takes over ten minutes


def test_a_key_after_an_unclosed_header_is_found():
    # Made up for the test.
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(2, b"a" * 40) + _der(2, b"b" * 40))).decode()
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{key}\n-----END RSA PRIVATE KEY-----"
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{pem}"
    assert secret_scan.secret_spans(text) == [("key", len(text) - len(pem), len(text))]


def test_secret_report_counts_and_digests_the_pattern_kinds(spark, tmp_path):
    # All credentials here are made up for the test.
    texts = ["token: abcdefghijkl AKIAABCDEFGHIJKLMN", "0123456789abcdef0 👍 0123456789abcdef", "", None, "token: short"]
    _docs(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.secret_report(spark, str(tmp_path)).collect()}
    spans = ["assign:0:19,access:20:38", "hex:0:17,hex:20:36", "", "", ""]
    assert [got[k]["spans"] for k in range(5)] == spans
    assert [got[k]["base_sha256"] for k in range(5)] == [hashlib.sha256(s.encode()).hexdigest() for s in spans]
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for _, r in sorted(got.items())] == [(1, 1, 0), (0, 0, 2)] + [(0, 0, 0)] * 3


def test_boilerplate_lines_go_and_nothing_else(spark):
    pages = [(k, f"own line {k}\nShare this page \n\nend {k}", "a") for k in range(20)]
    pages += [(100 + k, "copied page\nwith two lines", "a") for k in range(20)]  # copies of one page count once
    pages += [(200, "Share this page", "b"), (201, None, "a"), (202, "Share this page", "a"), (203, "", None)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in boilerplate.drop_boilerplate(docs).collect()}
    assert len(got) == len(pages)
    assert got[3]["text"] == "own line 3\n\nend 3" and got[3]["n_dropped"] == 1
    assert got[105]["text"] == "copied page\nwith two lines" and got[200]["text"] == "Share this page"
    assert got[201]["text"] is None and got[202]["text"] == "" and got[203]["text"] == ""
    assert boilerplate.drop_boilerplate(docs.limit(0)).count() == 0


def test_near_copies_keep_their_text_and_small_sites_lose_their_footer(spark):
    rng = random.Random(9)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(8))
    footer, body = "All rights reserved", [line() for _ in range(10)]
    pages = [[line() for _ in range(10)] + [footer] for _ in range(100)]
    for _ in range(50):  # a third of the site: copies with one or two lines changed
        copy = list(body)
        copy[rng.randrange(10)], copy[rng.randrange(10)] = line(), line()
        pages.append(copy + [footer])
    rows = [(k, "\n".join(p), "big") for k, p in enumerate(pages)]
    small = [[line(), line(), line()] + [footer] * (k < 4) for k in range(6)]
    rows += [(1000 + k, "\n".join(p), "small") for k, p in enumerate(small)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for row in boilerplate.drop_boilerplate(docs).collect():
        before = pages[row["doc_id"]] if row["doc_id"] < 1000 else small[row["doc_id"] - 1000]
        assert row["text"].split("\n") == [text for text in before if text != footer]


def test_quality_model_tells_held_out_documents_apart(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))) for _ in range(80)) + "."
    texts = [prose() if k % 2 else " ".join(w + "%%%" for w in prose().split()) for k in range(400)]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(400)] + [(1000, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).where(quality.held_out()).collect()
    assert len(scored) > 80 and np.mean([(r["score"] >= 0.5) == r["doc_id"] % 2 for r in scored]) > 0.95
    untrained = quality.score_quality(_docs(spark, ODD), quality.fit_quality(docs, labels.limit(0))).collect()
    assert {r["score"] for r in untrained} == {0.5}


def test_benchmark_items_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(k, f"{text(20)}. {text(6)}.") for k in range(40)] + [(90, None), (91, "")]
    docs = [f"{text(rng.randint(0, 300))} {items[k][1]}%% {text(rng.randint(0, 300))}" for k in range(40)] + [text(400) for _ in range(40)]
    table = decontaminate.with_answers(spark.createDataFrame(items, "item_id long, text string"))
    found = decontaminate.contaminated_documents(_docs(spark, docs + ODD), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(40)}
    assert decontaminate.contaminated_documents(_docs(spark, docs), table.limit(0)).count() == 0


def test_benchmark_scores_equal_plain_bm25_however_items_are_indexed(spark):
    rng = random.Random(5)
    # Few words, the first ones frequent, so that items share most of their terms.
    text = lambda n: [f"w{int(300 * rng.random() ** 3)}" for _ in range(n)]
    items = [text(rng.randint(8, 40)) for _ in range(150)]
    docs = []
    for k in range(120):
        copy = list(items[k])
        if k % 3 == 0:
            copy[rng.randrange(len(copy))] = "changed"
        docs.append(text(rng.randint(0, 200)) + copy + text(rng.randint(0, 200)))
    n, mean = len(items), sum(map(len, items)) / len(items)
    df = Counter(w for item in items for w in set(item))

    def weight(word, item):
        tf, norm = item.count(word), 1.2 * (0.25 + 0.75 * len(item) / mean)
        return math.log(1 + (n - df[word] + 0.5) / (df[word] + 0.5)) * tf * 2.2 / (tf + norm)

    runs = lambda words: {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    step, want = 64, {}
    for d, doc in enumerate(docs):
        for at in range(0, max(1, len(doc) - step), step):
            passage = doc[at : at + 2 * step]
            for i, item in enumerate(items):
                score = sum(weight(w, item) for w in set(item) & set(passage)) / sum(weight(w, item) for w in set(item))
                if score >= 0.6 and len(runs(item) & runs(passage)) >= 0.8 * len(runs(item)):
                    want[d, i] = max(want.get((d, i), 0), round(score, 6))
    table = spark.createDataFrame([(i, " ".join(item), "") for i, item in enumerate(items)], "item_id long, question string, answer string")
    assert len(want) >= 80
    for words in (1_000_000, 1_000):
        found = decontaminate.contaminated_documents(_docs(spark, [" ".join(d) for d in docs]), table, index_words=words).collect()
        assert {(r["doc_id"], r["item_id"]): round(r["score"], 6) for r in found} == want


def test_a_changed_word_in_a_short_last_sentence_keeps_the_item_found(spark):
    body = " ".join(f"w{k}" for k in range(40))
    items = spark.createDataFrame([(1, f"{body}. It is blue.")], "item_id long, text string")
    docs = _docs(spark, [f"before {body}. It is green. after", f"before {body[:80]} after"])
    found = decontaminate.contaminated_documents(docs, decontaminate.with_answers(items)).collect()
    assert [r["doc_id"] for r in found] == [0]
    # An answer that the benchmark gives must occur as well.
    given = spark.createDataFrame([(1, body, "It is blue")], "item_id long, text string, answer string")
    assert decontaminate.contaminated_documents(docs, decontaminate.with_answers(given)).count() == 0


@pytest.mark.parametrize("job", [secret_scan.find_secrets, lambda d: token_counts.count_tokens(d, _tokenizer("byte_bpe_50k.json"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(_docs(spark, ["x"]).limit(0)).count() == 0
