"""Repeated phrases, toxicity scores and whitened embeddings."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from linelens.llm import queries, toxicity, whitening, word_runs


def _every_run(words):
    """All runs by comparing words at every lag, with the smallest period of each stretch."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive_texts(seed, count):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        kinds, words = rng.choice([1, 2, 3, 60]), []
        for _ in range(rng.randint(0, 4)):
            words += [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(0, 20))]
            phrase = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 40))]
            words += (phrase * 7)[: rng.randint(0, 6 * len(phrase))]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_those_of_comparing_every_lag(spark):
    texts = _repetitive_texts(5, 300) + [None, "", " \t\n", "a " * 5, "a " * 6, "A a " * 9, "x y z " * 4 + "é"]
    docs = spark.createDataFrame([(k, t, "mine", 7) for k, t in enumerate(texts)], "doc_id long, text string, runs string, words int")
    rows = word_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) and rows[0]["words"] == 7
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        want = _every_run(words)
        assert [tuple(r) for r in row["runs"]] == want
        again = {k for a, n, p in want for k in range(a + p, a + n)}
        assert row["collapsed"] == b" ".join(w for k, w in enumerate(words) if k not in again).decode()


def test_repetition_report_names_the_run_with_most_repeats(spark):
    texts = ["p q r s " * 4 + "t " * 6 + "u v " * 6, "no repeats here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.repetition_report(docs).collect()}
    want = _every_run(texts[0].encode().split())
    best = max(want, key=lambda r: Fraction(r[1], r[2]))
    assert rows[0]["n_runs"] == len(want) == 3
    assert tuple(rows[0][c] for c in ("start", "length", "period", "exponent_milli")) == (*best, 1000 * best[1] // best[2])
    assert rows[1]["n_runs"] == rows[2]["n_runs"] == 0 and rows[1]["start"] is None
    assert rows[1]["runs_sha256"] == rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"]


def test_a_long_text_takes_time_in_proportion():
    phrase = [b"w%d" % k for k in range(3000)]
    columns, bounds, again = word_runs.runs_of([phrase * 70, [b"a", b"b"] * 100_000])
    assert [c.tolist() for c in columns] == [[0, 0], [210_000, 200_000], [3000, 2]]
    assert again.sum() == 210_000 - 3000 + 200_000 - 2


# Invented insults, as the marks of toxic texts made up for these tests.
INSULTS = ["grobnik", "splurtface", "dunderblat"]


def _labelled_texts(rng, count):
    texts, labels = [], []
    for k in range(count):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 300))]
        labels.append(int(k % 5 == 0))
        if labels[-1]:
            for insult in rng.sample(INSULTS, 2):
                words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    return texts, labels


def test_toxic_texts_are_told_apart_also_when_misspelt(spark):
    rng = random.Random(2)
    texts, labels = _labelled_texts(rng, 900)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    scored = toxicity.score_toxicity(docs.withColumn("held", toxicity.held_out()), model).where("held").collect()
    right = [(r["score"] >= 0.5) == bool(labels[r["doc_id"]]) for r in scored]
    assert len(right) > 100 and np.mean(right) > 0.97
    plain, _ = _labelled_texts(rng, 2)
    odd = [plain[1] + " you grobnikk and splurtfase", plain[1], "", None, "?!", "中" * 9]
    rows = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(odd)], "doc_id long, text string, score double")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(rows, model).collect()}
    assert score[0] > 0.5 > score[1]
    assert score[2] == score[3] == score[4] < 0.5 and 0 <= score[5] < 0.5


def test_toxicity_without_labels_of_both_kinds_is_their_share(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = {r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
        assert len(scores) == 1 and 0 < scores.pop() <= 0.5


def test_subwords_stay_within_words_and_texts():
    both = toxicity.subwords(pa.array(["Ab, abcd", "", None, "é中a abcd"]))
    assert both.words.tolist() == [0, 2, 2, 2, 4]
    # Two letters give the word alone; four give it, two trigrams and one 4-gram.
    assert both.count.tolist() == [1, 4, 2, 4]
    rows = [sorted(both.bucket[both.word == w].tolist()) for w in range(4)]
    assert rows[1] == rows[3] and rows[0] != rows[2]


def test_whitened_vectors_match_a_local_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1).astype(np.float32).tolist()
    rows = [(k, v, "x") for k, v in enumerate(vectors)] + [(k, vectors[0], "x") for k in range(60, 90)]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    frame = spark.createDataFrame(rows + [(100 + k, v, "odd") for k, v in enumerate(odd)], "vec_id long, embedding array<float>, n string")
    got = {r["vec_id"]: r for r in whitening.whiten(frame, block_rows=16).collect()}
    assert sorted(got) == list(range(90))
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float))
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(90):
        row = x[k if k < 60 else 0]
        want = ((row - sums / n) @ directions / np.sqrt(values))[::-1][:4]
        assert np.allclose(np.abs(got[k]["whitened"]), np.abs(want), atol=1e-9)
        assert got[k]["n"] == 60 and int(got[k]["deviation"]) == sum(int(n * a - s) ** 2 for a, s in zip(row, sums))
    assert np.allclose(got[0]["explained"], values[::-1][:4] / values.sum()) and got[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.5]], [[0.5, 1.0], [0.5, 2.0]]])
def test_whitening_of_few_vectors_has_null_coordinates(spark, vectors):
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = whitening.whiten(frame).collect()
    assert len(rows) == len([v for v in vectors if v])
    for row in rows:
        assert len(row["whitened"]) == 2 and row["whitened"][1] is None
        assert (row["whitened"][0] is None) == (len(vectors) == 1)
