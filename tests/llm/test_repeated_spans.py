import random
from collections import Counter

import numpy as np

from barforge.llm.repeated_spans import remove_repeats, suffix_array


def brute_force(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in raw for i in range(len(t) - 399))
    out = []
    for t in raw:
        cut = [False] * len(t)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                cut[i:i + 400] = [True] * 400
        spans = sum(c and not (k and cut[k - 1]) for k, c in enumerate(cut))
        out.append((len(t), sum(cut), spans, bytes(b for b, c in zip(t, cut) if not c)))
    return out


def test_suffix_array_sorts():
    rng = np.random.default_rng(1)
    for letters in (2, 3, 50):
        for n in (1, 2, 5, 40, 300):
            text = rng.integers(0, letters, n)
            assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())
    assert suffix_array(np.array([3] * 9)).tolist() == list(range(9))[::-1]


def test_equals_all_windows(spark):
    """Texts of random letters made up for the test, with copied and edited passages."""
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    base = text(3000)
    texts = [None, "", "short", base, base[500:1100], base[500:860] + text(200), base[:700] + "X" + base[700:],
             text(100) + base[1000:1399] + text(100), text(50) + base[1000:1500] + text(60), "a" * 900, "ab" * 300 + text(30),
             text(600), base[2000:2390] + base[2000:2390] + base[2000:2390], base]
    for _ in range(12):
        edited = list(base)
        for _ in range(4):
            edited[rng.randrange(3000)] = "Y"
        texts.append("".join(edited))
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, low int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark, docs).collect()}
    want = dict(enumerate(brute_force(texts)))
    assert {k: v[:3] for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert got == want


def test_common_passage_amid_different_texts(spark, monkeypatch):
    """Random letters made up for the test: a passage of 460 bytes that all texts hold."""
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, sizes, own = text(460), [], type(spark.range(1)).groupBy

    def watched(table, *keys):
        if keys == ("shard",):
            sizes.extend(r["count"] for r in own(table, *keys).count().collect())
        return own(table, *keys)

    monkeypatch.setattr(type(spark.range(1)), "groupBy", watched)
    texts = [text(rng.randrange(30, 90)) + passage[:rng.choice([460, 460, 430])] + text(60) for _ in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark, docs).collect()}
    assert got == dict(enumerate(brute_force(texts)))
    # Regions compared in one task stay few, however many texts hold the passage.
    assert max(sizes, default=0) <= 1000


def test_empty_table_and_equal_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark, spark.createDataFrame([], schema)).count() == 0
    long = " ".join(str(k) for k in range(400))
    twice = remove_repeats(spark, spark.createDataFrame([(None, long), (None, long), (3, long[:300])], schema)).collect()
    assert sorted(r.n_removed for r in twice) == [0, len(long), len(long)]
