import random
import re
from collections import Counter

from barforge.llm.spelling_variants import LETTERS, corpus_spellings, group_spellings

SCHEMA = "word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return out


def as_dict(df):
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def test_all_pairs_one_edit_apart_are_found(spark):
    """Words made up from few letters, so that many are near each other."""
    rng = random.Random(5)
    stems = ["".join(rng.choices("abéÿz", k=rng.randint(6, 9))) for _ in range(150)]
    words = {}
    for stem in stems:
        for _ in range(rng.randint(1, 6)):
            words[stem] = rng.choice([5, 5, 26, 130, 700, 4000])
            at = rng.randrange(len(stem))
            stem = rng.choice([stem[:at] + stem[at + 1:], stem[:at] + rng.choice("abéÿz") + stem[at:],
                               stem[:at] + rng.choice("abéÿz") + stem[at + 1:]])
            stem = stem if len(stem) >= 6 else stem + "zab"
    long = "ab" * 3000
    words |= {long: 5, long[:2999] + "x" + long[2999:]: 25, "àbcdef": 5, "àbcdeg": 25, "àbcdez": 25}
    found = as_dict(group_spellings(spark, spark.createDataFrame([*words.items(), (None, 3), ("nothing", None)], SCHEMA)))
    assert found == brute_force(words)
    assert sum(x[0] is not None and x[0] != x[1] for x in found.values()) > 5     # chains of forms


def test_words_of_texts(spark):
    texts = ["Letters LETTERS leters letters,letters ÀLetters" for _ in range(5)] + [None, "", "a b c"]
    texts += ["Letters " * 40, "short letterss" * 7]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts if t
                     for run in re.findall(f"[{LETTERS}]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    assert as_dict(corpus_spellings(spark, docs)) == brute_force(words)


def test_no_words(spark):
    assert group_spellings(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert corpus_spellings(spark, spark.createDataFrame([], "text string")).count() == 0
