import random
import re

import pyarrow as pa

from barforge.llm.licence_notices import NOTICES
from barforge.llm.licence_scan import NoticeAutomaton, find_licences, scan_texts

WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text, phrase):
    own, wanted = words(text), words(phrase)
    return [k for k in range(len(own)) if own[k:k + len(wanted)] == wanted]


def test_phrases_equal_a_word_by_word_search():
    """Texts of few different words, so that phrases overlap and repeat."""
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice(["a", "b", "c", "é", "x"]) for _ in range(n))
    for _ in range(60):
        phrases = {f"p{k}": [draw(rng.randint(1, 4))] for k in range(4)}
        notices = {f"n{k}": [draw(rng.randint(1, 30))] for k in range(3)}
        texts = [draw(rng.randint(0, 80)).replace("x", rng.choice(["other", "a-b", "X"])) for _ in range(20)]
        for text, (n_words, found) in zip(texts, scan_texts(NoticeAutomaton(phrases, notices), pa.array(texts))):
            assert n_words == len(words(text))
            got = {label: [f[2] for f in found if f[0] == label] for label in phrases}
            assert got == {label: places(text, own[0]) for label, own in phrases.items()}


def test_longest_stretch_at_every_word():
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choice("abc") for _ in range(n))
    for _ in range(80):
        notices = [draw(rng.randint(1, 25)) for _ in range(3)]
        automaton = NoticeAutomaton({}, {"n": [" ".join(x) for x in notices]})
        held = {x[i:j] for x in notices for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        assert sum(automaton.length[s] - automaton.length[automaton.link[s]]
                   for s in range(1, len(automaton.step))) == len(held)
        for state in range(1, len(automaton.step)):
            for k, end in automaton.ends[state].items():
                assert notices[k][end - automaton.length[state]:end] in held


def test_changed_notices_and_odd_rows(spark):
    mit, gpl = NOTICES["mit"][0], NOTICES["gpl"][0]
    changed = mit.replace("free of charge", "without any charge").replace("merge, publish", "").upper()
    texts = {1: f"Some words first.\n{changed}\nmore words", 2: "Released under the MIT\n-- License. mit license",
             3: None, 4: "", 5: "the software is good and the license is free of charge for any person",
             6: "other words " * 50000 + gpl + " Licensed under CC BY-NC 4.0. " + mit[:120],
             7: "mitlicense mit  license_ _MIT_LICENSE_ général public license", 8: mit + " " + mit}
    rows = [(k, t, k) for k, t in texts.items()] + [(None, "Apache License", 0), (2, texts[2], 0)]
    got = {}
    for r in find_licences(spark, spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect():
        got.setdefault(r.doc_id, []).append(r)
        assert r.n_words == len(words(texts.get(r.doc_id, "Apache License")))
    labels = {k: [s.label for s in r[0].spans] for k, r in got.items()}
    assert labels == {1: ["mit"], 2: ["mit", "mit"], 3: [], 4: [], 5: [], 6: ["gpl", "gpl", "cc-by-nc"],
                      7: ["mit", "mit"], 8: ["mit", "mit"], None: ["apache"]}
    assert len(got[2]) == 2 and got[2][0] == got[2][1]
    one = got[1][0].spans[0]
    assert one.start == 3 and one.end == 3 + len(words(changed)) and 0.85 < one.share < 1 and not one.phrase
    assert [s.share for s in got[8][0].spans] == [1.0, 1.0]


def test_no_documents(spark):
    assert find_licences(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
