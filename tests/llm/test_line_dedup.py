import random

from barforge.llm.line_dedup import remove_repeated_lines


def made_up_line(rng, words):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(9999)}" for _ in range(words))


def test_removes_later_copies_only(spark):
    """All lines are random words made up for the test."""
    rng = random.Random(4)
    own = lambda n: [made_up_line(rng, rng.choice([3, 12, 30])) for _ in range(n)]
    passage = [made_up_line(rng, n) for n in (15, 4, 22, 9)]
    long_line, short_line = made_up_line(rng, 55), "same short line"
    texts = {1: own(3) + passage + own(2), 2: own(4) + [" " + passage[0] + " "] + ["", *passage[1:]],
             3: passage, 4: [short_line] + own(2), 5: [short_line, long_line] + own(1),
             6: own(2) + [long_line, short_line, long_line], 7: own(1)}
    rows = [(k, "\n".join(t), k) for k, t in texts.items()] + \
        [(8, None, 0), (9, "", 0), (None, "\n".join(passage), 0), (10, "\n".join(passage), 1),
         (10, "\n".join(passage), 1), (11, "\n".join(passage), 1), (11, "other text", 1)]
    out = remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, line long"))
    assert out.columns == ["doc_id", "text", "line", "n_lines_removed"]
    got = {}
    for r in out.collect():
        got.setdefault(r.doc_id, []).append(r.text)
    assert got[1] == [rows[0][1]] and got[4] == [rows[3][1]] and got[5] == [rows[4][1]] and got[7] == [rows[6][1]]
    assert got[2] == ["\n".join(texts[2][:4] + [""])]
    assert got[3] == [""] and got[10] == ["", ""]
    assert got[6] == ["\n".join(texts[6][:2])]     # short and long line repeat the start of text 5
    assert got[8] == [None] and got[9] == [""] and got[None] == ["\n".join(passage)]
    assert sorted(got[11]) == sorted(["\n".join(passage), "other text"])


def test_empty_table(spark):
    assert remove_repeated_lines(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_passages_between_unrelated_lines_go(spark):
    """Every later copy of a passage of 60 words or more goes, to its last line; all lines are made up."""
    rng = random.Random(8)
    own = lambda n: [made_up_line(rng, rng.choice([1, 3, 8, 12, 25])) for _ in range(n)]
    rows, want = [], {}
    for k in range(250):
        passage = []
        while sum(len(line.split()) for line in passage) < 60:
            passage += own(1)
        first, before, after = own(3) + passage + own(4), own(rng.randrange(5)), own(rng.randrange(5))
        rows += [(2 * k, "\n".join(first)), (2 * k + 1, "\n".join(before + passage + after))]
        want |= {2 * k: "\n".join(first), 2 * k + 1: "\n".join(before + after)}
    out = remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == want


def test_texts_join_their_cuts_in_the_same_way_at_every_size(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = remove_repeated_lines(spark, docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
