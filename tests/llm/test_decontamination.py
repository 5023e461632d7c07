import random

from barforge.llm.decontamination import benchmark_passages

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def made_up(rng, words):
    return " ".join("".join(rng.choice(LETTERS) for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_finds_edited_passages_and_nothing_else(spark):
    """Every text is random letters made up for the test."""
    rng = random.Random(3)
    items = [made_up(rng, n) for n in (6, 20, 45, 30)]
    edited = items[2].replace(" ", ", ", 3).upper()
    edited = edited[:60] + "x" + edited[61:130] + edited[132:]
    docs = [(1, made_up(rng, 300) + "\n" + items[0] + ". " + made_up(rng, 9)),
            (2, edited), (3, made_up(rng, 500)), (4, None), (5, ""),
            (6, made_up(rng, 5000) + items[3][40:]), (7, items[1][:30]), (7, items[1]), (7, items[1])]
    bench = [(k, t) for k, t in enumerate(items)] + [(8, None), (9, "short"), (None, items[3])]
    got = benchmark_passages(
        spark, spark.createDataFrame([(i, t, "c") for i, t in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 2), (6, 3), (6, None), (7, 1)}
    one = next(r for r in got if r.doc_id == 1)
    assert docs[0][1][one.start_byte:one.end_byte] == items[0] and one.edits == 0
    # Bytes count from the start of each text, not only of the first one.
    later = next(r for r in got if (r.doc_id, r.item_id) == (6, 3))
    assert docs[5][1][later.start_byte:later.end_byte].strip() in items[3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(spark, docs, bench).count() == 0
