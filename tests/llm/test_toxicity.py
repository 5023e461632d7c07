import random

from barforge.llm.toxicity import CharacterModel, restore, score_toxicity, train


def test_restores_and_scores_disguised_words(spark):
    """Words and labels are made up for the test; 'grumble' stands for an insult."""
    rng = random.Random(8)
    clean = lambda n: " ".join(rng.choice(["river", "stone", "grand", "humble", "tumble", "meadow", "grain"])
                               for _ in range(n))
    rows = [(clean(40) + (" Grumble, " if k % 5 == 0 else " ") + clean(20), int(k % 5 == 0)) for k in range(200)]
    labelled = spark.createDataFrame(rows + [(None, 0), ("x", None)], "text string, toxic int")
    weights, _, grams = train(labelled)
    model = CharacterModel(grams)
    for odd in ("gr0m8l3", "grummmmble", "g-r-u-m-b-l-e", "grumb1e"):
        assert restore(odd, model)[:2] == "gr"
    assert restore("grumb1e", model) == restore("grummmmble", model) == "grumble"
    texts = {1: clean(9) + " grumb1e " + clean(9), 2: clean(5) + " g r u m b l e " + clean(5), 3: clean(50),
             4: None, 5: "", 6: clean(3000) + " GRUMBLES!!", 7: "12345 $$$ !!!"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, words int")
    got = {r.doc_id: r.score >= 0.7 for r in score_toxicity(spark, docs, labelled).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True, 7: False}


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a",)], "text string").selectExpr("1L doc_id", "text")
    none = spark.createDataFrame([], "text string, toxic int")
    assert score_toxicity(spark, docs, none).first().score == 0.5
    assert score_toxicity(spark, docs.limit(0), none).count() == 0
