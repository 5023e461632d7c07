"""Language identification on small texts made up for the test."""

from barforge.llm.language_id import identify_languages

TEXTS = "id bigint, kind string, text string, host string, suffix string, declared string"
ENGLISH = "the weather was fine and they went with their friends to the old town near the river "
GERMAN = "das wetter war schön und sie gingen mit ihren freunden in die alte stadt nahe dem fluss "


def test_languages_of_clear_odd_and_missing_texts(spark):
    labelled = spark.createDataFrame([("en", ENGLISH * 20), ("de", GERMAN * 20), (None, "x"), ("en", None)],
                                     "lang string, text string")
    texts = spark.createDataFrame([
        (1, "page", "they went to the old town " * 8, "a.example", "example", "en"),
        (2, "page", "sie gingen in die alte stadt " * 8, None, None, None),
        (2, "page", "sie gingen in die alte stadt " * 8, None, None, None),     # repeated row
        (3, "page", "12 34 !", "a.example", "example", "en"),
        (4, None, None, None, None, None),
        (5, "page", "", "b.example", "example", "de"),
    ], TEXTS)
    found = sorted((r.id, r.language, r.accepted) for r in identify_languages(spark, texts, labelled).collect()
                   if r.accepted)
    assert found == [(1, "en", True), (2, "de", True), (2, "de", True)]
    assert identify_languages(spark, texts, labelled).count() == 6
    assert identify_languages(spark, texts.limit(0), labelled).count() == 0
