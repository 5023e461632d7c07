import re
from itertools import permutations

from barforge.llm.filter_audit import filter_interactions

SPACE = r"[\x20\x09-\x0D]+"


def fails(text, earlier_texts):
    words = [w for w in re.split(SPACE, text) if w]
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in earlier_texts}


def brute_force(docs, labels):
    """Apply the filters one after the other, order by order."""
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, toxic in labels if toxic == 1}
    parts = {}
    for doc_id, text, lang in docs:
        earlier = {t or "" for d, t, _ in docs if d is not None and doc_id is not None and d < doc_id}
        parts.setdefault(lang or "", []).append((doc_id, fails(text or "", earlier)))
    out = {}
    for part, own in parts.items():
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, kept = [x for x in left if x[1][f]], [x for x in left if not x[1][f]]
                removed_in_all[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(kept), len(gone), sum(x[1][f] for x in own) - len(gone),
                    sum(x[1][f] and sum(x[1].values()) == 1 for x in own),
                    sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone)]
                left = kept
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return out


def test_every_order_equals_applying_the_filters(spark):
    long = " ".join(f"word{k}" for k in range(250))
    texts = ["short text", "short text", None, "", long, long, long + " #", long + " SHOUTED " * 40, "same " * 300,
             "same " * 300, "é ü 😀 " * 150, "a\x0bb\x0cc\td\n" * 60, long + "&", "  ", "x" * 100000, "SHORT"]
    langs = ["en", "de", None, "", "en", "de"]
    docs = [(k * 7 % 40, t, langs[k % 6]) for k, t in enumerate(texts)]
    docs += [(None, "short text", "en"), (None, None, None), docs[0], docs[4], (docs[5][0], long, "fr")]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 40, 1) if k % 5] + [(10, None, None)]
    found = filter_interactions(
        spark, spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, n string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == brute_force(docs, labels)
    assert len(found) == 600 * len({d[2] or "" for d in docs})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark, docs, labels).count() == 0
