import numpy as np

from barforge.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    x[40:140] = x[40]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(x)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [], 0), (5060, [float("nan")] * 16, 0),
           (5080, [None] + [1.0] * 15, 0), (5100, [1.0, 2.0], 0), (None, rows[0][1], 0), rows[3]]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    got = {}
    for r in nearest_vectors(spark, vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    x = x.astype(float)
    hits = 0
    for q, found in got.items():
        score = (x * x[q]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(len(x)), -score)) if k != q][:20]
        hits += len({k for k, _ in found} & set(order))
        assert len(found) == 20 and np.allclose([s for _, s in found], score[[k for k, _ in found]], atol=1e-12)
    assert hits >= 0.9 * 20 * len(got)
    assert [k for k, _ in got[60]][:3] == [k for k in np.lexsort((np.arange(len(x)), -(x * x[60]).sum(axis=1)))
                                          if k != 60][:3]


def test_recall_over_many_lists(spark):
    x = np.random.default_rng(6).normal(size=(20_000, 8))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(k, v, 0) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_vectors(spark, vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    asked = np.arange(0, len(x), 50)
    score = x[asked] @ x.T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argpartition(-score, 20, axis=1)[:, :20]
    assert sum(len(got[q] & set(own)) for q, own in zip(asked.tolist(), best.tolist())) >= 0.9 * best.size


def test_empty_and_tiny_tables(spark):
    assert nearest_vectors(spark, *[spark.createDataFrame([], SCHEMA)] * 2).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(spark, two, two).orderBy("query_id").collect()] == \
        [(1, 2), (2, 1)]
