import numpy as np

from lagcast.llm.whitening import fit_whitening, solve_triangular, whiten, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, n string"


def plain_whitening(vectors):
    """Distinct floored vectors, their exact sums and the eigenvectors of their covariance."""
    x = np.unique(np.floor(256 * vectors.astype(float)).astype(np.int64), axis=0)
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    return x, values[::-1], axes[:, ::-1], np.trace(covariance)


def compare(vectors, rows, components=4):
    fitted, values, axes, trace = plain_whitening(np.array(list(vectors.values())))
    n, sums, sign = len(fitted), fitted.sum(axis=0), {}
    assert len(rows) == components * len(vectors)
    for r in rows:
        k = r.component - 1
        x = np.floor(256 * vectors[r.vec_id].astype(float)).astype(np.int64)
        plain = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
        if abs(plain) > 1e-3:
            sign.setdefault(k, np.sign(plain * r.whitened))
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        assert abs(r.whitened - sign.get(k, 1) * plain) < 1e-8
        assert abs(r.explained - values[k] / trace) < 1e-10 and r.identity_error < 1e-10


def test_embeddings_match_the_eigenvectors_of_their_covariance(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, np.float32) for r in table if r.embedding is not None}
    compare(vectors, whiten_embeddings(spark, data_dir).collect())


def test_nearly_dependent_and_constant_directions(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(400, 6)).astype(np.float32) * [3000, 50, 1, 0.1, 1, 1]
    a[:, 4] = 2
    a[:, 5] = a[:, 0]
    vectors = dict(enumerate(a.astype(np.float32)))
    table = spark.createDataFrame([(k, v.tolist(), None, "") for k, v in vectors.items()] * 2, SCHEMA)
    rows = whiten(table, fit_whitening(table)).collect()
    assert len(rows) == 2 * 4 * len(vectors)
    compare(vectors, list({(r.vec_id, r.component): r for r in rows}.values()))
    assert fit_whitening(table, components=6).axes.shape == (6, 4)


def test_odd_rows_and_empty_tables(spark):
    nan, inf = float("nan"), float("inf")
    good = [[0.0, 1.0], [1.0, 0.5], [-1.0, 0.25], [3.0, 3.0]]
    rows = [(k, v, 1, "x") for k, v in enumerate(good)] + [
        (9, good[0], 1, "x"), (None, good[1], None, None), (5, None, 1, "x"), (6, [nan, 1.0], 1, "x"), (7, [None, 1.0], 1, "x"),
        (8, [inf, 1.0], 1, "x"), (10, [1.0], 1, "x"), (11, [], 1, "x"), (12, [1e30, 1.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = whiten(table, fit_whitening(table)).collect()
    assert sorted((r.vec_id is None, r.vec_id, r.component) for r in out if r.vec_id is not None) == [
        (False, k, c) for k in (0, 1, 2, 3, 9) for c in (1, 2)]
    assert sum(r.vec_id is None for r in out) == 2 and {r.n for r in out} == {4}
    for few in (rows[:1] * 3, rows[6:7], []):
        table = spark.createDataFrame(few, SCHEMA)
        assert whiten(table, fit_whitening(table)).count() == 0


def test_triangular_solve():
    rng = np.random.default_rng(1)
    upper = np.triu(rng.normal(size=(5, 5))) + 4 * np.eye(5)
    rows = rng.normal(size=(7, 5))
    assert np.allclose(solve_triangular(rows, upper) @ upper, rows)
