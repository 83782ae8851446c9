import hashlib

import numpy as np

from lagcast.llm.cover_tree import assign, build_tree
from lagcast.llm.vector_codes import compress_embeddings, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(vectors: dict, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    keys = sorted(vectors)
    x = np.array([np.floor(1024 * vectors[k].astype(float)) for k in keys]).astype(np.int64)
    codes, errors, text = [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:256].copy()
        for turn in range(rounds + 1):
            distance = ((part[:, None, :] - book[None]) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            for k in np.unique(code) if turn < rounds else []:
                book[k] = part[code == k].sum(axis=0) // (code == k).sum()
        codes.append(code)
        errors = errors + distance.min(axis=1)
        text += [str(v) for v in book.ravel()]
    names = ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T]
    return dict(zip(keys, zip(names, errors.tolist()))), hashlib.sha256(",".join(text).encode()).hexdigest()


def test_codes_match_plain_comparison(spark, data_dir):
    table = {r.vec_id: r for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect() if r.embedding is not None}
    expected, digest = plain_codes({k: np.array(r.embedding, np.float32) for k, r in table.items()})
    rows = compress_embeddings(spark, data_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(expected)
    by_label = {}
    for r in rows:
        by_label[table[r.vec_id].label] = by_label.get(table[r.vec_id].label, 0) + r.error
    assert all(r.label_error == by_label[table[r.vec_id].label] and r.codebooks_sha256 == digest for r in rows)


def test_subtrees_are_settled_exactly():
    rng = np.random.default_rng(5)
    centres = rng.integers(-1000, 1000, (12, 6))
    near = centres[rng.integers(0, 12, 900)] + rng.integers(-3, 4, (900, 6))
    for points in (near, near[:1], np.repeat(near[:3], 50, axis=0), rng.integers(0, 3, (300, 2)), near[:, :0]):
        points = points.astype(float)
        tree = build_tree(points)
        ordered = points[tree.rows]
        assert sorted(tree.rows) == list(range(len(points)))
        for k in range(1, len(points)):
            distance = ((ordered[k:tree.stop[k]] - ordered[tree.parent[k]]) ** 2).sum(axis=1)
            assert distance.max() == tree.reach[k] and tree.stop[k] <= tree.stop[tree.parent[k]]
        for codes in (centres[:, :points.shape[1]].astype(float), points[:40], points[:1]):
            code, start, stop = assign(tree, ordered, codes)
            assert start[0] == 0 and stop[-1] == len(points) and (start[1:] == stop[:-1]).all()
            expected = ((ordered[:, None] - codes) ** 2).sum(axis=2).argmin(axis=1)
            assert (np.repeat(code, stop - start) == expected).all()
    tree = build_tree(near.astype(float))
    assert len(assign(tree, near[tree.rows].astype(float), centres.astype(float))[0]) < 100


def test_odd_rows_and_empty_tables(spark):
    nan = float("nan")
    rows = [(2, [1.0, 2.0, 3.0, 4.0], None, "x"), (1, [1.0, 2.0, 3.0, 5.0], 1, "x"), (1, [1.0, 2.0, 3.0, 5.0], 1, "x"),
            (None, [0.0, 0.0, 0.0, 0.0], None, None), (3, None, 1, "x"), (4, [nan, 1.0, 1.0, 1.0], 1, "x"),
            (5, [1.0], 1, "x"), (6, [None, 1.0, 1.0, 1.0], 1, "x"), (7, [], 1, "x")]
    out = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.code, r.error, r.label_error) for r in out) == [
        ("1", "00000000", 0, 0), ("1", "00000000", 0, 0), ("2", "00000002", 0, 0), ("None", "03030303", 0, 0)]
    for few in (rows[4:5], []):
        assert compress_vectors(spark.createDataFrame(few, SCHEMA)).count() == 0
