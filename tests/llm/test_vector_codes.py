"""Vector codes against plain Lloyd rounds over all distances."""

import hashlib
import math
import random

import numpy as np

from crawlindex.llm import vector_codes
from crawlindex.llm.vector_codes import CoverTree, compress_vectors

VECTORS = "vec_id long, embedding array<double>, label int"


def _plain(rows, parts, entries, rounds, scale):
    kept = [(i, v, lab) for i, v, lab in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max(1, -(-max(len(v) for _, v, _ in kept) // parts))
    whole = [[math.floor(scale * x) for x in v] + [0] * (parts * width - len(v)) for _, v, _ in kept]
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    order = sorted(range(len(kept)), key=lambda n: (kept[n][0] is None, kept[n][0] or 0, whole[n]))
    books = [list(b) for b in zip(*(cut(whole[n]) for n in order[:entries]))]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        codes = [[min(range(len(b)), key=lambda e: (far(p, b[e]), e)) for p, b in zip(cut(v), books)] for v in whole]
        if turn == rounds:
            break
        for p, book in enumerate(books):
            for e in range(len(book)):
                own = [cut(v)[p] for v, c in zip(whole, codes) if c[p] == e]
                if own:
                    book[e] = tuple(sum(x) // len(own) for x in zip(*own))
    errors = [sum(far(p, b[e]) for p, b, e in zip(cut(v), books, c)) for v, c in zip(whole, codes)]
    return sorted((i is None, i or 0, c, e, lab) for (i, _, lab), c, e in zip(kept, codes, errors)), books


def _rows(n, size, seed=1):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.05) for m in rng.choice(middles)], i % 3 or None) for i in range(n)]
    return rows + [(n + i, rows[7][1], 1) for i in range(n // 3)]  # a third of all vectors are equal


def _compare(spark, rows, **how):
    codes, books = compress_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), **how)
    plain, plain_books = _plain(rows, how["parts"], how["entries"], how["rounds"], how["scale"])
    assert [[tuple(e) for e in b] for b in books.tolist()] == plain_books
    assert sorted((r.vec_id is None, r.vec_id or 0, r.code, r.error, r.label) for r in codes.collect()) == plain


def test_equals_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 150)
    _compare(spark, _rows(600, 12), parts=4, entries=16, rounds=2, scale=256)
    _compare(spark, _rows(200, 6), parts=3, entries=7, rounds=3, scale=8)  # coarse values with many ties


def test_odd_vectors(spark):
    rows = [
        (3, [0.5, -0.5, 0.1], 1), (1, None, 1), (2, [0.1, None, 0.2], None), (4, [float("nan"), 0.0, 0.0], 2), (5, [float("inf")], 2),
        (3, [0.5, -0.5, 0.1], 1), (None, [1.0, 2.0, 3.0, 4.0], None), (6, [], None), (7, [-0.001], 5),
    ]
    _compare(spark, rows, parts=2, entries=64, rounds=2, scale=256)
    codes, books = compress_vectors(spark.createDataFrame(rows[1:5], VECTORS))
    assert codes.collect() == [] and books.size == 0


def test_whole_nodes_follow_one_entry():
    points = np.concatenate([np.random.default_rng(1).integers(-9, 9, (5000, 4)) + 1000 * i for i in range(4)])
    tree = CoverTree.over(points, 1)
    books = np.array([[[1000 * i] * 4 for i in range(4)]])
    compared = []
    tree._compare = lambda nodes, *rest: compared.append(len(nodes)) or CoverTree._compare(tree, nodes, *rest)
    found, sums, counts = tree.assign(books)
    assert (found == (tree.points[:, 0] + 500) // 1000).all() and counts.tolist() == [[5000] * 4]
    assert (sums[0] == [points[5000 * i : 5000 * i + 5000].sum(axis=0) for i in range(4)]).all()
    assert sum(compared) < 50


def test_label_errors_and_digest(spark, tmp_folder):
    rows = _rows(90, 32)
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_folder}/embeddings.parquet")
    found = vector_codes.vector_codes(spark, tmp_folder).collect()
    plain, books = _plain(rows, 16, 64, 2, 256)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    sums = {lab: sum(r[3] for r in plain if r[4] == lab) for lab in (None, 1, 2)}
    want = [(i, "".join(f"{x:02x}" for x in c), e, sums[lab], digest) for _, i, c, e, lab in plain]
    assert sorted(map(tuple, found)) == want
