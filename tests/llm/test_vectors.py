"""Codes of vectors and nearest vectors against brute force over small, odd rows."""

import hashlib
import random

import numpy as np
import pytest

from tillroll.llm import nearest, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, units string, near string"
NAN, INF = float("nan"), float("inf")


def rows_with(vectors, labels=(None, 1, 2)):
    return [(i * 7, v, labels[i % len(labels)], "clash", "clash", "clash") for i, v in enumerate(vectors)]


def odd_vectors(count, width, seed):
    """Clustered vectors, some of them repeated, and some that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, width))
    vectors = (centres[rng.integers(0, 9, count)] + rng.normal(size=(count, width)) * 0.2).astype("f4").tolist()
    vectors += vectors[:30] + [vectors[3]] * 60
    return vectors + [None, [], [None] * width, [NAN] * width, [INF] * width, [1.0] * (width - 1) + [None]]


def plain_codes(vectors, parts, entries, rounds):
    """The codebooks as defined: every part measured against every entry in every round."""
    whole = np.floor(np.array(vectors, dtype="f8") * 1024).astype("i8").reshape(len(vectors), parts, -1)
    books = [whole[:entries, p].copy() for p in range(parts)]
    for left in range(rounds, -1, -1):
        far = [((whole[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        code = [f.argmin(1) for f in far]
        for p in range(parts if left else 0):
            for e in set(code[p].tolist()):
                mine = whole[code[p] == e, p]
                books[p][e] = mine.sum(0) // len(mine)
    return np.stack(code, 1), sum(f.min(1) for f in far), np.stack(books)


@pytest.mark.parametrize("entries,closest,rounds", [(8, 3, 4), (40, 4, 6), (40, 64, 3), (1, 5, 2)])
def test_codes_equal_a_full_search(spark, entries, closest, rounds):
    rows = rows_with(odd_vectors(500, 12, entries))
    usable = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    code, error, books = plain_codes([r[1] for r in usable], 3, entries, rounds)
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, got_books = vector_codes.learned_codes(table, 3, entries, rounds, closest=closest)
    got = {r.vec_id: (r.label, r.code, r.error) for r in coded.collect()}
    assert got == {r[0]: (r[2], c, e) for r, c, e in zip(usable, code.tolist(), error.tolist())}
    assert np.array_equal(got_books, books)


def test_codes_of_few_wide_or_no_vectors(spark):
    few = [(2, [1e4, -1e4]), (1, [0.5, -0.0001]), (None, [0.5, 3.0]), (3, [1.0]), (1, [0.5, -0.0001])]
    coded, books = vector_codes.learned_codes(spark.createDataFrame([(*r, 1) for r in few], "vec_id long, embedding array<double>, label int"), 2)
    assert books.tolist() == [[[512], [512], [10240000], [512]], [[-1], [-1], [-10240000], [3072]]]
    got = sorted((str(r.vec_id), r.code, r.error) for r in coded.collect())
    assert got == [("1", [0, 0], 0), ("1", [0, 0], 0), ("2", [2, 2], 0), ("None", [0, 3], 0)]
    coded, books = vector_codes.learned_codes(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    assert vector_codes.codebooks_digest(books) == hashlib.sha256().hexdigest()


def test_code_table(spark, odd):
    got = vector_codes.vector_codes_job(spark, odd).collect()
    source = {r.vec_id: r for r in spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").collect()}
    ids = sorted(source)
    code, error, books = plain_codes([source[i].embedding for i in ids], 4, 256, 4)
    by_label = {}
    for i, e in zip(ids, error.tolist()):
        by_label[source[i].label] = by_label.get(source[i].label, 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = {(i, bytes(c).hex(), e, by_label[source[i].label], digest) for i, c, e in zip(ids, code.tolist(), error.tolist())}
    assert len(got) == len(ids) and {tuple(r) for r in got} == want


def plain_nearest(rows, queries, count):
    """Every query against every vector of its length, in plain double precision."""
    usable = [(r[0], np.array(r[1])) for r in rows if r[0] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    found = {}
    for q, vector in usable:
        if q in queries:
            far = [(float(np.sqrt(((vector - v) ** 2).sum())), i) for i, v in usable if i != q and len(v) == len(vector)]
            found[q] = sorted(far)[:count]
    return found


@pytest.mark.parametrize("width,size", [(24, 100), (1500, 10_000)])
def test_nearest_equal_brute_force(spark, monkeypatch, width, size):
    monkeypatch.setattr(nearest, "GATHERED", size)
    monkeypatch.setattr(nearest, "QUERIES", size * 20)
    monkeypatch.setattr(nearest, "CANDIDATES", size * 60)
    monkeypatch.setattr(nearest, "TILE", (37, 91))
    rows = rows_with([*odd_vectors(900 if width < 100 else 150, width, 5), [0.0] * width, [1.0, 2.0], [1.0, 2.5], [3e30] * width])
    rows += [(None, [1.0] * width, 1, "", "", "")]
    table = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA).repartition(6)
    want = plain_nearest(rows, {r[0] for r in rows if r[0] is not None and r[0] % 2 == 0}, 4)
    got = {}
    for r in nearest.nearest(table, table.where("vec_id % 2 = 0"), 4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == {q for q, found in want.items() if found} and len(got) > 50
    for q, found in got.items():
        assert [i for _, i in found] == [i for _, i in want[q]]
        assert np.allclose([s for s, _ in found], [s for s, _ in want[q]], rtol=1e-12)


def test_nearest_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest(none, none).count() == 0
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "", "", ""), (0, [1.0, 3.0], 1, "", "", "")], SCHEMA)
    assert nearest.nearest(one, one).count() == 0
    more = one.union(spark.createDataFrame([(5, [4.0, 6.0], 1, "", "", "")] * 2, SCHEMA))
    assert [tuple(r) for r in nearest.nearest(more, one).orderBy("rank").collect()] == [(0, 1, 5, 5.0), (0, 2, 5, 5.0)]
