"""Vector codes and hard negatives, compared with plain loops over all pairs."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import hard_negatives, vector_codes
from churnlens.llm.cover_tree import CoverTree

SCHEMA = "vec_id long, embedding array<double>, label int, text string"


def _whole(rows):
    """{id: (label, whole numbers)} of the usable rows."""
    return {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}


def _table(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return rows, [(r.vec_id, r.embedding, r.label) for r in rows.collect()]


def _expected_codes(rows, parts=16, entries=64):
    vectors = _whole(rows)
    ids = sorted(vectors)
    width = len(vectors[ids[0]][1]) // parts
    cut = {i: np.array(vectors[i][1]).reshape(parts, width) for i in ids}
    books = np.array([cut[i] for i in ids[:entries]]).transpose(1, 0, 2)

    def nearest(i):
        apart = ((cut[i][:, None] - books) ** 2).sum(axis=2)
        return apart.argmin(axis=1), int(apart.min(axis=1).sum())

    for _ in range(2):
        members = {}
        for i in ids:
            for part, entry in enumerate(nearest(i)[0]):
                members.setdefault((part, entry), []).append(cut[i][part])
        for (part, entry), found in members.items():
            books[part, entry] = np.sum(found, axis=0) // len(found)
    errors, digest = {}, hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = {i: nearest(i) for i in ids}
    for i in ids:
        errors[vectors[i][0]] = errors.get(vectors[i][0], 0) + coded[i][1]
    return {(i, "".join(f"{e:02x}" for e in coded[i][0]), coded[i][1], errors[vectors[i][0]], digest)
            for i in ids}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_codes_equal_a_plain_search(spark, request, folder):
    table, rows = _table(spark, request.getfixturevalue(folder))
    got = vector_codes.compress_vectors(table.repartition(3)).collect()
    assert len(got) == len(_whole(rows)) and {tuple(r) for r in got} == _expected_codes(rows)


def test_codes_of_few_repeated_and_unusable_vectors(spark):
    rows = [(1, [0.5, -0.1], 1, "a"), (1, [0.5, -0.1], 1, "a"), (2, [0.0, 0.3], None, ""), (3, None, 1, None),
            (4, [0.1, None], 1, ""), (5, [float("nan"), 0.0], 1, ""), (6, [0.1], 1, ""), (None, [0.1, 0.2], 1, "")]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.error, r.label_error) for r in got) == [(1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trie_walk_over_several_blocks():
    numbers = np.random.default_rng(3)
    for width, span in ((4, 100), (3, 2), (1, 9)):
        parts = numbers.integers(-span, span, (5000, width)).astype(np.int32)
        entries = parts[:64].astype(np.int64)
        apart = ((parts[:, None].astype(np.int64) - entries) ** 2).sum(axis=2)
        nearest, distances = vector_codes.nearest_entries(parts, entries)
        assert (nearest == apart.argmin(axis=1)).all() and (distances == apart.min(axis=1)).all()


def _expected_negatives(rows, anchors, positives=5, negatives=3):
    usable = {i: v for i, v in _whole(rows).items() if v[0] is not None}
    found = set()
    for a in (i for i in usable if anchors(i)):
        label, vector = usable[a]
        scores = sorted((-int(np.dot(vector, v)), i, other == label) for i, (other, v) in usable.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2]][:positives]:
            inside = [(i, -s) for s, i, same in scores if not same and 50 * -ps <= 100 * -s <= 95 * -ps]
            found |= {(a, p, rank, i, -ps, s) for rank, (i, s) in enumerate(inside[:negatives], 1)}
    return found


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_negatives_equal_a_plain_search(spark, request, folder):
    table, rows = _table(spark, request.getfixturevalue(folder))
    got = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0).collect()
    expected = _expected_negatives(rows, lambda i: i % 10 == 0)
    assert len(got) == len(expected) > 100 and {tuple(r) for r in got} == expected


def test_negatives_with_ties_few_rows_and_none(spark):
    numbers = random.Random(4)
    # Short vectors of few values, so that many products are equal, and a group of exact copies.
    rows = [(i, [1.0, 0.5] if i % 3 == 0 else [numbers.randint(0, 3) / 4, numbers.randint(0, 3) / 4], i % 2, "")
            for i in range(300)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 20).collect()
    assert {tuple(r) for r in got} == _expected_negatives([r[:3] for r in rows], lambda i: i < 20)
    for few in ([], rows[:1], [(1, [1.0], None, ""), (2, None, 1, "")]):
        assert not hard_negatives.mine_hard_negatives(spark.createDataFrame(few, SCHEMA), F.lit(True)).collect()


def test_tree_gathers_copies_and_finds_all():
    numbers = np.random.default_rng(5)
    vectors = np.concatenate([numbers.integers(-60, 60, (2000, 8)),
                              50 + numbers.integers(0, 3, (2000, 8))]).astype(np.int32)
    ids, labels = numbers.permutation(4000), numbers.integers(0, 2, 4000)
    tree = CoverTree(ids, labels, vectors)
    assert tree.root.children
    none = np.full((40, 1), np.inf)
    query, _, other, product = tree.search(vectors[::100], labels[::100], ids[::100], False, -none, none, 4)
    products = vectors[::100].astype(np.int64) @ vectors.T.astype(np.int64)
    for k in range(40):
        best = sorted((-products[k, j], ids[j]) for j in range(4000) if labels[j] != labels[100 * k])[:4]
        assert [(-p, i) for p, i in zip(product[query == k], other[query == k])] == best
