"""Hard negatives compared with all products."""

import numpy as np

from ratelens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "label int, embedding array<double>, vec_id long, rank string"  # rank clashes with a column of the result on purpose


def brute(rows, anchors, positives=5, negatives=3):
    rows = {i: (label, np.array(v)) for label, v, i, _ in rows if None not in (label, v, i) and None not in v and np.isfinite(v).all()}
    found = set()
    for a in anchors & set(rows):
        label, anchor = rows[a]
        near = sorted((-int(v @ anchor), i) for i, (own, v) in rows.items() if own == label and i != a)[:positives]
        far = sorted((-int(v @ anchor), i) for i, (own, v) in rows.items() if own != label)
        for score, positive in near:
            fits = [(s, i) for s, i in far if 50 * -score <= 100 * -s <= 95 * -score][:negatives]
            found |= {(a, positive, rank, i, float(-score), float(-s)) for rank, (s, i) in enumerate(fits, 1)}
    return found


def mine(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    result = mine_hard_negatives(table, table.where("vec_id % 4 = 0"), **options).collect()
    assert len(result) == len(set(result))
    return set(map(tuple, result))


def test_every_negative_of_every_positive_is_found(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 8)) * 40
    points = np.floor(centers[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * 12)
    rows = [(int(rng.integers(0, 4)), p, i, "") for i, p in enumerate(points.tolist())]
    rows += [(1, rows[8][1], i, "") for i in range(400, 460)] + [(2, rows[8][1], i, "") for i in range(460, 500)]  # copies tie
    rows += [(None, [1.0] * 8, 800, ""), (1, None, 804, ""), (1, [None] + [1.0] * 7, 808, ""), (1, [float("nan")] * 8, 812, ""),
             (1, [float("inf")] * 8, 816, ""), (1, [99.0] * 8, None, ""), (3, [0.0] * 8, 820, "")] + rows[:40]
    expected = brute(rows, {i for _, _, i, _ in rows if i is not None and i % 4 == 0})
    assert len(expected) > 500
    assert mine(spark, rows) == expected == mine(spark, rows, indexed=50, at_once=40)


def test_small_tables(spark):
    assert mine(spark, []) == set()
    assert mine(spark, [(1, [], 0, ""), (2, [], 1, "")]) == set()
    assert mine(spark, [(1, [2.0], 0, ""), (1, [3.0, 1.0], 1, ""), (2, [2.0, 9.0], 2, "")]) == {(0, 1, 1, 2, 6.0, 4.0)}
