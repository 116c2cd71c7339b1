"""Lexical search, shuffled shards and hard negatives against brute force, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stilecount.llm import hard_negatives, lexical_search, sharding

WORDS = "alpha beta gamma delta river stone window paper Cloud Engine música garden silver forest 漢字 b2 lamp".split()


def table(df):
    return sorted(map(tuple, df.collect()), key=repr)


def prose(pick: random.Random, n: int) -> str:
    return "".join(pick.choice(WORDS[: pick.randint(3, len(WORDS))]) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))


def ranked(docs, items, best):
    """(item, rank, key, score) by scoring every text for every item."""
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    held = [(key, Counter(find(text))) for key, text in docs]
    held = [(key, c) for key, c in held if c]
    texts, length = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in held:
            size = 10 + 90 * sum(c.values()) * texts // length
            weigh = lambda t: math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in set(find(text)) if t in c), key))
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(x for x in scores if x[0] and x[1] is not None)[:best])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("bucket, block", [(2048, 1024), (7, 3)])
def test_search_equals_scoring_every_text(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    pick = random.Random(4)
    docs = [(i, prose(pick, pick.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " ,\n"), (303, docs[5][1]), (304, docs[5][1]), (305, prose(pick, 20000)), (None, docs[5][1])]
    items = [(i, prose(pick, 12)) for i in range(9)] + [(9, docs[5][1]), (10, None), (11, "unheard"), (12, "lamp LAMP")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    assert table(lexical_search.search(*frames)) == ranked(docs, items, 10)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == lexical_search.search(docs, items.limit(0)).count() == 0


def test_shards_hold_every_row_once_in_a_new_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 4000)
    pick = random.Random(5)
    rows = [(i, prose(pick, pick.randint(0, 40)), i % 3, "x") for i in range(1003)] + [(7, None, 1, None), (None, "", 2, None), (5, "same", 1, "y"), (5, "same", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string").repartition(4)
    found = sharding.shuffled_shards(docs, 8).collect()
    assert sorted((tuple(r["row"]) for r in found), key=repr) == sorted(rows, key=repr)
    places = sorted((r["shard"], r["slot"]) for r in found)
    counts = Counter(s for s, _ in places)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert places == [(s, i) for s in range(8) for i in range(counts[s])]
    order = [r["row"]["doc_id"] or 0 for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    assert table(sharding.shuffled_shards(docs, 8)) == sorted(map(tuple, found), key=repr)
    assert table(sharding.shuffled_shards(docs, 8, seed=2)) != sorted(map(tuple, found), key=repr)
    assert sharding.shuffled_shards(docs.limit(0), 8).count() == 0
    assert sharding.shuffled_shards(docs.limit(3), 8).count() == 3


def mined(rows, anchors):
    """Every anchor's negatives, by scoring all rows."""
    kept = {}
    for key, vector, label in rows:
        if key is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            kept[key] = min(kept.get(key, row), row)
    out = []
    for key in filter(anchors, kept):
        label, own = kept[key]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, g) for k, (g, v) in kept.items() if k != key and len(v) == len(own))
        for best, positive, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and 80 * -best <= 100 * -x[0] <= 100 * -best]
            out += [(key, positive, i + 1, k, -best, -s) for i, (s, k, _) in enumerate(inside[:5])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("size, chunk", [(64, 4096), (5, 20)])
def test_negatives_equal_scoring_every_row(spark, monkeypatch, size, chunk):
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(hard_negatives, "REQUEST_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "GROUPS", 4)
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((6, size))
    vectors = centres[draw.integers(0, 6, 400)] + draw.standard_normal((400, size)) * 0.7
    rows = [(i, [float(np.float32(x)) for x in v], int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(400 + i, rows[20][1], i % 4) for i in range(60)]
    rows += [(500, None, 1), (510, rows[3][1], None), (520, [float("nan")] * size, 1), (530, [None] * size, 1), (540, [float("inf")] * size, 2),
             (550, [], 1), (560, [1.0, 2.0], 1), (561, [1.0, 2.0], 1), (562, [0.9, 2.0], 2), (None, rows[3][1], 1), rows[10], (20, rows[9][1], 3), (570, [0.0] * size, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = table(hard_negatives.mine(frame, "vec_id % 10 = 0"))
    assert len(found) > 300 and found == mined(rows, lambda key: key % 10 == 0)
    assert hard_negatives.mine(frame.limit(0), "true").count() == 0


def test_intervals_hold_the_exact_scores():
    draw = np.random.default_rng(1)
    for size in (3, 64, 100):
        anchors, rows = np.floor(draw.standard_normal((20, size)) * 90), np.floor(draw.standard_normal((300, size)) * 40)
        low, high = hard_negatives.intervals(anchors, hard_negatives.encode(rows))
        exact = anchors @ rows.T
        assert (low <= exact).all() and (exact <= high).all()
        assert (high - low).mean() < 0.6 * np.linalg.norm(anchors, axis=1).mean() * np.linalg.norm(rows, axis=1).mean()
