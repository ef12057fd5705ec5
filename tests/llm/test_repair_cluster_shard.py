"""Conversation repair, centroid clustering and sharding against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from crmflow.llm import turn_repair
from crmflow.llm.cell_clustering import cluster_vectors
from crmflow.llm.shard_balance import schedule, shard_documents

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def sound(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return not roles or bool(pairs) and pairs == "ua" * (len(pairs) // 2)


def cheapest_by_trial(turns: str) -> tuple[int, str]:
    """Try all edits of a few turns, with up to two inserted ones."""
    best = (math.inf, "")
    for edits in itertools.product("DKR", repeat=len(turns)):
        for inserted in range(3):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserted):
                letters = "".join("I" * places.count(i) + e for i, e in enumerate([*edits, ""]))
                options, cost, left = [""], 0, iter(turns)
                for letter in letters:
                    turn = "" if letter == "I" else next(left)
                    cost += COSTS[letter] + (5 if turn.isupper() and letter != "D" else 0)
                    if turn == "-" and letter != "D":
                        cost = math.inf
                    choice = {"D": "", "K": turn.lower()}.get(letter)
                    options = [o + c for o in options for c in ("ua" if choice is None else [choice])]
                if any(map(sound, options)):
                    best = min(best, (cost, letters))
    return best


def test_search_finds_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(150):
        turns = "".join(rng.choice("suaxUA-") for _ in range(rng.randrange(5)))
        ways = [turn_repair.cheapest(turns, turn_repair.START, goal) for goal in turn_repair.SOUND]
        assert min(w for w in ways if w) == cheapest_by_trial(turns), turns


@pytest.mark.parametrize("segment", [2, 512])
def test_repair_of_odd_conversations(spark, monkeypatch, segment):
    monkeypatch.setattr(turn_repair, "SEGMENT", segment)
    # Made up for the test: turns with every fault.
    turns = spark.createDataFrame([
        (1, 0, "user", "Hi.", True, 9), (1, 1, "assistant", "Hello!", True, 9), (1, 1, "assistant", "Hello!", True, 9),
        (1, 4, "assistant", "and the", True, 9), (1, 5, "user", "More?", True, 9),
        (2, 0, None, None, True, 9), (2, None, "system", "Be kind.", True, 9), (2, 3, "user", "A?", True, 9), (2, 4, "user", "B.", True, 9),
        (None, None, "user", "C?", True, 9), (3, 7, "user", "gone", False, 9), (2**60 + 1, 1, "user", "D?", True, 9),
    ], "conv_id long, turn int, role string, text string, there boolean, position int")
    report, repaired = turn_repair.repair_conversations(turns, F.col("there"))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 1, 1, 2, 6, "KKDDD"), 2: (2, 1, 0, 0, 3, 3, "KDKR"),
        None: (0, 0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 0, ""), 2**60 + 1: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "system", "Be kind."), (2, 1, "user", "A?"), (2, 2, "assistant", "B."),
    ]


def test_clusters_equal_plain_ones(spark):
    rng = random.Random(2)
    kept = [(i % 90, [float(rng.choice([-0.3, 0.2]) + rng.gauss(0, 0.05)) for _ in range(4)]) for i in range(100)]
    odd = [(200, None), (201, [0.1] * 3), (202, [0.1, None, 0.1, 0.1]), (203, [math.nan] * 4), (204, [math.inf] * 4), (205, [1e30] * 4), (206, [])]
    rows = spark.createDataFrame([(i, e, 7) for i, e in kept + odd], "vec_id long, embedding array<double>, cluster int")
    v = [[math.floor(1024 * x) for x in e] for _, e in kept]
    first = sorted(zip((hashlib.sha256(f"5:{i}".encode()).hexdigest() for i, _ in kept), v))[:3]
    centroids = [c for _, c in first]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda x: min(range(3), key=lambda c: (far(x, centroids[c]), c))
    for _ in range(4):
        members = [[x for x in v if near(x) == c] for c in range(3)]
        centroids = [[sum(d) // len(m) for d in zip(*m)] if m else c for m, c in zip(members, centroids)]
    want = sorted((i, near(x), far(x, centroids[near(x)])) for (i, _), x in zip(kept, v))
    found = cluster_vectors(rows, k=3, rounds=4, dims=4, seed=5).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == want
    assert {r.inertia for r in found} == {sum(d for *_, d in want)}
    for r in found:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
    assert cluster_vectors(rows.limit(0), k=3, rounds=4, dims=4).count() == 0


def test_largest_groups_go_first():
    assert schedule([3, 9, 4, 4, 1], 2) == [1, 0, 1, 1, 0]


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = ["copy"] * 200 + [None, "", "ü" * 10_000] + [f"text {i} " * (i % 50) for i in range(600)]
    rows = [(None if i == 5 else i // 2 if i < 9 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    found = shard_documents(docs, 4).collect()
    sizes = lambda t: len((t or "").encode()) + 8
    want = sorted((i is None, i or 0, sizes(t), zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in found) == want
    places: dict[int, list] = {}
    groups: dict[int, set] = {}
    for r in found:
        places.setdefault(r.shard, []).append(r)
        groups.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(sorted(r.slot for r in p) == list(range(len(p))) for p in places.values())
    assert all(len(g) == 1 for g in groups.values())
    loads = [sum(r.size for r in p) for p in places.values()]
    assert len(loads) == 4 and max(loads) - min(loads) < 100
    assert shard_documents(docs.limit(0), 4).count() == 0
