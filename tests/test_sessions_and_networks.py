"""Sessions, previous events, overlaps, routes, contractions and tensor patterns against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.contraction import contract
from tessera.operators.patterns import dominant_patterns
from tessera.operators.routes import best_routes
from tessera.streaming.sessions import stream_user_sessions
from tessera_testing import data_root, duck, same_rows

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


@pytest.fixture(scope="module")
def events(spark):
    """One user has a third of all events; many fall together, and some sessions last for days."""
    rng = np.random.default_rng(5)
    start = dt.datetime(2024, 2, 28, 22)
    rows = []
    for k in range(600):
        user = 1 if k % 3 == 0 else int(rng.integers(2, 9))
        ts = start + dt.timedelta(minutes=int(rng.integers(0, 300 if k % 2 else 8000)))
        rows.append((int(rng.integers(0, 500)), ts, user, str(rng.choice(["a", "b", "B", "b "], p=[0.7, 0.1, 0.1, 0.1]))))
    rows += [(900, start, None, "a"), (901, None, 1, "a"), (902, start, 1, None), rows[0], rows[0]]
    return spark.createDataFrame(rows, EVENTS)


def _duck_events(events, sql):
    import duckdb

    con = duckdb.connect()
    con.register("rows", events.toPandas())
    con.execute("CREATE VIEW events AS SELECT * FROM rows")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("widest", [False, True])
def test_routes_equal_dijkstra(spark, widest):
    rng = np.random.default_rng(2)
    cells = {(int(o), int(i), int(j)): float(v) for o, i, j, v in zip(*rng.integers(0, (2, 40, 40), (150, 3)).T, rng.integers(1, 9, 150))}
    links = spark.createDataFrame([(*k, v) for k, v in cells.items()], "operand_id long, i long, j long, v double")
    first = float("inf") if widest else 0.0
    starts = spark.createDataFrame([(o, 0, first) for o in (0, 1, 2)], "operand_id long, idx long, value double")
    extend = (lambda a, b: F.least(a, b)) if widest else (lambda a, b: a + b)
    found = {(r.operand_id, r.idx): r for r in best_routes(links, starts, extend, largest=widest).collect()}
    out = defaultdict(list)
    for (o, i, j), v in cells.items():
        out[o, i].append((j, v))
    sign, step = (-1, min) if widest else (1, lambda a, b: a + b)
    want = {}
    for o in (0, 1, 2):
        heap = [(sign * first, 0)]
        while heap:
            rank, i = heapq.heappop(heap)
            if (o, i) not in want:
                want[o, i] = sign * rank
                for j, v in out[o, i]:
                    heapq.heappush(heap, (sign * step(sign * rank, v), j))
    assert {k: r.value for k, r in found.items()} == want
    for (o, idx), r in found.items():
        assert r.via is None and idx == 0 or step(found[o, r.via].value, cells[o, r.via, idx]) == r.value


def test_contraction_equals_einsum(spark):
    rng = np.random.default_rng(4)
    dense = {axes: rng.integers(0, 3, [5] * len(axes)).astype(float) for axes in ("abc", "bd", "cde", "e", "a")}
    tensors = []
    for axes, values in dense.items():
        rows = [(*map(int, at), float(v)) for at, v in np.ndenumerate(values) for at in [at] if v]
        rows += [(None, *[0] * (len(axes) - 1), 1.0)]
        tensors.append(spark.createDataFrame(rows, ", ".join(f"{a} int" for a in axes) + ", v double"))
    want = np.einsum("abc,bd,cde,e,a->ad", *dense.values())
    got = {(r.d, r.a): r.v for r in contract(tensors, ["d", "a"]).collect()}
    assert got == {(d, a): v for (a, d), v in np.ndenumerate(want) if v}


def test_tensor_pattern_of_a_product_and_of_nothing(spark):
    """A tensor that is a product of weights gives these back; one whose values cancel stops at strength 0."""
    a, b, c = np.array([3.0, 4.0]), np.array([1.0, 2.0, 2.0]), np.array([5.0, 12.0])
    rows = [(1, [i, j, k], float(a[i] * b[j] * c[k])) for i in range(2) for j in range(3) for k in range(2)]
    rows += [(2, [0, 0, 0, 7], 1.0), (2, [0, 0, 0, 8], -1.0), (3, [-5, 0, 9], -2.0)]
    found = dominant_patterns(spark.createDataFrame(rows, "operand_id long, coords array<long>, v double")).collect()
    weights = {(r.operand_id, r.axis, r.idx): r.weight for r in found}
    strength = {r.operand_id: r.strength for r in found}
    assert strength[1] == pytest.approx(5 * 3 * 13) and strength[2] == 0 and strength[3] == pytest.approx(2)
    for axis, values in enumerate((a, b, c)):
        for k, value in enumerate(values):
            assert weights[1, axis, k] == pytest.approx(value / np.linalg.norm(values))
    assert all(w == 0 for (operand, *_), w in weights.items() if operand == 2) and len(weights) == 7 + 5 + 3
    assert dominant_patterns(spark.createDataFrame([], "operand_id long, coords array<long>, v double")).count() == 0
