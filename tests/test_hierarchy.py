import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larkspur.operators import hierarchy
from larkspur.operators.hierarchy import leaf_quantities, lookup_costs, part_costs, where_used
from larkspur.plans.parts import reprice_parts
from larkspur.sources.store import TableStore


def _frames(spark, parts, edges):
    p = spark.createDataFrame(parts, "id string, cost long")
    e = spark.createDataFrame(edges, "pid string, spid string, number long")
    return p, e


WHEEL_PARTS = [("root", 100), ("wheel", 50), ("engine", 200), ("tyre", 20)]
WHEEL_EDGES = [("root", "engine", 1), ("root", "wheel", 4), ("wheel", "tyre", 1)]


def test_worked_example_costs_and_heights(spark):
    got = {r.id: (r.height, r.cost) for r in part_costs(*_frames(spark, WHEEL_PARTS, WHEEL_EDGES))
           .collect()}
    assert got == {"tyre": (1, 20), "engine": (1, 200), "wheel": (2, 70), "root": (3, 580)}
    more = WHEEL_EDGES + [("engine", "tyre", 2)]
    got = {r.id: r.cost for r in part_costs(*_frames(spark, WHEEL_PARTS, more)).collect()}
    assert got["engine"] == 240 and got["root"] == 620


def test_cycles_unknown_children_nulls_and_repeated_edges(spark):
    parts = [("a", 1), ("b", 1), ("c", 1), ("top", 5), ("n", None), ("m", 3), ("r", 2)]
    edges = [("a", "b", 1), ("b", "a", 1), ("top", "a", 1),  # cycle with an assembly above
             ("c", "ghost", 2),                              # child missing from the parts
             ("m", "n", 1),                                  # child with unknown cost
             ("r", "c", None),                               # unknown number
             ("top", "m", 1), ("top", "m", 1)]               # repeated edge
    got = {r.id: (r.height, r.cost) for r in part_costs(*_frames(spark, parts, edges)).collect()}
    assert got["a"] == (100, None) and got["b"] == (100, None) and got["top"] == (100, None)
    assert got["c"] == (2, None)
    assert got["m"] == (2, None) and got["n"] == (1, None)
    assert got["r"] == (3, None)


def test_height_cap(spark):
    chain = [(f"p{i}", 1) for i in range(120)]
    edges = [(f"p{i}", f"p{i + 1}", 1) for i in range(119)]
    got = {r.id: (r.height, r.cost) for r in part_costs(*_frames(spark, chain, edges)).collect()}
    assert got["p119"] == (1, 1) and got["p21"] == (99, 99)
    assert got["p20"] == (100, None) and got["p0"] == (100, None)


def test_lookup_flags_unknown_ids(spark):
    costs = part_costs(*_frames(spark, WHEEL_PARTS, WHEEL_EDGES))
    req = spark.createDataFrame([("wheel",), ("wheel",), ("Wheel",), ("nope",)], "id string")
    got = {r.id: (r.cost, r.found) for r in lookup_costs(req, costs).collect()}
    assert got == {"wheel": (70, True), "Wheel": (None, False), "nope": (None, False)}


def _model(parts, edges):
    """Brute force over the edge graph: heights, costs and leaf quantities by recursion."""
    own = dict(parts)
    kids = {}
    for p, s, n in edges:
        if p in own:
            kids.setdefault(p, []).append((s, n))

    def height(x, seen):
        if x not in own or x not in kids:
            return 1
        if x in seen:
            return None
        hs = [height(s, seen | {x}) for s, _ in kids[x]]
        return None if None in hs else 1 + max(hs)

    def cost(x):
        if x not in own:
            return None
        total = own[x]
        for s, n in kids.get(x, []):
            c = cost(s)
            if total is None or n is None or c is None:
                total = None
            else:
                total += n * c
        return total

    out = {}
    for x in own:
        h = height(x, frozenset())
        out[x] = (100, None) if h is None or h >= 100 else (h, cost(x))
    return out


def _where_used(edges):
    kids = {}
    for p, s, n in edges:
        kids.setdefault(p, []).append((s, n))

    def reaches_cycle(x, seen):
        if x in seen:
            return True
        return any(reaches_cycle(s, seen | {x}) for s, _ in kids.get(x, []))

    out = {}

    def walk(top, x, q, bad):
        for s, n in kids.get(x, []):
            nq, nbad = (q * n if n is not None else 0), bad or n is None
            tq, tb = out.get((s, top), (0, False))
            out[(s, top)] = (tq + nq, tb or nbad)
            walk(top, s, nq, nbad)

    for a in kids:
        if not reaches_cycle(a, frozenset()):
            walk(a, a, 1, False)
    return {k: (None if b else q) for k, (q, b) in out.items()}


def _quantities(edges):
    parents = {p for p, _, _ in edges}
    children = {s for _, s, _ in edges}
    kids = {}
    for p, s, n in edges:
        kids.setdefault(p, []).append((s, n))

    def reaches_cycle(x, seen):
        if x in seen:
            return True
        return any(reaches_cycle(s, seen | {x}) for s, _ in kids.get(x, []))

    out = {}

    def walk(root, x, q, bad):
        for s, n in kids.get(x, []):
            nq, nbad = (q * n if n is not None else 0), bad or n is None
            if s not in parents:
                tq, tb = out.get((root, s), (0, False))
                out[(root, s)] = (tq + nq, tb or nbad)
            else:
                walk(root, s, nq, nbad)

    for r in parents - children:
        if not reaches_cycle(r, frozenset()):
            walk(r, r, 1, False)
    return {k: (None if b else q) for k, (q, b) in out.items()}


dag_edges = st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7),
                               st.one_of(st.none(), st.integers(1, 3))), max_size=14)


@settings(max_examples=8, deadline=None)
@given(dag_edges, st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=7, max_size=7))
def test_costs_and_quantities_match_a_brute_force_model(spark, raw_edges, costs):
    names = [f"x{i}" for i in range(8)]
    parts = [(names[i], costs[i]) for i in range(7)]          # x7 is never a part
    edges = [(names[a], names[b], n) for a, b, n in raw_edges]
    got = {r.id: (r.height, r.cost) for r in part_costs(*_frames(spark, parts, edges)).collect()}
    assert got == _model(parts, edges)
    if edges:
        e = spark.createDataFrame(edges, "pid string, spid string, number long")
        q = {(r.root_id, r.leaf_id): r.quantity for r in leaf_quantities(e).collect()}
        assert q == _quantities(edges)
        used = {(r.part_id, r.assembly_id): r.quantity for r in where_used(e).collect()}
        assert used == _where_used(edges)


@pytest.mark.parametrize("few_edges", [0, 1000])
def test_new_prices_change_the_assemblies_above(spark, scratch, monkeypatch, few_edges):
    monkeypatch.setattr(hierarchy, "FEW_EDGES", few_edges)
    parts = WHEEL_PARTS + [("bell", None), ("bike", 10), ("lamp", 5), ("loop", 1)]
    edges = WHEEL_EDGES + [("bike", "bell", 2), ("loop", "loop", 1), ("loop", "tyre", 1)]
    prices = spark.createDataFrame(
        [("tyre", 30), ("tyre", 25), ("bell", 3), ("lamp", None), ("engine", 200), ("ghost", 1)], "id string, cost long")
    store = TableStore(spark, scratch)
    changes = {tuple(r) for r in reprice_parts(store, *_frames(spark, parts, edges), prices).collect()}
    assert changes == {("tyre", 20, 30), ("wheel", 70, 80), ("root", 580, 620), ("bell", None, 3), ("bike", None, 16),
                       ("lamp", 5, None)}
    assert {r.id: r.found for r in store.read("price_requests").collect()} == {
        "tyre": True, "bell": True, "lamp": True, "engine": True, "ghost": False}
    stored = store.read("bom_parts")
    assert stored.columns == ["id", "cost"] and {tuple(r) for r in stored.collect()} == {
        *parts, ("tyre", 30), ("bell", 3), ("lamp", None)} - {("tyre", 20), ("bell", None), ("lamp", 5)}
    costs = {tuple(r) for r in store.read("part_costs").collect()}
    assert costs == {tuple(r) for r in part_costs(stored, _frames(spark, parts, edges)[1]).collect()}
