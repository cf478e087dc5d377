"""Connected components against a union-find on random made-up graphs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


edges_strategy = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)).filter(lambda e: e[0] != e[1]),
                          min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(edges_strategy)
def test_components_match_union_find(spark, edges):
    names = [(f"v{a:03d}", f"v{b:03d}") for a, b in edges]
    df = spark.createDataFrame(names, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(names)


def test_long_chain(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    df = spark.createDataFrame(chain[::-1], "src string, dst string")
    got = connected_components(df).collect()
    assert {r["component"] for r in got} == {"v000"} and len(got) == 61
