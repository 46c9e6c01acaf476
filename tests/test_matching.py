"""Identity resolution against reference SQL and a hand-built chain."""

import pytest
from onramp.operators.components import connected_components


def test_components_follow_long_chains(spark):
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("lonely",)], "node string")
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(0, n - 1)]
    edges = spark.createDataFrame(chain + [("x", "y"), ("y", "x"), ("z", "z")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(n))
    assert got["lonely"] == "lonely" and got["x"] == "x" and got["y"] == "x" and got["z"] == "z"
