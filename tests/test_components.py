"""Connected components: few rounds on long paths, right labels on odd graphs."""

from __future__ import annotations

from parcelflow.operators import components


def test_long_path_in_an_unlucky_order_takes_few_rounds(spark, monkeypatch):
    rounds = []
    one_round = components.star_round
    monkeypatch.setattr(components, "star_round", lambda edges: rounds.append(1) or one_round(edges))
    order = [1, *range(1000, 1, -1)]
    edges = spark.createDataFrame([*zip(order, order[1:])], "src long, dst long")
    found = {r.node: r.label for r in components.connected_components(edges).collect()}
    assert found == dict.fromkeys(order, 1)
    assert len(rounds) <= 15


def test_loops_nulls_repeats_and_a_hub(spark):
    edges = [(5, 5), (None, 3), (7, 8), (8, 7), (7, 8), *((100, k) for k in range(20, 60)), (59, 10)]
    found = {r.node: r.label for r in components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {7: 7, 8: 7, 10: 10, 100: 10} | dict.fromkeys(range(20, 60), 10)
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
