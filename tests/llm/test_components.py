"""Links between more rows than may be shipped to every executor."""

from __future__ import annotations

from ballotlake.llm import components, tables


def test_long_lists_of_links_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 10)
    links = tables.stored(spark.range(1, 41).selectExpr("id as a", "id - 1 as b"), "links")
    for step in (components._large_star, components._small_star):
        for count, shipped in ((10, True), (40, False)):
            plan = step(links, count)._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan) == shipped
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(41)}
