"""Physical plans: native expressions, partial aggregation, pruned scans,
partitioned windows and broadcast population joins."""

from __future__ import annotations

import re

from tallyframe.plans import feeds, line_lists, population, world
from tallyframe.sources.tables import Tables


def _final_plan(df) -> str:
    df.collect()  # adaptive execution settles the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_province_series_plan(spark, sf001):
    plan = _final_plan(line_lists.province_cases(Tables(spark, sf001)).series)
    series_part = plan.split("BroadcastExchange")[0]
    assert "ArrowEvalPython" not in series_part and "BatchEvalPython" not in series_part
    assert "partial_count" in plan
    assert "BroadcastHashJoin" in plan
    # The case scan reads only the two columns the series needs.
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df_explain(line_lists.province_cases(Tables(spark, sf001)).series))
    assert "date_report:string,province:string" in scans
    # Every window is partitioned by the entity.
    assert not re.search(r"Window \[.*\], \[\], ", plan)


def df_explain(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()


def test_world_series_avoids_a_wide_expand(spark, sf001):
    t = Tables(spark, sf001)
    wide = t.world_confirmed
    plan = _final_plan(world.world_series(wide, population.build_country_population(spark, t.population_pages)).series)
    assert "Expand" not in plan
    assert "posexplode" in plan
    assert "partial_sum" in plan


def test_feed_series_picks_latest_values_with_partial_aggregation(spark, sf001):
    plan = _final_plan(feeds.metric_series(Tables(spark, sf001), "recovered").series)
    assert "partial_max_by" in plan
    assert "ArrowEvalPython" not in plan.split("BroadcastExchange")[0]
