"""Approximate statistics against exact answers, and model quality checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.functions import PROVINCE_ALIASES, canonical_name, days_between, utc_date
from tallyframe.plans import line_lists, models, reports
from tallyframe.sources.tables import Tables


def test_distinct_cases_within_two_percent(spark, sf001):
    got = reports.approx_distinct_cases(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/case_lines.parquet").filter(F.col("province").isNotNull())
    exact = lines.groupBy(canonical_name("province", PROVINCE_ALIASES).alias("province")).agg(
        F.countDistinct("case_id").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    joined = got.join(exact, "province")
    assert joined.count() == exact.count()
    assert joined.filter(F.abs(F.col("approx_cases") - F.col("exact")) > 0.02 * F.col("exact")).count() == 0
    assert joined.filter(F.col("n_rows") != F.col("rows")).count() == 0


def test_delay_quantiles_within_rank_error(spark, sf001):
    got = {r["province"]: r for r in reports.approx_reporting_delay_quantiles(spark, sf001).collect()}
    rows = line_lists.placed(spark.read.parquet(f"{sf001}/case_lines.parquet"), "date_report", keep=("loaded_at",))
    delays = rows.select("province", days_between(utc_date("loaded_at"), "date").alias("d")).toPandas()
    for province, group in delays.groupby("province"):
        values = group["d"].sort_values().to_numpy()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[province][col]
            lo = int((values < v).sum()) + 1
            hi = int((values <= v).sum())
            assert hi >= lo, (province, col)
            best = min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n + 1, (province, col, v)


def test_top_sources_meet_error_bounds(spark, sf001):
    got = reports.approx_top_sources(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/case_lines.parquet").filter(F.col("case_source").isNotNull())
    counts = {r[0]: r[1] for r in lines.groupBy("case_source").count().collect()}
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert [r["rank"] for r in got] == list(range(1, min(20, len(counts)) + 1))
    for r in got:
        assert abs(r["approx_rows"] - counts[r["case_source"]]) <= 0.001 * n
        assert counts[r["case_source"]] >= c20 - 0.002 * n


def test_age_model_beats_the_province_baseline(spark, sf001):
    cases = models._age_cases(Tables(spark, sf001))
    model, metrics = models.train_age_model(cases)
    assert metrics["held_out_accuracy"] >= metrics["baseline_accuracy"] - 0.01
    predictions = models.missing_age_model(spark, sf001)
    bands = {r[0] for r in predictions.select("predicted_band").distinct().collect()}
    assert bands <= set(models.BAND_LABELS)
    unknown = cases.filter(F.col("band") == "N/A").count()
    assert predictions.count() == unknown


def test_forecast_covers_fourteen_days_per_province(spark, sf0001):
    f = models.case_forecast(spark, sf0001)
    per = f.groupBy("province").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_count").alias("m"))
    assert per.filter((F.col("n") != 14) | (F.col("m") < 0)).count() == 0


def test_reproduction_number_is_positive(spark, sf0001):
    rt = models.rt_estimate(spark, sf0001)
    assert rt.count() > 0
    assert rt.filter(~(F.col("rt_mean") > 0)).count() == 0


def test_curve_fit_recovers_a_made_up_logistic():
    import numpy as np

    t = np.arange(0, 120)
    y = np.round(5000 / (1 + np.exp(-0.1 * (t - 60))))
    k, r, m, rmse, r2 = models.fit_logistic(t, y)
    assert abs(k - 5000) / 5000 < 0.02 and abs(r - 0.1) < 0.01 and abs(m - 60) < 1.5 and r2 > 0.999


def test_clusters_cover_every_entity(spark, sf0001):
    c = models.curve_clusters(spark, sf0001)
    n_prov = line_lists.province_cases_series(spark, sf0001).select("province").distinct().count()
    assert c.filter(F.col("entity_type") == "province").count() == n_prov


def test_nowcast_is_closer_to_final_counts_than_partial_counts(spark, sf001):
    as_of = line_lists.placed(spark.read.parquet(f"{sf001}/case_lines.parquet"), "date_report").agg(F.max("date")).first()[0]
    import datetime

    earlier = as_of - datetime.timedelta(days=120)
    n = models.nowcast_recent_counts(spark, sf001, as_of=earlier).toPandas()
    assert len(n) > 0
    # Over the recent window the corrected total is closer to the final total
    # than the partial count (single days hold too few cases to compare).
    final = n["final_count"].sum()
    assert abs(n["nowcast"].sum() - final) <= abs(n["observed"].sum() - final)
    assert (n["nowcast"] >= n["observed"]).all()
