"""Models over the curated line list and the daily series.

Everything that grows with the data is an aggregate or a window: the age
model is a set of frequency tables (group-by counts) with back-off, the
forecast and the reproduction number are window sums over each province's
daily calendar, clustering uses Spark ML's distributed k-means. Only the
growth-curve fit runs Python per group, and a group is one province's daily
series, bounded by the number of days, not by the number of cases.
"""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.bands import BAND_LABELS, NOT_AVAILABLE, age_band
from tallyframe.functions.dates import days_between, utc_date
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.operators.series import daily_counts
from tallyframe.plans import line_lists, world
from tallyframe.plans.curation import CASE_COLUMNS, latest_versions
from tallyframe.plans.line_lists import CASE_DATE, placed
from tallyframe.plans.reported import staged
from tallyframe.session import scratch_dir
from tallyframe.sources.tables import Tables

# ---------------------------------------------------------------- age model

# Feature sets from most to least specific; a case is predicted from the most
# specific set whose group has enough training cases.
AGE_FEATURE_LEVELS: list[list[str]] = [
    ["province", "health_region", "sex", "locally_acquired", "travel_yn"],
    ["province", "health_region", "sex"],
    ["province", "sex"],
    ["province"],
]
HOLDOUT_MOD = 10


def _age_cases(t: Tables) -> DataFrame:
    used = ["province", "health_region", "sex", "locally_acquired", "travel_yn", "age"]
    latest = latest_versions(t.case_lines, "case_id", used)
    return latest.select(
        "case_id",
        canonical_name("province", PROVINCE_ALIASES).alias("province"),
        F.coalesce("health_region", F.lit("")).alias("health_region"),
        F.coalesce("sex", F.lit("")).alias("sex"),
        F.coalesce("locally_acquired", F.lit("")).alias("locally_acquired"),
        F.coalesce("travel_yn", F.lit("")).alias("travel_yn"),
        age_band("age").alias("band"),
    ).withColumn("province", F.coalesce("province", F.lit("")))


def _mode_table(train: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent band per group (ties to the smallest band by code point)
    and the group's number of training cases."""
    counts = train.groupBy(*keys, "band").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((F.lit(0) - F.col("n")).alias("neg"), F.col("band").alias("band"))).alias("m"),
        F.sum("n").alias("support"),
    )
    return best.select(*keys, F.col("m.band").alias("pred"), "support")


class AgeBandModel:
    """Back-off frequency tables predicting an age band from case fields."""

    def __init__(self, tables: list[tuple[list[str], DataFrame]], fallback: str, levels: list[list[str]]):
        self.tables = tables
        self.fallback = fallback
        self.levels = levels

    def predict(self, cases: DataFrame) -> DataFrame:
        out = cases
        preds = []
        for i, (keys, table) in enumerate(self.tables):
            if keys not in self.levels:
                continue
            t = table.select(*keys, F.col("pred").alias(f"_p{i}"))
            out = out.join(t, on=keys, how="left")
            preds.append(F.col(f"_p{i}"))
        return out.withColumn("predicted_band", F.coalesce(*preds, F.lit(self.fallback)))


def _accuracy(pred: DataFrame) -> float:
    row = pred.agg(F.avg((F.col("predicted_band") == F.col("band")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)


def train_age_model(cases: DataFrame) -> tuple[AgeBandModel, dict]:
    """Fit the frequency tables on known bands (``case_id mod 10`` not 0),
    choose the back-off depth on a validation slice of the training cases,
    and score it and the province baseline on the held-out cases."""
    known = cases.filter(F.col("band") != F.lit(NOT_AVAILABLE))
    train = known.filter(F.pmod("case_id", F.lit(HOLDOUT_MOD)) != 0)
    held_out = known.filter(F.pmod("case_id", F.lit(HOLDOUT_MOD)) == 0)
    fit = train.filter(F.pmod(F.xxhash64("case_id"), F.lit(5)) != 0)
    valid = train.filter(F.pmod(F.xxhash64("case_id"), F.lit(5)) == 0)

    def fallback_of(df: DataFrame) -> str:
        row = df.groupBy("band").count().orderBy(F.col("count").desc(), F.col("band")).first()
        return row["band"] if row else BAND_LABELS[0]

    def tables_of(df: DataFrame) -> list[tuple[list[str], DataFrame]]:
        return [(keys, _mode_table(df, keys)) for keys in AGE_FEATURE_LEVELS]

    fit_tables, fit_fallback = tables_of(fit), fallback_of(fit)
    best_levels, best_acc = AGE_FEATURE_LEVELS[-1:], -1.0
    for depth in range(len(AGE_FEATURE_LEVELS)):
        levels = AGE_FEATURE_LEVELS[depth:]
        acc = _accuracy(AgeBandModel(fit_tables, fit_fallback, levels).predict(valid))
        if acc > best_acc + 1e-12:
            best_levels, best_acc = levels, acc
    model = AgeBandModel(tables_of(train), fallback_of(train), best_levels)
    baseline = AgeBandModel(model.tables, model.fallback, [["province"]])
    metrics = {
        "held_out_accuracy": _accuracy(model.predict(held_out)),
        "baseline_accuracy": _accuracy(baseline.predict(held_out)),
        "levels": len(best_levels),
    }
    return model, metrics


def save_age_model(spark: SparkSession, model: AgeBandModel, metrics: dict, folder: str) -> None:
    """Write the chosen frequency tables, the fallback band and the accuracies under ``folder``."""
    for i, (keys, table) in enumerate(model.tables):
        if keys in model.levels:
            table.write.mode("errorifexists").parquet(f"{folder}/level={i}")
    used = [i for i, (keys, _) in enumerate(model.tables) if keys in model.levels]
    spark.createDataFrame([(model.fallback, used)], "fallback string, levels array<int>").write.parquet(f"{folder}/model")
    rows = [(k, float(v)) for k, v in metrics.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/metrics")


def load_age_model(spark: SparkSession, folder: str) -> AgeBandModel:
    """The model that :func:`save_age_model` wrote under ``folder``."""
    saved = spark.read.parquet(f"{folder}/model").first()
    tables = [(AGE_FEATURE_LEVELS[i], spark.read.parquet(f"{folder}/level={i}")) for i in sorted(saved.levels)]
    return AgeBandModel(tables, saved.fallback, [keys for keys, _ in tables])


def missing_age_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict an age band for every case whose band is unknown; the model and
    its held-out and baseline accuracy are saved in the shared folder."""
    cases = _age_cases(Tables(spark, base_dir)).persist()
    model, metrics = train_age_model(cases)
    save_age_model(spark, model, metrics, scratch_dir(spark, "missing_age_model"))
    cases.unpersist()
    unknown = cases.filter(F.col("band") == F.lit(NOT_AVAILABLE))
    return model.predict(unknown).select("case_id", "predicted_band")


# ------------------------------------------------------- daily calendar tools


def gap_free(series: DataFrame, entity: str, value: str = "count") -> DataFrame:
    """One row per entity and calendar day from its first to its last date,
    ``value`` 0 on days without a row."""
    bounds = series.groupBy(entity).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = bounds.select(entity, F.explode(F.sequence("_first", "_last")).alias("date"))
    filled = days.join(series.select(entity, "date", value), on=[entity, "date"], how="left")
    return filled.withColumn(value, F.coalesce(value, F.lit(0)).cast("long"))


# ----------------------------------------------------------------- forecast

FIT_DAYS = 28
HORIZON = 14


def case_forecast(spark: SparkSession, base_dir: str, fit_days: int = FIT_DAYS, horizon: int = HORIZON) -> DataFrame:
    """Forecast daily new cases per province for the next ``horizon`` days: a
    log-linear trend fitted by least squares to the last ``fit_days`` days of
    the gap-free daily series (closed form from sums, one aggregate)."""
    daily = gap_free(line_lists.province_cases_series(spark, base_dir), "province")
    last = daily.groupBy("province").agg(F.max("date").alias("_last"))
    recent = daily.join(last, "province").withColumn("x", days_between("date", "_last").cast("double"))
    recent = recent.filter(F.col("x") > -fit_days).withColumn("y", F.log1p(F.col("count").cast("double")))
    sums = recent.groupBy("province", "_last").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fitted.select(
        "province", "_last", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    )
    forecast = F.greatest(F.expm1(F.col("intercept") + F.col("slope") * F.col("horizon")), F.lit(0.0))
    return ahead.select(
        "province",
        F.date_add("_last", F.col("horizon")).alias("date"),
        F.col("horizon").cast("int").alias("horizon"),
        forecast.alias("forecast_count"),
        F.col("slope").alias("daily_growth_rate"),
    )


#: Cases that a weekly total is steadied by before two weeks are compared, the part of
#: the weekly growth that is carried on, and for how many weeks at most.
STEADY, CARRIED, LONGEST = 100, 0.5, 1.5


def backtest(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of ``daily`` (``province``, ``date``, ``count``) from the first day of every
    month that has eight weeks of data before it and ``horizon`` days after, next to what
    happened and to ``baseline``, the mean of the week before.

    A forecast is that mean, grown as the last week did over the one before. Both weeks'
    sums come from the days before the origin alone, for all origins in one aggregate;
    the actual counts join afterwards, so they can't reach a forecast."""
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    months = pd.date_range(first + timedelta(56), last - timedelta(horizon - 1), freq="MS") if first else []
    origins = F.array(*[F.lit(month.date()) for month in months]).cast("array<date>")
    starts = daily.groupBy("province").agg(F.min("date").alias("_first")).select("province", "_first", F.explode(origins).alias("origin"))
    starts = starts.filter(F.date_add("_first", FIT_DAYS) <= F.col("origin"))
    near = F.filter(origins, lambda origin: (origin > F.col("date")) & (F.date_sub(origin, 14) <= F.col("date")))
    before = daily.select("province", "count", "date", F.explode(near).alias("origin"))
    in_week = F.date_sub("origin", 7) <= F.col("date")
    sums = before.groupBy("province", "origin").agg(F.sum(F.when(in_week, F.col("count"))).alias("week"), F.sum(F.when(~in_week, F.col("count"))).alias("earlier"))
    week, earlier = F.coalesce("week", F.lit(0)), F.coalesce("earlier", F.lit(0))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    grid = starts.join(sums, ["province", "origin"], "left").select(
        "province", "origin", (week / 7.0).alias("baseline"), ((week + STEADY) / (earlier + STEADY)).alias("growth"), ahead
    )
    weeks = F.least(CARRIED * (F.col("horizon") + 3) / 7, F.lit(LONGEST))
    dated = grid.withColumn("date", F.date_add("origin", F.col("horizon") - 1)).withColumn("forecast", F.col("baseline") * F.pow("growth", weeks))
    actual = F.coalesce("count", F.lit(0)).cast("long").alias("actual")
    return dated.join(daily.select("province", "date", "count"), ["province", "date"], "left").select(
        "province", "origin", "date", "horizon", "forecast", actual, "baseline"
    )


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fourteen-day forecasts from the start of every past month would have done."""
    daily = daily_counts(placed(Tables(spark, base_dir).case_lines, CASE_DATE), "province")
    return backtest(staged(spark, "province_daily_counts", daily))


# ----------------------------------------------------------- growth curves

CURVE_SCHEMA = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("n_days", T.LongType()),
        T.StructField("final_cumsum", T.LongType()),
        T.StructField("capacity", T.DoubleType()),
        T.StructField("growth_rate", T.DoubleType()),
        T.StructField("midpoint_day", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r_squared", T.DoubleType()),
    ]
)


def fit_logistic(days: np.ndarray, cumulative: np.ndarray) -> tuple[float, float, float, float, float]:
    """Least-squares logistic curve ``K / (1 + exp(-r (t - t0)))``: a grid over
    ``r`` and ``t0`` with ``K`` solved in closed form, refined once around the
    best point. Returns ``K, r, t0, rmse, r_squared``."""
    t = days.astype(float)
    y = cumulative.astype(float)
    span = max(t.max() - t.min(), 1.0)

    def best_on(rates: np.ndarray, mids: np.ndarray):
        r = rates[:, None, None]
        m = mids[None, :, None]
        # The logistic written with tanh: the same values, and no overflow far
        # from the midpoint.
        f = 0.5 * (1.0 + np.tanh(0.5 * r * (t[None, None, :] - m)))
        k = np.maximum((f * y).sum(-1) / np.maximum((f * f).sum(-1), 1e-12), 0.0)
        sse = ((k[..., None] * f - y) ** 2).sum(-1)
        i, j = np.unravel_index(np.argmin(sse), sse.shape)
        return rates[i], mids[j], k[i, j], sse[i, j]

    rates = np.geomspace(1e-3, 2.0, 60)
    mids = np.linspace(t.min() - span, t.max() + span, 80)
    r, m, k, sse = best_on(rates, mids)
    r, m, k, sse = best_on(np.geomspace(r / 1.5, r * 1.5, 40), np.linspace(m - span / 40, m + span / 40, 40))
    rmse = math.sqrt(sse / len(y))
    ss_tot = float(((y - y.mean()) ** 2).sum())
    r2 = 1.0 - sse / ss_tot if ss_tot > 0 else float("nan")
    return float(k), float(r), float(m), rmse, r2


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("num_days")
    k, r, m, rmse, r2 = fit_logistic(pdf["num_days"].to_numpy(), pdf["cumsum"].to_numpy())
    return pd.DataFrame(
        [
            {
                "province": pdf["province"].iloc[0],
                "n_days": int(len(pdf)),
                "final_cumsum": int(pdf["cumsum"].iloc[-1]),
                "capacity": k,
                "growth_rate": r,
                "midpoint_day": m,
                "rmse": rmse,
                "r_squared": r2,
            }
        ]
    )


def epidemic_curve_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """A logistic growth curve fitted to each province's cumulative cases:
    capacity, growth rate, midpoint (days since first report) and fit quality.
    Each group is one province's daily series (one row per report day)."""
    series = line_lists.province_cases_series(spark, base_dir).select("province", "num_days", "cumsum")
    return series.groupBy("province").applyInPandas(_fit_group, CURVE_SCHEMA)


# ------------------------------------------------------ reproduction number

# Serial interval of the infection: a discretised gamma distribution with mean
# 4.7 days and standard deviation 2.9 days, truncated at 14 days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_MAX = 14
RT_WINDOW = 7
# Gamma prior of the reproduction number: shape 1, scale 5.
RT_PRIOR_SHAPE = 1.0
RT_PRIOR_SCALE = 5.0


def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD, max_days: int = SERIAL_INTERVAL_MAX) -> list[float]:
    """Weights of days 1..max_days, from a gamma density integrated per day."""
    shape = (mean / sd) ** 2
    scale = sd * sd / mean
    grid = np.linspace(0.0, max_days, max_days * 200 + 1)
    dens = np.where(grid > 0, grid ** (shape - 1) * np.exp(-grid / scale), 0.0)
    cdf = np.concatenate([[0.0], np.cumsum((dens[1:] + dens[:-1]) / 2 * np.diff(grid))])
    at = [cdf[int(d * 200)] for d in range(max_days + 1)]
    w = np.diff(at)
    return list(w / w.sum())


def rt_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time-varying reproduction number per province and day (renewal-equation
    estimator over a trailing week with a gamma prior): posterior mean and
    coefficient of variation, from the gap-free daily counts."""
    daily = gap_free(line_lists.province_cases_series(spark, base_dir), "province")
    w = Window.partitionBy("province").orderBy("date")
    weights = serial_interval_weights()
    pressure = sum(F.coalesce(F.lag("count", s).over(w), F.lit(0)) * F.lit(weights[s - 1]) for s in range(1, len(weights) + 1))
    with_pressure = daily.withColumn("infection_pressure", pressure)
    week = w.rowsBetween(-(RT_WINDOW - 1), Window.currentRow)
    sums = with_pressure.withColumn("cases_window", F.sum("count").over(week)).withColumn(
        "pressure_window", F.sum("infection_pressure").over(week)
    )
    shape = F.lit(RT_PRIOR_SHAPE) + F.col("cases_window")
    rate = F.lit(1.0 / RT_PRIOR_SCALE) + F.col("pressure_window")
    out = sums.withColumn("rt_mean", shape / rate).withColumn("rt_cv", F.lit(1.0) / F.sqrt(shape))
    day_idx = F.row_number().over(w)
    out = out.withColumn("_i", day_idx).filter(F.col("_i") > RT_WINDOW)
    return out.select("province", "date", "count", "cases_window", "pressure_window", "rt_mean", "rt_cv")


# -------------------------------------------------------------- clustering

#: Days between the points at which curves are compared.
CURVE_STEP = 15


def _curve_features(series: DataFrame, entity: str, days: list[int]) -> DataFrame:
    """Share of the final cumulative total reached by each of ``days`` since the first
    report, one row per entity with a feature array."""
    final = series.groupBy(entity).agg(F.max_by("cumsum", "date").alias("_final"))
    points = F.array(*[F.lit(p) for p in days])
    marks = series.join(final, entity).withColumn("_p", F.explode(points)).filter(F.col("num_days") <= F.col("_p"))
    reached = marks.groupBy(entity, "_p", "_final").agg(F.max("cumsum").alias("_c"))
    shares = reached.withColumn("share", F.try_divide(F.col("_c").cast("double"), F.col("_final").cast("double")))
    feats = shares.groupBy(entity).agg(F.sort_array(F.collect_list(F.struct("_p", "share"))).alias("_s"))
    return feats.select(F.col(entity).alias("entity"), F.col("_s.share").alias("features"))


def curve_clusters(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Provinces and countries grouped by the shape of their normalised
    cumulative curves (share of the final total by day since first report),
    with Spark ML's k-means."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    by_province = line_lists.province_cases_series(spark, base_dir).persist()
    by_country = world.world_cases_series(spark, base_dir).persist()
    longest = by_province.select("num_days").union(by_country.select("num_days")).agg(F.max("num_days")).first()[0] or 0
    days = list(range(0, longest + CURVE_STEP, CURVE_STEP))
    provinces = _curve_features(by_province, "province", days).withColumn(
        "entity_type", F.lit("province")
    )
    countries = _curve_features(by_country, "country", days).withColumn(
        "entity_type", F.lit("country")
    )
    feats = provinces.unionByName(countries)
    # Curves shorter than the last point hold their final share (1.0) there.
    n = len(days)
    padded = F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.coalesce(F.try_element_at("features", i + 1), F.lit(1.0)),
    )
    data = feats.withColumn("features", array_to_vector(padded)).persist()
    n_entities = data.count()
    model = KMeans(k=max(1, min(k, n_entities)), seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    for table in (data, by_province, by_country):
        table.unpersist()
    return model.transform(data).select("entity_type", "entity", F.col("cluster").cast("int").alias("cluster"))


# ------------------------------------------------------------------ nowcast

NOWCAST_DAYS = 28
DELAY_HISTORY_DAYS = 60


def nowcast_recent_counts(
    spark: SparkSession, base_dir: str, recent_days: int = NOWCAST_DAYS, as_of=None
) -> DataFrame:
    """Expected final case counts per province for the last ``recent_days``
    report days as known on ``as_of`` (default: the latest report date). Only
    rows loaded by ``as_of`` count; the rows seen are divided by the share of
    rows that arrive within the elapsed delay, estimated from report days at
    least ``DELAY_HISTORY_DAYS`` before ``as_of``. Also returns the final count
    from all rows, so the estimate can be checked once the days are complete."""
    rows = placed(Tables(spark, base_dir).case_lines, CASE_DATE, keep=("loaded_at",))
    rows = rows.withColumn("load_day", utc_date("loaded_at")).withColumn("delay", days_between("load_day", "date"))
    if as_of is None:
        as_of = rows.agg(F.max("date")).first()[0]
    schema = "province string, date date, observed bigint, completeness double, nowcast double, final_count bigint"
    if as_of is None:
        return spark.createDataFrame([], schema)
    known = rows.filter(F.col("load_day") <= F.lit(as_of))
    settled = known.filter(F.col("date") <= F.date_sub(F.lit(as_of), DELAY_HISTORY_DAYS))
    by_delay = settled.groupBy(F.greatest(F.col("delay"), F.lit(0)).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    # Every delay from 0 to the longest seen, so gaps get the running share.
    grid = by_delay.agg(F.max("delay").alias("_m")).select(F.explode(F.sequence(F.lit(0).cast("long"), "_m")).alias("delay"))
    by_delay = grid.join(by_delay, "delay", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # One row per delay (bounded by days), so a single window partition suffices.
    whole = Window.partitionBy(F.lit(1))
    upto = whole.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cdf = by_delay.withColumn("completeness", F.sum("n").over(upto) / F.sum("n").over(whole)).select("delay", "completeness")
    window_start = F.date_sub(F.lit(as_of), recent_days)
    recent = rows.filter((F.col("date") > window_start) & (F.col("date") <= F.lit(as_of)))
    counted = recent.groupBy("province", "date").agg(
        F.count(F.when(F.col("load_day") <= F.lit(as_of), 1)).alias("observed"),
        F.count(F.lit(1)).alias("final_count"),
    )
    counted = counted.withColumn("delay", days_between(F.lit(as_of), "date"))
    # Delays past the longest seen are complete.
    joined = counted.join(cdf, on="delay", how="left").withColumn("completeness", F.coalesce("completeness", F.lit(1.0)))
    return joined.select(
        "province",
        "date",
        "observed",
        "completeness",
        (F.col("observed") / F.greatest(F.col("completeness"), F.lit(1e-6))).alias("nowcast"),
        "final_count",
    )
