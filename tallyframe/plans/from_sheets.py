"""The federation's datasets built from the spreadsheet alone.

The sheets are staged as CSV copies first, and the series are built from these, so a
run can be repeated from the copies, and what was published can be traced to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import iso_date_str
from tallyframe.functions.names import PROVINCE_ALIASES
from tallyframe.functions.text import parse_cumulative
from tallyframe.operators.population import join_population, unmatched_entities, with_rates
from tallyframe.operators.series import days_since_first, difference_from_previous, keep_increases
from tallyframe.operators.shape import rename_by_pattern
from tallyframe.plans.line_lists import PROVINCE_SERIES_COLUMNS, SeriesResult, age_series, placed, province_series
from tallyframe.plans.population import build_province_population
from tallyframe.plans.publish import publish_series
from tallyframe.plans.reported import staged
from tallyframe.plans.sheets import stage_sheets
from tallyframe.session import new_run_id, output_dir
from tallyframe.sources.files import read_csv
from tallyframe.sources.store import DatasetStore, attempt, record_outcomes
from tallyframe.sources.tables import Tables

#: Every sheet names its date column in its own way.
DATE_COLUMN = "^.*date_(report|death_report|recovered).*$"
SCHEMA = (
    "dataset string, province string, date date, date_str string, num_days bigint, age string, "
    "count bigint, cumsum bigint, count_per_MM double, cumsum_per_MM double"
)


def sheet_copy(spark: SparkSession, store: DatasetStore, sheet: str) -> DataFrame:
    """The current CSV copy of a sheet with its date column as ``date``; missing cells,
    empty ones and ``NA`` are NULL. Raises ``ValueError`` where no single column is one."""
    found = store.current_path(f"sheets/{sheet}")
    if found is None:
        raise ValueError(f"sheet {sheet!r} has no copy")
    rows = rename_by_pattern(read_csv(spark, found[0]), DATE_COLUMN, "date")
    if "date" not in rows.columns:
        raise ValueError(f"sheet {sheet!r} has no date column: {rows.columns}")
    return rows.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in rows.columns if "`" not in name])


def recovered_from_totals(rows: DataFrame, pops: DataFrame) -> SeriesResult:
    """Daily increases of the running totals per province. Of several values for a day the
    largest counts; a day without a value can't be compared with the next."""
    dated = placed(rows.withColumn("value", parse_cumulative("cumulative_recovered")), "date", PROVINCE_ALIASES, keep=("value",))
    totals = dated.groupBy("province", "date").agg(F.max("value").alias("cumsum"))
    counted = days_since_first(keep_increases(difference_from_previous(totals, "province")), "province")
    series = with_rates(join_population(counted, pops, "province")).withColumn("date_str", iso_date_str("date"))
    return SeriesResult(series.select(*PROVINCE_SERIES_COLUMNS), unmatched_entities(counted, pops, "province"))


def sheet_series(pops: DataFrame) -> dict[str, dict[str, Callable[[DataFrame], SeriesResult]]]:
    """How to build each dataset, by the sheet that it comes from."""
    by_day = lambda rows: province_series(placed(rows, "date"), pops)
    by_age = lambda rows: SeriesResult(age_series(placed(rows, "date", aliases=None, keep=("age",))), None)
    return {
        "Cases": {"cases": by_day, "cases_by_age": by_age},
        "Mortality": {"deaths": by_day, "deaths_by_age": by_age},
        "Recovered": {"recovered": lambda rows: recovered_from_totals(rows, pops)},
    }


def publish_from_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the spreadsheet's case, death and recovery sheets as CSV, build the five
    province datasets from the copies, publish them and return their rows. ``age`` is
    ``all`` in the datasets without bands.

    A sheet that can't be staged or read is logged with its reason, its datasets keep
    their earlier copies, and the others go on. Provinces without a population are
    published as ``unmatched/sheets/<dataset>``."""
    t, run_id = Tables(spark, base_dir), new_run_id()
    store = DatasetStore(spark, f"{output_dir(spark)}/staged")
    series = sheet_series(staged(spark, "province_population", build_province_population(t.population_pages)))
    outcomes = stage_sheets(spark, t.sheet_grid, store, run_id, tuple(series))
    results = []

    def publish(sheet: str, name: str) -> int:
        built = series[sheet][name](sheet_copy(spark, store, sheet))
        kept = staged(spark, f"sheets-{name}", built.series)
        n = publish_series(spark, run_id, f"sheets/{name}", SeriesResult(kept, built.unmatched))
        results.append((name, kept))
        return n

    copied = [outcome.name for outcome in outcomes if outcome.ok]
    record_outcomes(store, run_id, [attempt(name, lambda: publish(sheet, name)) for sheet in copied for name in series[sheet]])
    rows = spark.createDataFrame([], SCHEMA)
    for name, kept in results:
        absent = {"age": F.lit("all"), "count_per_MM": F.lit(None).cast("double"), "cumsum_per_MM": F.lit(None).cast("double")}
        whole = kept.withColumns({column: value for column, value in absent.items() if column not in kept.columns})
        rows = rows.unionByName(whole.withColumn("dataset", F.lit(name)))
    return rows
