"""How the line lists changed after they were first reported.

A record (a case or death) can arrive again with a later ``loaded_at`` and other values.
These jobs follow its versions: what a published series looked like at an earlier date,
which fields were revised, and where the hand-kept sheets disagree with the lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_date
from tallyframe.functions.names import PROVINCE_ALIASES, canonical_name
from tallyframe.plans.line_lists import CASE_DATE, DEATH_DATE, placed
from tallyframe.sources.tables import Tables


def vintages(lines: DataFrame, key: str, date_col: str) -> DataFrame:
    """Every change of the daily counts per province from one month's end to the next:
    ``vintage`` (the last day of a month with loads), ``province``, ``date``, the
    ``count`` as it stood then and its ``change``.

    A record's last version of each month enters its province and date in that month,
    and the version before it is withdrawn there. All vintages are thus sums of one list
    of entries and withdrawals; a month touches nothing but what it revised.
    """
    last = F.max_by(F.struct("province", date_col), "loaded_at").alias("now")
    monthly = lines.groupBy(key, F.last_day(utc_date("loaded_at")).alias("vintage")).agg(last)
    before = F.lag("now").over(Window.partitionBy(key).orderBy("vintage"))
    moves = monthly.withColumn("before", before).select(
        "vintage", F.explode(F.array(F.struct(F.lit(1).alias("change"), "now"), F.struct(F.lit(-1).alias("change"), F.col("before").alias("now")))).alias("move")
    )
    rows = placed(moves.select("vintage", "move.change", "move.now.*"), date_col, keep=("vintage", "change"))
    changed = rows.groupBy("vintage", "province", "date").agg(F.sum("change").alias("change")).filter("change != 0")
    so_far = Window.partitionBy("province", "date").orderBy("vintage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changed.select("vintage", "province", "date", F.sum("change").over(so_far).alias("count"), "change")


def series_vintages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The province case series as it stood at the end of each month, as changes."""
    return vintages(Tables(spark, base_dir).case_lines, "case_id", CASE_DATE)


def field_changes(lines: DataFrame, key: str) -> DataFrame:
    """One row for each field in which a version of a record differs from the version
    before it: ``record_id``, both versions' ``loaded_at``, ``field`` and both values as
    text. Rows that share a record and ``loaded_at`` are one version.

    Most records have one version. Those with more are found from two narrow columns, so
    that long texts of all others are not shuffled."""
    revised = lines.groupBy(key).agg(F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")).filter("_first < _last")
    fields = [name for name in lines.columns if name not in (key, "loaded_at")]
    values = F.struct(*[F.col(name).cast("string").alias(name) for name in fields])
    versions = lines.join(revised.select(key), key, "left_semi").groupBy(key, "loaded_at").agg(F.min(values).alias("new"))
    order = Window.partitionBy(key).orderBy("loaded_at")
    pairs = versions.select("*", F.lag("new").over(order).alias("old"), F.lag("loaded_at").over(order).alias("previous_loaded_at"))
    each = [
        F.struct(F.lit(name).alias("field"), F.col("old")[name].alias("old_value"), F.col("new")[name].alias("new_value")) for name in fields
    ]
    changed = F.filter(F.array(*each), lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.filter("previous_loaded_at IS NOT NULL").select(
        F.col(key).alias("record_id"), "loaded_at", "previous_loaded_at", F.inline(changed)
    )


def line_list_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field that a later version of a case or death record changed."""
    t = Tables(spark, base_dir)
    logs = {"cases": field_changes(t.case_lines, "case_id"), "deaths": field_changes(t.death_lines, "death_id")}
    cases, deaths = [log.select(F.lit(name).alias("list"), "*") for name, log in logs.items()]
    return cases.unionByName(deaths)


COMPARED = ["date", "province", "health_region", "age", "sex"]


def _compared(rows: DataFrame, key: str, date_col: str, loaded_at: Column) -> DataFrame:
    """The compared fields of either side: spaces around values gone, null as empty."""
    bare = {name: F.trim(F.coalesce(F.col(date_col if name == "date" else name), F.lit(""))) for name in COMPARED}
    named = rows.select(F.col(key).alias("record_id"), loaded_at.alias("loaded_at"), *[value.alias(name) for name, value in bare.items()])
    return named.withColumn("province", canonical_name("province", PROVINCE_ALIASES))


def reconciled(sheet: DataFrame, lines: DataFrame, key: str, date_col: str) -> DataFrame:
    """Numbers that only one of a ``sheet`` and a line list has, or that differ: ``status``,
    ``n_sheet_rows`` and the ``fields`` in which any sheet row differs from the list's
    latest version.

    All rows of a number equal a value when their least and greatest value do, so both
    sides meet in one aggregate, however often the sheet repeats a number."""
    in_sheet = F.col("loaded_at").isNull()
    rows = _compared(sheet, key, date_col, F.lit(None).cast("timestamp")).unionByName(_compared(lines, key, date_col, F.col("loaded_at")))
    bounds = [f(F.when(in_sheet, F.col(name))).alias(f"{at}_{name}") for name in COMPARED for at, f in (("least", F.min), ("most", F.max))]
    met = rows.groupBy("record_id").agg(
        F.count_if(in_sheet).alias("n_sheet_rows"), F.max_by(F.when(~in_sheet, F.struct(*COMPARED)), "loaded_at").alias("line"), *bounds
    )
    differing = [
        F.when((F.col(f"least_{name}") != F.col("line")[name]) | (F.col(f"most_{name}") != F.col("line")[name]), F.lit(name)) for name in COMPARED
    ]
    both = (F.col("n_sheet_rows") > 0) & F.col("line").isNotNull()
    fields = F.when(both, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    status = F.when(F.col("n_sheet_rows") == 0, "missing_in_sheet").when(F.col("line").isNull(), "missing_in_lines").otherwise("differs")
    return met.select("record_id", status.alias("status"), "n_sheet_rows", fields.alias("fields")).filter((F.col("status") != "differs") | (F.size("fields") > 0))


def sheet_line_list_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case and death numbers on which the spreadsheet and the line lists disagree."""
    t = Tables(spark, base_dir)
    cases = reconciled(t.read("sheet_cases"), t.case_lines, "case_id", CASE_DATE)
    deaths = reconciled(t.read("sheet_deaths"), t.death_lines, "death_id", DEATH_DATE)
    return cases.select(F.lit("cases").alias("list"), "*").unionByName(deaths.select(F.lit("deaths").alias("list"), "*"))
