"""Nightly shop jobs: extract and land the source tables, then clean, summarise, report and export."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.functions import dates as Dt
from martlake.operators import commerce as B
from martlake.operators import logs as L
from martlake.plans import shop_queries as SQ
from martlake.operators import activity as A
from martlake.plans.common import day_lines, lines, run_day, start_rows
from martlake.plans.log_jobs import _warehouse
from martlake.schemas import EXTRACT_COLUMNS, SHOP_TABLES
from martlake.sources import extract as X
from martlake.sources import textfiles as TX
from martlake.sources import warehouse as W
from martlake.session import materialize
from martlake.sources.tables import read_table, scan_partitions

SHOP_TABLE_NAMES = ["base_category1", "base_category2", "base_category3", "sku_info", "user_info", "order_info",
                    "order_detail", "payment_info"]


def day_extracts(spark: SparkSession, tables_dir: str, day: _dt.date) -> dict[str, DataFrame]:
    """Day ``day``'s extract of each of the eight source tables (without ``dt``)."""
    t = {name: read_table(spark, tables_dir, name) for name in SHOP_TABLE_NAMES}
    return {
        "base_category1": t["base_category1"].select("id", "name"),
        "base_category2": t["base_category2"].select("id", "name", "category1_id"),
        "base_category3": t["base_category3"].select("id", "name", "category2_id"),
        "sku_info": X.extract_sku_snapshot(t["sku_info"], day).drop("dt"),
        "user_info": X.extract_user_snapshot(t["user_info"], day).drop("dt"),
        "order_info": X.extract_changed_orders(t["order_info"], day).drop("dt"),
        "order_detail": X.extract_order_lines(t["order_detail"], t["order_info"], day).drop("dt"),
        "payment_info": X.extract_payments(t["payment_info"], day).drop("dt"),
    }


def _landed_schema(name: str) -> StructType:
    return StructType.fromDDL(EXTRACT_COLUMNS.get(name, SHOP_TABLES[name]))


def land_and_load(
    spark: SparkSession, tables_dir: str, wh: str, day: _dt.date, null_marker: str = TX.DEFAULT_NULL
) -> dict[str, str]:
    """Land each extract as tab-separated text, then load it into its raw table's partition ``dt = day``.

    Returns the raw table folder of each source table.
    """
    out = {}
    for name, df in day_extracts(spark, tables_dir, day).items():
        landing = f"{wh}/landing/{name}/dt={day.isoformat()}"
        TX.write_text(df, landing, null_marker)
        typed = TX.read_text(spark, landing, _landed_schema(name), null_marker)
        W.replace_partition(typed, f"{wh}/ods_{name}", dt=day)
        out[name] = f"{wh}/ods_{name}"
    return out


def load_raw_tables(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, day: _dt.date | str | None = None,
    null_marker: str = TX.DEFAULT_NULL,
) -> DataFrame:
    """Land and load the eight extracts of D; returns the SKU snapshot as read back from its raw table."""
    wh = _warehouse(spark, warehouse)
    d = run_day(spark, tables_dir, day)
    raw = land_and_load(spark, tables_dir, wh, d, null_marker)
    return W.read_table(spark, raw["sku_info"]).where(F.col("dt") == F.lit(d))


def shop_daily_extract(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, day: _dt.date | str | None = None,
    null_marker: str = TX.DEFAULT_NULL,
) -> DataFrame:
    """The nightly extract for D: rows landed and loaded per source table (0 for an empty extract)."""
    wh = _warehouse(spark, warehouse)
    d = run_day(spark, tables_dir, day)
    raw = land_and_load(spark, tables_dir, wh, d, null_marker)
    parts = [
        W.read_table(spark, path).where(F.col("dt") == F.lit(d))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.lit(d).alias("dt"), "rows")
        for name, path in raw.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ods(spark: SparkSession, raw: dict[str, str], name: str, day: _dt.date) -> DataFrame:
    return W.read_table(spark, raw[name]).where(F.col("dt") == F.lit(day)).drop("dt")


def store_shop_tables(spark: SparkSession, tables_dir: str, wh: str, day: _dt.date) -> None:
    """Extract, land and load the day's raw shop tables, and write its clean tables and SKU dimension."""
    raw = land_and_load(spark, tables_dir, wh, day)
    ods = {name: _ods(spark, raw, name, day) for name in SHOP_TABLE_NAMES}
    W.replace_partition(B.clean_orders(ods["order_info"]), f"{wh}/dwd_order_info", dt=day)
    W.replace_partition(B.clean_order_lines(ods["order_detail"]), f"{wh}/dwd_order_detail", dt=day)
    W.replace_partition(B.clean_users(ods["user_info"]), f"{wh}/dwd_user_info", dt=day)
    W.replace_partition(B.clean_payments(ods["payment_info"]), f"{wh}/dwd_payment_info", dt=day)
    dim = B.sku_dimension(ods["sku_info"], ods["base_category3"], ods["base_category2"], ods["base_category1"], day)
    W.replace_partition(dim, f"{wh}/dwd_sku_info", dt=day)


def report_shop(
    spark: SparkSession, tables_dir: str, wh: str, day: _dt.date, comments: DataFrame, visits: DataFrame
) -> None:
    """Write the day's user actions and sale detail, its GMV, conversion and repurchase reports, and their exports.

    ``comments`` are the day's comment events, ``visits`` its device or start-log rows.
    """

    def of_day(name: str) -> DataFrame:
        return W.read_table(spark, f"{wh}/{name}").where(F.col("dt") == F.lit(day))

    orders = of_day("dwd_order_info").where(Dt.on_utc_day(F.col("create_time"), day))
    W.replace_partition(B.user_action(orders, of_day("dwd_payment_info"), comments), f"{wh}/dws_user_action", dt=day)
    sales = B.sale_detail(of_day("dwd_order_detail"), of_day("dwd_user_info"), of_day("dwd_sku_info"), day)
    W.replace_partition(sales, f"{wh}/dws_sale_detail", dt=day)

    W.replace_partition(B.daily_gmv(of_day("dws_user_action")), f"{wh}/ads_gmv", dt=day)
    W.replace_partition(B.daily_conversion(visits, of_day("dws_user_action"), day), f"{wh}/ads_conversion", dt=day)
    month_lines = SQ.order_lines_created_between(spark, tables_dir, Dt.month_start(day), day)
    W.replace_partition(B.repurchase_rate(month_lines, of_day("dwd_sku_info"), day), f"{wh}/ads_repurchase", stat_date=day)
    for table, export in (("ads_gmv", "daily_gmv"), ("ads_conversion", "daily_conversion")):
        TX.write_text(of_day(table).drop("dt"), f"{wh}/export/{export}/dt={day.isoformat()}")


def shop_daily_reports(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, day: _dt.date | str | None = None
) -> DataFrame:
    """Nightly shop job for D: raw and clean tables, summaries, reports and exports, replaced on rerun.

    Returns D's GMV report row (none when D had no actions).
    """
    wh = _warehouse(spark, warehouse)
    d = run_day(spark, tables_dir, day)
    store_shop_tables(spark, tables_dir, wh, d)
    comments = L.event_log(day_lines(spark, tables_dir, d), "comment")
    report_shop(spark, tables_dir, wh, d, comments, start_rows(spark, tables_dir, d, d))
    return W.read_table(spark, f"{wh}/ads_gmv").where(F.col("dt") == F.lit(d)).select(
        "dt", "gmv_count", "gmv_amount", "payment_amount")


def append_report(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, day: _dt.date | str | None = None
) -> DataFrame:
    """Keep the GMV report's history by report date: D-1, D and D again; reruns replace D's row."""
    wh = _warehouse(spark, warehouse)
    d = run_day(spark, tables_dir, day)
    table = f"{wh}/ads_gmv"
    for x in (d - _dt.timedelta(days=1), d, d):
        W.replace_partition(SQ.daily_gmv(spark, tables_dir, x), table, dt=x)
    return W.read_table(spark, table).select("dt", "gmv_count", "gmv_amount", "payment_amount")


EXPORT_SCHEMAS = {
    "active_devices": "day_count bigint, wk_count bigint, mn_count bigint, is_weekend string, is_monthend string",
    "daily_conversion": "visitors bigint, orderers bigint, order_ratio double, payers bigint, pay_ratio double",
    "daily_gmv": "gmv_count bigint, gmv_amount decimal(38,2), payment_amount decimal(38,2)",
}


def export_days(
    df: DataFrame, export_dir: str, name: str, days: list[_dt.date], null_marker: str = TX.DEFAULT_NULL
) -> None:
    """Upsert report rows keyed by ``dt`` for ``days``: those days' partitions are replaced, others stay.

    Days with rows are written in one pass (dynamic partition overwrite); a
    day without a row gets its partition replaced by an empty one.
    """
    table = f"{export_dir}/{name}"
    rows = df.where(F.col("dt").isin(days))
    (
        TX.to_lines(rows, null_marker, keep=["dt"])
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").text(table)
    )
    present = {r.dt for r in rows.select("dt").distinct().collect()}
    for day in sorted(set(days) - present):
        TX.write_text(rows.limit(0).drop("dt"), f"{table}/dt={day.isoformat()}", null_marker)


def read_export(spark: SparkSession, export_dir: str, name: str, null_marker: str = TX.DEFAULT_NULL) -> DataFrame:
    """An export table read back with its declared types and its report date ``dt``."""
    lines = spark.read.option("basePath", f"{export_dir}/{name}").text(f"{export_dir}/{name}")
    return TX.from_lines(lines, StructType.fromDDL(EXPORT_SCHEMAS[name]), null_marker, keep=["dt"])


def window_reports(spark: SparkSession, tables_dir: str, first: _dt.date, last: _dt.date) -> dict[str, DataFrame]:
    """The active-device, conversion and GMV reports for every day in ``[first, last]``, computed together.

    Scans are bounded to the window (and the week and month it starts in):
    orders and payments by their time ranges, logs by their day partitions.
    """
    n = (last - first).days + 1
    cal = spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("dt"))
    since = min(Dt.monday(first), Dt.month_start(first))
    active = A.active_devices_history(start_rows(spark, tables_dir, last, since), cal)
    t = {name: read_table(spark, tables_dir, name) for name in ("order_info", "payment_info")}
    orders = B.orders_by_creation_day(t["order_info"].where(Dt.in_utc_days(F.col("create_time"), first, last)))
    payments = B.payments_by_day(t["payment_info"].where(Dt.in_utc_days(F.col("payment_time"), first, last)))
    comments = L.event_log(scan_partitions(lines(spark, tables_dir), first, last), "comment")
    actions = B.user_action(orders, payments, comments)
    per_day = actions.groupBy("dt").agg(
        F.count_if(F.col("order_count") > 0).alias("orderers"), F.count_if(F.col("payment_count") > 0).alias("payers")
    )
    conversion = active.select("dt", F.col("day_count").alias("visitors")).join(per_day, "dt", "left").select(
        "dt", "visitors",
        F.coalesce("orderers", F.lit(0)).cast("bigint").alias("orderers"),
        F.when(F.col("visitors") > 0, F.coalesce("orderers", F.lit(0)) / F.col("visitors")).cast("double").alias("order_ratio"),
        F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers"),
        F.when(F.col("visitors") > 0, F.coalesce("payers", F.lit(0)) / F.col("visitors")).cast("double").alias("pay_ratio"),
    )
    return {"active_devices": active, "daily_conversion": conversion, "daily_gmv": B.daily_gmv(actions)}


def export_reports_upsert(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, day: _dt.date | str | None = None
) -> DataFrame:
    """Upsert the active-device, conversion and GMV reports for D-6..D, then again for D-1 and D.

    The three reports are computed once for the seven days and materialised;
    each upsert replaces only its days' partitions of the export tables.
    Returns the GMV export table's final content, typed.
    """
    wh = _warehouse(spark, warehouse)
    d = run_day(spark, tables_dir, day)
    export_dir = f"{wh}/export"
    first = d - _dt.timedelta(days=6)
    reports = {name: materialize(df, f"export-{name}") for name, df in window_reports(spark, tables_dir, first, d).items()}
    for days in ([first + _dt.timedelta(days=i) for i in range(7)], [d - _dt.timedelta(days=1), d]):
        for name, df in reports.items():
            export_days(df, export_dir, name, days)
    return read_export(spark, export_dir, "daily_gmv").select("dt", "gmv_count", "gmv_amount", "payment_amount")
