"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the raw operational tables
(``<folder>/<table>.parquet``) and returns a lazy ``DataFrame``.

Jobs that publish tables (warehouse loads, layouts, view tables, streams) write under the
session's ``spark.checkpoint.dir``, a folder the cluster shares, in a fresh sub-folder per run;
pass ``out=`` to choose another location.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import ntz_literal
from tallyhouse.operators import (
    analyses,
    approx,
    baskets,
    changes,
    constraints,
    contracts,
    customers,
    demand,
    generate,
    measures,
    quality,
    quality_suite,
    reports,
    slicers,
    views,
    warehouse,
)
from tallyhouse.operators.lines import COMPLETED
from tallyhouse.plans import bootstrap as bootstrap_plan
from tallyhouse.plans import ingest as ingest_plan
from tallyhouse.plans import layouts, monthly
from tallyhouse.plans import load as load_plan
from tallyhouse.session import bound_tasks
from tallyhouse.sources import seed, store
from tallyhouse.streaming import orders as order_stream
from tallyhouse.sources.tables import OPERATIONAL_SCHEMAS, WAREHOUSE_ORDER, WAREHOUSE_SCHEMAS, read_source, read_table, table_path


def overall_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analyses.overall_kpis(read_source(spark, root))


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analyses.order_status_distribution(read_source(spark, root))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return analyses.monthly_sales_trend(read_source(spark, root))


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return analyses.category_performance(read_source(spark, root))


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return analyses.top_products(read_source(spark, root), n)


def product_rank_by_units(spark: SparkSession, root: str) -> DataFrame:
    return analyses.product_rank_by_units(read_source(spark, root))


def branch_performance(spark: SparkSession, root: str) -> DataFrame:
    return analyses.branch_performance(read_source(spark, root))


def employee_performance(spark: SparkSession, root: str) -> DataFrame:
    return analyses.employee_performance(read_source(spark, root))


def sales_by_customer_city(spark: SparkSession, root: str) -> DataFrame:
    return analyses.sales_by_customer_city(read_source(spark, root))


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return analyses.top_customers(read_source(spark, root), n)


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    return analyses.average_order_value(read_source(spark, root))


def discount_analysis(spark: SparkSession, root: str) -> DataFrame:
    return analyses.discount_analysis(read_source(spark, root))


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return analyses.sales_by_weekday(read_source(spark, root))


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return analyses.sales_by_hour(read_source(spark, root))


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    return analyses.inventory_status(read_source(spark, root))


def cancel_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return analyses.cancel_return_rates(read_source(spark, root))


def dq_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_row_counts(read_source(spark, root))


def dq_duplicate_customer_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicate_customer_emails(read_source(spark, root))


def dq_duplicate_employee_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicate_employee_emails(read_source(spark, root))


def dq_orders_without_customer(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_orders_without_customer(read_source(spark, root))


def dq_orders_without_employee(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_orders_without_employee(read_source(spark, root))


def dq_orders_without_branch(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_orders_without_branch(read_source(spark, root))


def dq_details_without_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_details_without_order(read_source(spark, root))


def dq_details_without_product(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_details_without_product(read_source(spark, root))


def dq_orders_before_registration(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_orders_before_registration(read_source(spark, root))


def dq_employee_branch_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_employee_branch_mismatch(read_source(spark, root))


def dq_orders_without_details(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_orders_without_details(read_source(spark, root))


def dq_duplicate_order_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_duplicate_order_products(read_source(spark, root))


def dq_invalid_line_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_invalid_line_values(read_source(spark, root))


def dq_invalid_product_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_invalid_product_values(read_source(spark, root))


def dq_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_status_distribution(read_source(spark, root))


def dq_products_per_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_products_per_order(read_source(spark, root))


def dq_order_date_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.dq_order_date_range(read_source(spark, root))


def run_quality_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every quality check in one job and append the counts, stamped with the run time, to
    ``<out>/quality_checks`` for later comparison; returns this run's counts."""
    target = f"{store.output_dir(spark, out, 'quality')}/quality_checks"
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    results = quality_suite.run_quality_checks(read_source(spark, root)).withColumn("checked_at", ntz_literal(run_at))
    results.coalesce(1).write.mode("append").parquet(target)
    written = spark.read.parquet(target).where(F.col("checked_at") == ntz_literal(run_at))
    return written.select("check_name", "violations")


def vw_sales_details(spark: SparkSession, root: str) -> DataFrame:
    return views.vw_sales_details(read_source(spark, root))


def vw_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.vw_order_summary(read_source(spark, root))


def vw_product_performance(spark: SparkSession, root: str) -> DataFrame:
    return views.vw_product_performance(read_source(spark, root))


def vw_inventory_status(spark: SparkSession, root: str) -> DataFrame:
    return views.vw_inventory_status(read_source(spark, root))


def view_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return views.view_row_counts(read_source(spark, root))


def check_required_and_length(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_required_and_length(read_source(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_unique_keys(read_source(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_foreign_keys(read_source(spark, root))


def check_range_rules(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_range_rules(read_source(spark, root))


def check_generation_preconditions(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_generation_preconditions(read_source(spark, root))


def check_branch_staffing(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_branch_staffing(read_source(spark, root))


def assign_surrogate_keys(spark: SparkSession, root: str, start_after: int = 0) -> DataFrame:
    return contracts.assign_surrogate_keys(read_source(spark, root), start_after)


def _load_time(load_ts: dt.datetime | None) -> dt.datetime:
    return (load_ts or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None, microsecond=0)


def _load_dimension(
    name: str, spark: SparkSession, root: str, out: str | None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Upsert the source into the dimension stored under ``out``, publish it and return it."""
    base = store.output_dir(spark, out, "dimensions")
    stored = store.published_table(spark, base, name, WAREHOUSE_SCHEMAS[name])
    src = read_source(spark, root)
    if name == "dim_date":
        rows = warehouse.load_dim_date(src, stored)
    else:
        rows = getattr(warehouse, f"load_{name}")(src, _load_time(load_ts), stored)
    return store.publish_table(rows, base, name)


def load_dim_date(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _load_dimension("dim_date", spark, root, out)


def load_dim_customer(spark: SparkSession, root: str, load_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    return _load_dimension("dim_customer", spark, root, out, load_ts)


def load_dim_product(spark: SparkSession, root: str, load_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    return _load_dimension("dim_product", spark, root, out, load_ts)


def load_dim_branch(spark: SparkSession, root: str, load_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    return _load_dimension("dim_branch", spark, root, out, load_ts)


def load_dim_employee(spark: SparkSession, root: str, load_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    return _load_dimension("dim_employee", spark, root, out, load_ts)


def load_fact_sales(spark: SparkSession, root: str, load_ts: dt.datetime | None = None, out: str | None = None) -> DataFrame:
    """Refresh the dimensions stored under ``out`` and replace the fact stored beside them."""
    base = store.output_dir(spark, out, "dimensions")
    load_ts = _load_time(load_ts)
    dims = store.side_by_side({name: lambda n=name: _load_dimension(n, spark, root, base, load_ts) for name in load_plan.DIMENSIONS})
    fact = warehouse.load_fact_sales(read_source(spark, root), warehouse.Warehouse(**dims, fact_sales=None), load_ts)
    return store.publish_table(fact, base, "fact_sales")


def reconcile_load(spark: SparkSession, root: str, load_ts: dt.datetime | None = None) -> DataFrame:
    return warehouse.reconcile_load(read_source(spark, root), _reporting_load(spark, root, load_ts))


def load_summary(spark: SparkSession, root: str, load_ts: dt.datetime | None = None) -> DataFrame:
    return warehouse.load_summary(_reporting_load(spark, root, load_ts))


def check_warehouse_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the 21 constraints in a star schema built from the raw tables."""
    wh = _reporting_load(spark, root)
    return constraints.check_warehouse_constraints(dataclasses.replace(wh, fact_sales=store.materialize(wh.fact_sales)))


def fact_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return warehouse.fact_preview(warehouse.build_preview_warehouse(read_source(spark, root), _load_time(None), n), n)


def star_join_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return warehouse.star_join_preview(warehouse.build_preview_warehouse(read_source(spark, root), _load_time(None), n, by_order=True), n)


def _reporting_load(spark: SparkSession, root: str, load_ts: dt.datetime | None = None) -> warehouse.Warehouse:
    return warehouse.build_reporting_warehouse(read_source(spark, root), _load_time(load_ts))


def sales_measures(spark: SparkSession, root: str) -> DataFrame:
    return measures.sales_measures(_reporting_load(spark, root))


def evaluate_measures(
    spark: SparkSession,
    root: str,
    names: tuple[str, ...] = ("net_sales", "total_profit", "profit_margin", "completed_orders"),
    by: tuple[str, ...] = ("calendar_year", "category_name"),
    filters: dict | None = None,
) -> DataFrame:
    """Measures by dimension attributes under slicer filters; by default yearly results per category."""
    return measures.evaluate_measures(_reporting_load(spark, root), names, by, filters).orderBy(*by)


def sales_slicer_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the measures for every choice of year, branch, category and customer city under ``out``;
    ``operators.slicers.sliced_report`` answers reports from the returned table."""
    path = f"{store.output_dir(spark, out, 'slicers')}/sales_slicer_totals"
    store.write_table(slicers.sales_slicer_totals(_reporting_load(spark, root)), path)
    return store.read_back(spark, path)


def estimate_buyers_by_slice(
    spark: SparkSession, root: str, out: str | None = None, by: tuple[str, ...] = ("order_year", "region", "category_id")
) -> DataFrame:
    """Store a summary of the buyers of each day, branch and category under ``out``; returns the distinct
    buyers of each year, branch region and category, estimated from the summaries alone."""
    path = f"{store.output_dir(spark, out, 'slicers')}/buyer_summaries"
    store.write_table(slicers.buyer_summaries(_reporting_load(spark, root)), path)
    return slicers.estimate_buyers(store.read_back(spark, path), by)


def _report(name: str, spark: SparkSession, root: str, filters: dict | None) -> DataFrame:
    statuses = None if name in reports.ALL_STATUSES else [COMPLETED]
    wh = warehouse.build_reporting_warehouse(read_source(spark, root), _load_time(None), statuses)
    return reports.REPORTS[name](wh, filters)


def report_executive_kpis(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_executive_kpis", spark, root, filters)


def report_monthly_net_sales(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_monthly_net_sales", spark, root, filters)


def report_net_sales_by_category(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_net_sales_by_category", spark, root, filters)


def report_net_sales_by_branch(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_net_sales_by_branch", spark, root, filters)


def report_top_products(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_top_products", spark, root, filters)


def report_status_distribution(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_status_distribution", spark, root, filters)


def report_product_details(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_product_details", spark, root, filters)


def report_top_customers(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_top_customers", spark, root, filters)


def report_net_sales_by_city(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_net_sales_by_city", spark, root, filters)


def report_top_employees(spark: SparkSession, root: str, filters: dict | None = None) -> DataFrame:
    return _report("report_top_employees", spark, root, filters)


def ingest_operational_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, constraint-checked copies of the raw tables under ``<out>/accepted``, rejects in
    ``<out>/quarantine``; returns per-table counts."""
    return ingest_plan.ingest(spark, read_source(spark, root), store.output_dir(spark, out, "ingest"))


def load_warehouse(spark: SparkSession, root: str, out: str | None = None, load_ts: dt.datetime | None = None) -> DataFrame:
    """Ingest the raw tables, load the accepted rows into the warehouse at ``<out>/warehouse`` and
    publish it; returns the row count of each published table."""
    base = store.output_dir(spark, out, "warehouse")
    ingest_plan.ingest(spark, read_source(spark, root), f"{base}/ingest")
    src = ingest_plan.accepted_source(spark, f"{base}/ingest")
    version = load_plan.load_warehouse(spark, src, f"{base}/warehouse", _load_time(load_ts))
    return load_plan.version_counts(spark, f"{base}/warehouse", version, WAREHOUSE_ORDER, "table_name")


def sales_dashboard_refresh(
    spark: SparkSession, root: str, out: str | None = None, load_ts: dt.datetime | None = None
) -> DataFrame:
    """Nightly refresh: load and publish the warehouse, then publish the ten report datasets from
    it. A failed load raises before any dataset is written."""
    base = store.output_dir(spark, out, "dashboard")
    ingest_plan.ingest(spark, read_source(spark, root), f"{base}/ingest")
    src = ingest_plan.accepted_source(spark, f"{base}/ingest")
    load_plan.load_warehouse(spark, src, f"{base}/warehouse", _load_time(load_ts))
    wh = load_plan.read_warehouse(spark, f"{base}/warehouse")
    version = load_plan.publish_reports(spark, wh, f"{base}/reports")
    return load_plan.version_counts(spark, f"{base}/reports", version, list(reports.REPORTS), "dataset_name")


def materialize_reporting_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the four reporting views as tables, replacing earlier versions atomically."""
    base = store.output_dir(spark, out, "views")
    version = load_plan.publish_views(spark, read_source(spark, root), base)
    return load_plan.version_counts(spark, base, version, list(views.VIEWS), "view_name")


def generate_customers(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Generated customers over the stored cities; by default as many as the stored customers."""
    src = read_source(spark, root)
    return generate.generate_customers(spark, src.cities, n if n is not None else src.customers.count())


def generate_orders(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Generated orders over the stored customers, branches and employees; by default as many as
    the stored distinct orders. Refuses when an active branch has no active employee."""
    src = read_source(spark, root)
    n = n if n is not None else src.order_headers.select("order_id").distinct().count()
    return generate.generate_orders(spark, src.customers, src.branches, src.employees, n)


def generate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Generated lines for every stored order over the stored active products."""
    src = read_source(spark, root)
    return generate.generate_order_lines(src.order_headers, src.products)


def generation_summary(spark: SparkSession, root: str) -> DataFrame:
    src = read_source(spark, root)
    return generate.generation_summary(src.customers, src.order_headers, src.order_details)


def bootstrap_generated_dataset(
    spark: SparkSession,
    root: str,
    n_customers: int = 200,
    n_orders: int = 2000,
    out: str | None = None,
) -> DataFrame:
    """Generate customers, orders and lines from the stored master tables and publish all three
    under ``out``, after the generation preconditions and the staffing check pass."""
    masters = read_source(spark, root)
    return bootstrap_plan.bootstrap(spark, masters, n_customers, n_orders, store.output_dir(spark, out, "generated"))


def approx_monthly_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_monthly_buyers(read_source(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(read_source(spark, root))


def write_orders_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the distinct orders in status and year folders; returns the table read back."""
    path = f"{store.output_dir(spark, out, 'layouts')}/orders_by_status_year"
    return layouts.write_orders_partitioned(spark, read_source(spark, root), path)


def write_lines_bucketed_by_order(
    spark: SparkSession, root: str, database: str = "tallyhouse_layouts", buckets: int | None = None, out: str | None = None
) -> DataFrame:
    """Store orders and lines bucketed by order id as catalog tables; returns their join. A new
    database is placed under ``out`` (by default a run folder under the checkpoint folder)."""
    location = f"{store.output_dir(spark, out, 'bucketed')}/{database}.db"
    return layouts.write_lines_bucketed_by_order(spark, read_source(spark, root), database, buckets, location)


def write_clustered_copies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store one sorted copy of orders or lines per foreign key; returns each copy's size."""
    return layouts.write_clustered_copies(spark, read_source(spark, root), store.output_dir(spark, out, "clustered"))


def append_monthly_orders(
    spark: SparkSession, root: str, database: str | None = None, out: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Append each month's orders and lines to catalog tables, created if missing, and deliver all months
    again to see that nothing is added twice; returns the rows each month brought.

    Without ``database`` a new one is created under ``out``.
    """
    base = store.output_dir(spark, out, "orders")
    database = database or f"orders_{uuid.uuid4().hex}"
    for _ in range(deliveries):
        log = monthly.append_monthly_orders(spark, read_source(spark, root), database, f"{base}/{database}.db")
    return log


def write_orders_for_combined_lookups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the orders once in blocks that lookups by customer, employee or branch can skip; returns how
    many blocks a lookup by each of the three reads."""
    path = f"{store.output_dir(spark, out, 'layouts')}/orders_interleaved"
    return layouts.write_orders_for_combined_lookups(spark, read_source(spark, root), path)


def _ingest_stream(spark: SparkSession, root: str, base: str) -> str:
    """Run the order-line stream over the folder's header and line files until it has consumed
    every available file; re-running with the same ``base`` resumes from its checkpoint."""
    bound_tasks(spark)
    headers = order_stream.read_stream(spark, f"{root}/order_headers[.]parquet", "order_headers")
    details = order_stream.read_stream(spark, f"{root}/order_details[.]parquet", "order_details")
    sink = f"{base}/order_lines"
    query = order_stream.start_line_ingest(headers, details, sink, f"{base}/_checkpoint")
    query.awaitTermination()
    return sink


def stream_order_line_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream headers and lines into a de-duplicated, joined line table; returns the table."""
    sink = _ingest_stream(spark, root, store.output_dir(spark, out, "stream"))
    return spark.read.parquet(sink).select(*order_stream.LINE_COLUMNS)


def stream_daily_completed_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream headers and lines into the running per-day tally of completed sales; returns the
    tally once every available file has been consumed. Re-running with the same ``out`` resumes
    from its checkpoint."""
    base = store.output_dir(spark, out, "daily")
    headers = order_stream.read_stream(spark, f"{root}/order_headers[.]parquet", "order_headers")
    details = order_stream.read_stream(spark, f"{root}/order_details[.]parquet", "order_details")
    products = read_source(spark, root).products
    parts = f"{base}/parts"
    order_stream.start_daily_tally(headers, details, products, parts, f"{base}/_checkpoint").awaitTermination()
    return order_stream.daily_tally(order_stream.read_parts(spark, parts))


def seed_master_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the sheet of new master rows and add the batches that pass to the tables under ``out``."""
    sheet = spark.read.parquet(table_path(root, "new_master_rows"))
    return seed.seed_master_data(sheet, read_source(spark, root), store.output_dir(spark, out, "masters"))


def _earlier_masters(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: spark.read.schema(OPERATIONAL_SCHEMAS[t]).parquet(table_path(root, f"earlier_{t}")) for t in changes.MASTERS}


def reload_warehouse_after_changes(
    spark: SparkSession, root: str, out: str | None = None, changed_on: dt.date = dt.date(2024, 7, 1)
) -> DataFrame:
    """Load the warehouse as of ``changed_on``, from the earlier master tables and the orders before
    that day, then again from the current tables; returns what the second load changed."""
    base = store.output_dir(spark, out, "reload")
    now = read_source(spark, root)
    orders = now.order_headers.where(F.col("order_date") < ntz_literal(dt.datetime.combine(changed_on, dt.time())))
    then = now.replace(**_earlier_masters(spark, root), order_headers=orders)
    first = _load_time(None)
    loaded = []
    for i, given in enumerate((then, now)):
        ingest_plan.ingest(spark, given, f"{base}/ingest-{i}")
        src = ingest_plan.accepted_source(spark, f"{base}/ingest-{i}")
        load_ts = first + dt.timedelta(seconds=i)
        version = load_plan.load_warehouse(spark, src, f"{base}/warehouse", load_ts)
        loaded.append(load_plan.read_warehouse(spark, f"{base}/warehouse", version))
    return load_plan.compare_loads(*loaded, src, load_ts)


def master_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every difference between the earlier and the current master tables."""
    return changes.master_change_log(_earlier_masters(spark, root), {t: read_table(spark, root, t) for t in changes.MASTERS})


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention(read_source(spark, root))


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_scores(read_source(spark, root))


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequently_bought_together(read_source(spark, root))


def stock_cover(spark: SparkSession, root: str, period_days: int = 90) -> DataFrame:
    return demand.stock_cover(read_source(spark, root), period_days)


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.forecast_product_demand(read_source(spark, root))
