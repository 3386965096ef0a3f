"""Star-schema load: a calendar, four Type 1 dimensions and a fully rebuilt sales fact.

Dimensions are upserted with :func:`scd1`: one full outer join of the current dimension and the
source on the natural key. Matched rows keep their surrogate key and take every source attribute
(a value that became NULL overwrites the old one), new natural keys get keys above the current
maximum, and rows that vanished from the source stay untouched.

The fact joins the dimension keys at order grain first (customer, branch, employee and day are
order attributes), then lines to that result and to the product dimension, so each lookup runs
once per order instead of once per line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import calendar, money
from tallyhouse.functions.calendar import ntz_literal
from tallyhouse.functions.keys import assign_hashed_keys, hash_slice, slices_for
from tallyhouse.functions.text import full_name
from tallyhouse.operators.lines import unique_lines, unique_orders
from tallyhouse.sources import store
from tallyhouse.sources.tables import WAREHOUSE_ORDER, WAREHOUSE_SCHEMAS, Source, Warehouse, conform


class EmptySourceError(RuntimeError):
    """The source has no orders, so there is no calendar range to load."""


def date_rows(days: DataFrame) -> DataFrame:
    """Calendar attributes of a ``full_date`` column: Monday = 1, Saturday and Sunday weekend."""
    d = F.col("full_date")
    dow = calendar.weekday_monday_first(d)
    return conform(
        days.select(
            calendar.date_key(d).alias("date_key"),
            d,
            F.year(d).alias("calendar_year"),
            F.quarter(d).alias("calendar_quarter"),
            F.month(d).alias("month_number"),
            calendar.month_name(d).alias("month_name"),
            calendar.year_month(d).alias("year_month"),
            F.dayofmonth(d).alias("day_of_month"),
            dow.alias("day_of_week_number"),
            calendar.day_name(d).alias("day_name"),
            dow.isin(6, 7).alias("is_weekend"),
        ),
        WAREHOUSE_SCHEMAS["dim_date"],
    )


def load_dim_date(src: Source, existing: DataFrame | None = None) -> DataFrame:
    """Every day from the first to the last order date (any status), adding only missing days.

    Raises :class:`EmptySourceError` when there are no orders. The day range is bounded by the
    calendar span, not by the data volume, so the generated days fit in one task.
    """
    bounds = src.order_headers.agg(
        F.min(F.to_date("order_date")).alias("lo"), F.max(F.to_date("order_date")).alias("hi")
    ).first()
    if bounds is None or bounds["lo"] is None:
        raise EmptySourceError("order_headers has no rows: no calendar range to load")
    spark = src.order_headers.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    new_days = date_rows(days)
    if existing is None:
        return new_days
    missing = new_days.join(existing.select("full_date"), "full_date", "left_anti")
    return conform(existing, WAREHOUSE_SCHEMAS["dim_date"]).unionByName(missing)


def scd1(
    existing: DataFrame | None,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
    load_ts: dt.datetime,
    schema_name: str,
    number_keys: bool = True,
) -> DataFrame:
    """Type 1 upsert of ``source`` (one row per natural key) into ``existing``.

    The new keys continue after the current maximum; which new row gets which key depends only on
    the natural key, so a re-run gives the same keys. With ``number_keys=False`` (an in-memory star
    whose keys nobody stores) a new row's key is its natural key and no numbering pass runs.
    """
    schema = WAREHOUSE_SCHEMAS[schema_name]
    attributes = [f.name for f in schema.fields if f.name not in (surrogate_key, natural_key, "dw_load_date")]
    stamp = ntz_literal(load_ts)
    incoming = source.select(natural_key, *attributes)
    if existing is None:
        if number_keys:
            inserted = assign_hashed_keys(incoming, [natural_key], surrogate_key)
        else:
            inserted = incoming.withColumn(surrogate_key, F.col(natural_key))
        return conform(inserted.withColumn("dw_load_date", stamp), schema)

    current_max = existing.agg(F.max(surrogate_key)).first()[0] or 0
    old = existing.select(
        natural_key, surrogate_key, *[F.col(a).alias(f"_old_{a}") for a in attributes], F.col("dw_load_date").alias("_old_load")
    )
    new = incoming.select(natural_key, *[F.col(a).alias(f"_new_{a}") for a in attributes], F.lit(True).alias("_in_source"))
    joined = old.join(new, natural_key, "full_outer")
    in_source = F.col("_in_source").isNotNull()
    kept = joined.where(F.col(surrogate_key).isNotNull()).select(
        surrogate_key,
        natural_key,
        *[F.when(in_source, F.col(f"_new_{a}")).otherwise(F.col(f"_old_{a}")).alias(a) for a in attributes],
        F.when(in_source, stamp).otherwise(F.col("_old_load")).alias("dw_load_date"),
    )
    arrivals = joined.where(F.col(surrogate_key).isNull()).select(
        natural_key, *[F.col(f"_new_{a}").alias(a) for a in attributes]
    )
    inserted = assign_hashed_keys(arrivals, [natural_key], surrogate_key, current_max).withColumn("dw_load_date", stamp)
    return conform(kept, schema).unionByName(conform(inserted, schema))


def customer_source(src: Source) -> DataFrame:
    cities = src.cities.select("city_id", "city_name", "region")
    return (
        src.customers.dropDuplicates(["customer_id"])
        .join(cities, "city_id")
        .withColumn("customer_name", full_name(F.col("first_name"), F.col("last_name")))
    )


def product_source(src: Source) -> DataFrame:
    categories = src.categories.select("category_id", "category_name")
    return (
        src.products.dropDuplicates(["product_id"])
        .join(categories, "category_id")
        .withColumnRenamed("unit_price", "current_unit_price")
    )


def branch_source(src: Source) -> DataFrame:
    cities = src.cities.select("city_id", "city_name", "region")
    return src.branches.dropDuplicates(["branch_id"]).join(cities, "city_id")


def employee_source(src: Source) -> DataFrame:
    branches = src.branches.select("branch_id", "branch_name")
    return (
        src.employees.dropDuplicates(["employee_id"])
        .join(branches, "branch_id")
        .withColumn("employee_name", full_name(F.col("first_name"), F.col("last_name")))
    )


def load_dim_customer(
    src: Source, load_ts: dt.datetime, existing: DataFrame | None = None, number_keys: bool = True
) -> DataFrame:
    return scd1(existing, customer_source(src), "customer_id", "customer_key", load_ts, "dim_customer", number_keys)


def load_dim_product(
    src: Source, load_ts: dt.datetime, existing: DataFrame | None = None, number_keys: bool = True
) -> DataFrame:
    return scd1(existing, product_source(src), "product_id", "product_key", load_ts, "dim_product", number_keys)


def load_dim_branch(
    src: Source, load_ts: dt.datetime, existing: DataFrame | None = None, number_keys: bool = True
) -> DataFrame:
    return scd1(existing, branch_source(src), "branch_id", "branch_key", load_ts, "dim_branch", number_keys)


def load_dim_employee(
    src: Source, load_ts: dt.datetime, existing: DataFrame | None = None, number_keys: bool = True
) -> DataFrame:
    return scd1(existing, employee_source(src), "employee_id", "employee_key", load_ts, "dim_employee", number_keys)


def _fact_lines(src: Source, dims: Warehouse) -> DataFrame:
    """The fact's rows without ``sales_key`` and the columns that :func:`_with_fact_amounts` adds."""
    orders = (
        unique_orders(src)
        .withColumn("_day", F.to_date("order_date"))
        .join(dims.dim_date.select(F.col("full_date").alias("_day"), F.col("date_key").alias("order_date_key")), "_day")
        .join(dims.dim_customer.select("customer_id", "customer_key"), "customer_id")
        .join(dims.dim_branch.select("branch_id", "branch_key"), "branch_id")
        .join(dims.dim_employee.select("employee_id", "employee_key"), "employee_id")
        .select(
            "order_id",
            "order_date_key",
            "customer_key",
            "branch_key",
            "employee_key",
            calendar.round_ntz_to_second(F.col("order_date")).alias("order_date_time"),
            F.hour("order_date").cast("tinyint").alias("order_hour"),
            "order_status",
        )
    )
    products = dims.dim_product.select("product_id", "product_key", "unit_cost")
    return (
        unique_lines(src)
        .join(orders, "order_id")
        .join(products, "product_id")
        .select(
            "order_detail_id",
            "order_id",
            "order_date_key",
            "customer_key",
            "product_key",
            "branch_key",
            "employee_key",
            "order_date_time",
            "order_hour",
            "order_status",
            "quantity",
            "unit_price",
            "unit_cost",
            "discount_percent",
        )
    )


def _with_fact_amounts(rows: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Add the amounts, each rounded per line, and ``dw_load_date`` if ``load_ts`` is given."""
    amounts = {
        "gross_sales": money.line_rounded(money.gross()),
        "discount_amount": money.line_rounded(money.discount()),
        "net_sales": money.line_rounded(money.net()),
        "total_cost": money.line_rounded(money.cost()),
        "profit": money.line_rounded(money.profit()),
    }
    return rows.withColumns(amounts | ({"dw_load_date": ntz_literal(load_ts)} if load_ts is not None else {}))


def fact_rows(src: Source, dims: Warehouse, load_ts: dt.datetime | None = None) -> DataFrame:
    """Fact rows without ``sales_key`` (and with ``dw_load_date`` only when ``load_ts`` is given):
    one per distinct line whose order, day, customer, product, branch and employee are in the
    dimensions; amounts rounded per line; cost is the product's current cost."""
    return _with_fact_amounts(_fact_lines(src, dims), load_ts)


def load_fact_sales(src: Source, dims: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Rebuild the fact; ``sales_key`` restarts at 1 and depends only on ``order_detail_id``.

    Numbering reads its input twice (counts per slice, then numbers within slices). The fact rows
    are therefore materialized once first (see :func:`tallyhouse.sources.store.materialize`), so
    the line shuffle and the dimension joins run once and both passes read the same rows. Amounts
    follow from the other columns, so they are neither stored nor moved before the rows have numbers.
    """
    rows = assign_hashed_keys(store.materialize(_fact_lines(src, dims)), ["order_detail_id"], "sales_key")
    return conform(_with_fact_amounts(rows, load_ts), WAREHOUSE_SCHEMAS["fact_sales"])


def _dimensions(src: Source, load_ts: dt.datetime, previous: Warehouse | None = None) -> Warehouse:
    prev = previous.table if previous is not None else (lambda name: None)
    return Warehouse(
        dim_date=load_dim_date(src, prev("dim_date")),
        dim_customer=load_dim_customer(src, load_ts, prev("dim_customer")),
        dim_product=load_dim_product(src, load_ts, prev("dim_product")),
        dim_branch=load_dim_branch(src, load_ts, prev("dim_branch")),
        dim_employee=load_dim_employee(src, load_ts, prev("dim_employee")),
        fact_sales=None,
    )


def build_warehouse(src: Source, load_ts: dt.datetime, previous: Warehouse | None = None) -> Warehouse:
    """All six tables as lazy DataFrames, upserting into ``previous`` when given."""
    dims = _dimensions(src, load_ts, previous)
    return Warehouse(**{**dims.__dict__, "fact_sales": load_fact_sales(src, dims, load_ts)})


def build_preview_warehouse(src: Source, load_ts: dt.datetime, n: int, by_order: bool = False) -> Warehouse:
    """A first load whose fact holds only ``n`` rows: those with the smallest ``sales_key``, or with
    ``by_order`` those of the smallest order ids.

    The key follows from a row's hash slice and its line id, so the first rows are found without
    numbering the fact. They have the keys of a full load, except that with ``by_order`` the keys only
    keep their order.
    """
    dims = _dimensions(src, load_ts)
    rows = fact_rows(src, dims, load_ts)
    place = [*(["order_id"] if by_order else []), hash_slice(["order_detail_id"], slices_for(rows.count())), F.col("order_detail_id")]
    # At most n rows are numbered here.
    first = rows.orderBy(*place).limit(n).withColumn("sales_key", F.row_number().over(Window.orderBy(*place)))
    return Warehouse(**{**dims.__dict__, "fact_sales": conform(first, WAREHOUSE_SCHEMAS["fact_sales"])})


def build_reporting_warehouse(src: Source, load_ts: dt.datetime, statuses: Sequence[str] | None = None) -> Warehouse:
    """The star as reports see it, built in memory from ``src``: the same rows as a first load,
    but dimensions are keyed by their natural ids and the fact carries no ``sales_key``. Reports
    show attributes and measures, never keys, so no numbering pass runs. With ``statuses`` the fact
    holds only their orders, and no others are read.

    The customers and products are written first. Spark splits the rows of a hot key among tasks only
    where it shuffles both sides of a join for that join, not where one side was just de-duplicated."""
    dims = {
        "dim_date": load_dim_date(src),
        "dim_branch": load_dim_branch(src, load_ts, number_keys=False),
        "dim_employee": load_dim_employee(src, load_ts, number_keys=False),
    } | store.side_by_side(
        {
            "dim_customer": lambda: store.materialize(load_dim_customer(src, load_ts, number_keys=False)),
            "dim_product": lambda: store.materialize(load_dim_product(src, load_ts, number_keys=False)),
        }
    )
    partial = Warehouse(**dims, fact_sales=None)
    if statuses is not None:
        src = src.replace(order_headers=src.order_headers.where(F.col("order_status").isin(list(statuses))))
    return Warehouse(**dims, fact_sales=fact_rows(src, partial, load_ts))


def source_counts(src: Source) -> DataFrame:
    """Distinct ids of the four entity tables and distinct line ids, in one job."""
    parts = [
        src.customers.select(F.lit("dim_customer").alias("table_name"), F.col("customer_id").alias("_id")),
        src.products.select(F.lit("dim_product").alias("table_name"), F.col("product_id").alias("_id")),
        src.branches.select(F.lit("dim_branch").alias("table_name"), F.col("branch_id").alias("_id")),
        src.employees.select(F.lit("dim_employee").alias("table_name"), F.col("employee_id").alias("_id")),
        src.order_details.select(F.lit("fact_sales").alias("table_name"), F.col("order_detail_id").alias("_id")),
    ]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return ids.where(F.col("_id").isNotNull()).distinct().groupBy("table_name").agg(F.count(F.lit(1)).alias("source_rows"))


def table_counts(wh: Warehouse, names: Sequence[str] = WAREHOUSE_ORDER) -> DataFrame:
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(n).alias("table_name"), "total_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_load(src: Source, wh: Warehouse) -> DataFrame:
    """Each entity dimension holds at least its source's ids; the fact exactly the source's lines."""
    targets = table_counts(wh, ("dim_customer", "dim_product", "dim_branch", "dim_employee", "fact_sales")).withColumnRenamed(
        "total_rows", "target_rows"
    )
    joined = targets.join(source_counts(src), "table_name", "left").fillna(0, ["source_rows"])
    passed = F.when(
        F.col("table_name") == "fact_sales", F.col("target_rows") == F.col("source_rows")
    ).otherwise(F.col("target_rows") >= F.col("source_rows"))
    return joined.select("table_name", F.col("source_rows").cast("bigint"), "target_rows", passed.alias("passed"))


def load_summary(wh: Warehouse) -> DataFrame:
    return table_counts(wh)


def fact_preview(wh: Warehouse, n: int = 20) -> DataFrame:
    """The ``n`` fact rows with the smallest ``sales_key``."""
    return wh.fact_sales.orderBy("sales_key").limit(n)


def star_join_preview(wh: Warehouse, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows by order id and sales key, joined back to their dimensions.

    The top ``n`` are taken from the fact first, so the dimension joins touch only ``n`` rows.
    """
    first = wh.fact_sales.orderBy("order_id", "sales_key").limit(n)
    return (
        first.join(wh.dim_date.select(F.col("date_key").alias("order_date_key"), "full_date"), "order_date_key")
        .join(wh.dim_customer.select("customer_key", "customer_name"), "customer_key")
        .join(wh.dim_product.select("product_key", "product_name"), "product_key")
        .join(wh.dim_branch.select("branch_key", "branch_name"), "branch_key")
        .join(wh.dim_employee.select("employee_key", "employee_name"), "employee_key")
        .select(
            "order_id",
            "full_date",
            "customer_name",
            "product_name",
            "branch_name",
            "employee_name",
            "order_status",
            "quantity",
            "net_sales",
            "profit",
            "sales_key",
        )
        .orderBy("order_id", "sales_key")
        .drop("sales_key")
    )
