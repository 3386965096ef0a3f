"""Declared schemas of the operational and warehouse tables, and typed readers.

Every table is read under an explicit ``StructType`` (no inference), so a file with a drifted
type fails at read time instead of producing silently different arithmetic downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.session import bound_tasks

ID = T.LongType()
MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
AMOUNT = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


OPERATIONAL_SCHEMAS: dict[str, T.StructType] = {
    "cities": _schema(("city_id", ID), ("city_name", T.StringType()), ("region", T.StringType())),
    "categories": _schema(
        ("category_id", ID),
        ("category_name", T.StringType()),
        ("description", T.StringType()),
        ("is_active", T.BooleanType()),
    ),
    "branches": _schema(
        ("branch_id", ID),
        ("branch_name", T.StringType()),
        ("city_id", ID),
        ("address", T.StringType()),
        ("phone", T.StringType()),
        ("opening_date", T.DateType()),
        ("is_active", T.BooleanType()),
    ),
    "products": _schema(
        ("product_id", ID),
        ("product_name", T.StringType()),
        ("category_id", ID),
        ("unit_price", MONEY),
        ("unit_cost", MONEY),
        ("stock_quantity", T.IntegerType()),
        ("is_active", T.BooleanType()),
    ),
    "employees": _schema(
        ("employee_id", ID),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("hire_date", T.DateType()),
        ("salary", MONEY),
        ("branch_id", ID),
        ("is_active", T.BooleanType()),
    ),
    "customers": _schema(
        ("customer_id", ID),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("city_id", ID),
        ("registration_date", T.DateType()),
        ("is_active", T.BooleanType()),
    ),
    "order_headers": _schema(
        ("order_id", ID),
        ("customer_id", ID),
        ("employee_id", ID),
        ("branch_id", ID),
        ("order_date", T.TimestampNTZType()),
        ("order_status", T.StringType()),
    ),
    "order_details": _schema(
        ("order_detail_id", ID),
        ("order_id", ID),
        ("product_id", ID),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("discount_percent", PERCENT),
    ),
}

# Table name -> its key column (the first column).
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in OPERATIONAL_SCHEMAS.items()}

# Order in which row-count profiles list the operational tables.
TABLE_ORDER = (
    "cities",
    "branches",
    "categories",
    "products",
    "employees",
    "customers",
    "order_headers",
    "order_details",
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", T.IntegerType()),
        ("full_date", T.DateType()),
        ("calendar_year", T.ShortType()),
        ("calendar_quarter", T.ByteType()),
        ("month_number", T.ByteType()),
        ("month_name", T.StringType()),
        ("year_month", T.StringType()),
        ("day_of_month", T.ByteType()),
        ("day_of_week_number", T.ByteType()),
        ("day_name", T.StringType()),
        ("is_weekend", T.BooleanType()),
    ),
    "dim_customer": _schema(
        ("customer_key", ID),
        ("customer_id", ID),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("customer_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("city_id", ID),
        ("city_name", T.StringType()),
        ("region", T.StringType()),
        ("registration_date", T.DateType()),
        ("is_active", T.BooleanType()),
        ("dw_load_date", T.TimestampNTZType()),
    ),
    "dim_product": _schema(
        ("product_key", ID),
        ("product_id", ID),
        ("product_name", T.StringType()),
        ("category_id", ID),
        ("category_name", T.StringType()),
        ("current_unit_price", MONEY),
        ("unit_cost", MONEY),
        ("stock_quantity", T.IntegerType()),
        ("is_active", T.BooleanType()),
        ("dw_load_date", T.TimestampNTZType()),
    ),
    "dim_branch": _schema(
        ("branch_key", ID),
        ("branch_id", ID),
        ("branch_name", T.StringType()),
        ("city_id", ID),
        ("city_name", T.StringType()),
        ("region", T.StringType()),
        ("address", T.StringType()),
        ("phone", T.StringType()),
        ("opening_date", T.DateType()),
        ("is_active", T.BooleanType()),
        ("dw_load_date", T.TimestampNTZType()),
    ),
    "dim_employee": _schema(
        ("employee_key", ID),
        ("employee_id", ID),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("employee_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("hire_date", T.DateType()),
        ("salary", MONEY),
        ("branch_id", ID),
        ("branch_name", T.StringType()),
        ("is_active", T.BooleanType()),
        ("dw_load_date", T.TimestampNTZType()),
    ),
    "fact_sales": _schema(
        ("sales_key", ID),
        ("order_detail_id", ID),
        ("order_id", ID),
        ("order_date_key", T.IntegerType()),
        ("customer_key", ID),
        ("product_key", ID),
        ("branch_key", ID),
        ("employee_key", ID),
        ("order_date_time", T.TimestampNTZType()),
        ("order_hour", T.ByteType()),
        ("order_status", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("unit_cost", MONEY),
        ("discount_percent", PERCENT),
        ("gross_sales", AMOUNT),
        ("discount_amount", AMOUNT),
        ("net_sales", AMOUNT),
        ("total_cost", AMOUNT),
        ("profit", AMOUNT),
        ("dw_load_date", T.TimestampNTZType()),
    ),
}

WAREHOUSE_ORDER = ("dim_date", "dim_customer", "dim_product", "dim_branch", "dim_employee", "fact_sales")


@dataclass(frozen=True)
class Source:
    """The eight operational tables as lazy DataFrames."""

    cities: DataFrame
    categories: DataFrame
    branches: DataFrame
    products: DataFrame
    employees: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    order_details: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Source":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Source(**current)


@dataclass(frozen=True)
class Warehouse:
    """The six star-schema tables as lazy DataFrames."""

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_branch: DataFrame
    dim_employee: DataFrame
    fact_sales: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one operational table from ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(OPERATIONAL_SCHEMAS[name]).parquet(table_path(root, name))


def read_source(spark: SparkSession, root: str) -> Source:
    """Read all eight operational tables from a folder of ``<name>.parquet`` files.

    The session's tasks are kept small, see :func:`tallyhouse.session.bound_tasks`."""
    bound_tasks(spark)
    return Source(**{name: read_table(spark, root, name) for name in OPERATIONAL_SCHEMAS})


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to exactly ``schema``'s names, order and types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
