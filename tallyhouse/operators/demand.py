"""Stock against demand: days of cover at recent sales, and next month's expected sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lines import completed_lines
from tallyhouse.operators.views import register_views
from tallyhouse.sources.tables import Source

STOCK_COVER = """
WITH sold AS (
    SELECT product_id, SUM(quantity) AS units
    FROM vw_sales_details
    WHERE is_completed_order = 1
      AND order_date_only > DATE_SUB((SELECT MAX(order_date_only) FROM vw_sales_details), :period_days)
    GROUP BY product_id
)
SELECT
    product_id, product_name, category_name, stock_quantity, stock_status,
    COALESCE(units, 0) AS units_sold,
    CASE WHEN units > 0 THEN
        CAST(CAST(CAST(stock_quantity AS BIGINT) * :period_days AS DECIMAL(26, 6)) / CAST(units AS DECIMAL(20, 0)) AS DECIMAL(18, 1))
    END AS days_of_cover
FROM vw_inventory_status LEFT JOIN sold USING (product_id)
"""

#: Months of history behind a forecast, and the weight of each month relative to the one after it.
HISTORY_MONTHS = 12
OLDER_MONTH = 0.9


def stock_cover(src: Source, period_days: int = 90) -> DataFrame:
    """How long each product's stock lasts if it sells as in the last ``period_days`` days.

    Plain SQL over the reporting views, which are registered under their names in the session.
    """
    register_views(src)
    return src.products.sparkSession.sql(STOCK_COVER, args={"period_days": period_days})


def _expected(months: list[Column], known: int) -> Column:
    """Weighted mean of the monthly units, newest first, over the ``known`` months of history."""
    weights = [OLDER_MONTH**i for i in range(min(known, HISTORY_MONTHS))]
    if not weights:
        return F.lit(0.0)
    total = sum((F.lit(w / sum(weights)) * m for w, m in zip(weights, months)), F.lit(0.0))
    return F.greatest(total, F.lit(0.0))


def forecast_product_demand(src: Source) -> DataFrame:
    """Units expected next month per product, and the same forecast of the last month for comparison.

    A forecast is a weighted mean of up to twelve earlier months, newer months counting more, so one
    unusual month moves it little. Months before the first order are no history.
    """
    months = F.year("order_date") * 12 + F.month("order_date")
    first, last = src.order_headers.agg(F.min(months), F.max(months)).first()
    known = last - first + 1 if last is not None else 0
    ago = F.lit(last) - months
    units = lambda k: F.coalesce(F.sum(F.when(ago == k, F.col("quantity"))), F.lit(0)).cast("bigint").alias(f"m{k}")
    sold = completed_lines(src).where(ago <= HISTORY_MONTHS).groupBy("product_id").agg(*[units(k) for k in range(HISTORY_MONTHS + 1)])
    m = [F.coalesce(f"m{k}", F.lit(0).cast("bigint")) for k in range(HISTORY_MONTHS + 1)]
    return (
        src.products.select("product_id")
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            m[0].alias("actual_units"),
            m[1].alias("previous_units"),
            _expected(m[1:], known - 1).alias("backtest_units"),
            _expected(m, known).alias("forecast_units"),
        )
    )
