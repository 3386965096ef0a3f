"""De-duplicated orders and order lines, the input of every sales figure.

The raw feeds repeat rows: two header rows with the same ``order_id`` are identical copies, and
likewise two line rows with the same ``order_detail_id``. So de-duplicating on the key equals a
full-row ``DISTINCT`` while hashing one column instead of all of them.

Lines are hash-partitioned by ``order_id`` once. Every later step keyed by a set of columns that
includes ``order_id`` is clustered by that partitioning and needs no shuffle of its own: the
de-duplication on ``(order_id, order_detail_id)``, a sort-merge join with the orders (whose own
de-duplication is partitioned the same way), and aggregates to order grain or to
``(product_id, order_id)``. If Spark broadcasts the orders instead, the partitioning survives
the broadcast join. Order ids are never hot (an order has at most a dozen lines), so this one
exchange is free of skew even though a single customer or product may carry a large share of
all rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import money
from tallyhouse.sources.tables import Source

COMPLETED = "Completed"


def unique_orders(src: Source, statuses: Iterable[str] | None = None) -> DataFrame:
    """Distinct order headers, optionally only those whose status is exactly one of ``statuses``."""
    headers = src.order_headers
    if statuses is not None:
        headers = headers.filter(F.col("order_status").isin(list(statuses)))
    return headers.dropDuplicates(["order_id"])


def lines_by_order(src: Source) -> DataFrame:
    """Raw lines hash-partitioned by ``order_id``."""
    return src.order_details.repartition("order_id")


def unique_lines(src: Source) -> DataFrame:
    """Distinct order lines, whether or not their order exists, partitioned by ``order_id``.

    Copies share their ``order_detail_id`` and therefore their ``order_id``, so keying the
    de-duplication on both is the same as keying it on the line id.
    """
    return lines_by_order(src).dropDuplicates(["order_id", "order_detail_id"])


def order_lines(src: Source, statuses: Iterable[str] | None = None) -> DataFrame:
    """Distinct lines joined to their (distinct) order; lines of unknown orders drop out.

    Columns: every line column plus ``customer_id, employee_id, branch_id, order_date,
    order_status``.
    """
    orders = unique_orders(src, statuses)
    lines = lines_by_order(src).join(orders, "order_id", "inner")
    return lines.dropDuplicates(["order_id", "order_detail_id"])


def completed_lines(src: Source) -> DataFrame:
    """Distinct lines of orders whose status is exactly ``'Completed'``; product need not exist."""
    return order_lines(src, [COMPLETED])


def with_product_cost(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the product's current cost; lines of unknown products drop out."""
    return lines.join(products.select("product_id", "unit_cost"), "product_id", "inner")


def with_amounts(lines: DataFrame) -> DataFrame:
    """Add the exact per-line amounts ``gross, disc, net`` and, when ``unit_cost`` is present,
    ``cost`` and ``profit``."""
    cols = {
        "gross": money.gross(),
        "disc": money.discount(),
        "net": money.net(),
    }
    if "unit_cost" in lines.columns:
        cols["cost"] = money.cost()
        cols["profit"] = money.profit()
    return lines.withColumns(cols)
