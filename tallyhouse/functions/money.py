"""Exact decimal money arithmetic.

All amounts stay in ``DecimalType``: a Python float literal would silently turn a decimal
expression into a double. Per line, with ``q`` the quantity, ``p`` the line's unit price,
``d`` the discount percentage (0-100) and ``c`` the product's current unit cost:

* gross    = q * p
* discount = gross * d / 100
* net      = gross * (100 - d) / 100
* cost     = q * c
* profit   = net - cost            (from the unrounded net)

Two rounding rules exist and both are kept: analyses sum the exact amounts and round once
(:func:`rounded_sum`), reporting views and the fact round every line (:func:`line_rounded`).
Casting to a decimal rounds half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)


def _hundred() -> Column:
    return F.lit(Decimal(100))


def _one_hundredth() -> Column:
    return F.lit(Decimal("0.01"))


# Wide enough for any realistic sum (20 integer digits) while leaving a division at least
# twelve fractional digits, so rounding the quotient to two places never rounds twice.
_RATIO_OPERAND = T.DecimalType(26, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    return _col(quantity) * _col(unit_price)


def discount(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount_percent: Column | str = "discount_percent",
) -> Column:
    return gross(quantity, unit_price) * _col(discount_percent) * _one_hundredth()


def net(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount_percent: Column | str = "discount_percent",
) -> Column:
    return gross(quantity, unit_price) * (_hundred() - _col(discount_percent)) * _one_hundredth()


def cost(quantity: Column | str = "quantity", unit_cost: Column | str = "unit_cost") -> Column:
    return _col(quantity) * _col(unit_cost)


def profit(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount_percent: Column | str = "discount_percent",
    unit_cost: Column | str = "unit_cost",
) -> Column:
    return net(quantity, unit_price, discount_percent) - cost(quantity, unit_cost)


def round_amount(c: Column, dtype: T.DecimalType = AMOUNT) -> Column:
    """Round to the scale of ``dtype``, halves away from zero."""
    return c.cast(dtype)


def rounded_sum(c: Column) -> Column:
    """Sum exact amounts, then round once to two places."""
    return round_amount(F.sum(c))


def line_rounded(c: Column) -> Column:
    """Round one line's amount on its own to two places."""
    return round_amount(c)


def percent(numerator: Column, denominator: Column, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """``numerator * 100 / denominator`` rounded half away from zero; NULL when the divisor is 0.

    Operands are exact decimals or integer counts; the numerator is scaled before the division so
    the quotient keeps enough digits to be rounded only once.
    """
    scaled = (numerator.cast(_RATIO_OPERAND) * _hundred()).cast(_RATIO_OPERAND)
    return F.try_divide(scaled, denominator.cast(_RATIO_OPERAND)).cast(dtype)


def exact_mean(total: Column, count: Column, dtype: T.DecimalType = AMOUNT) -> Column:
    """``total / count`` rounded half away from zero; NULL when ``count`` is 0."""
    return F.try_divide(total.cast(_RATIO_OPERAND), count.cast(T.DecimalType(20, 0))).cast(dtype)
