"""Column expressions shared by the marts: money, ratios, ladders and flags.

Money stays decimal through every product and sum, and is turned into a
double only at the end, so totals are exact. Ratios divide doubles made from
exact operands. Everything here is a built-in Catalyst expression, so it runs
inside whole-stage code generation; there is no Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c: Column | str) -> Column:
    return col(c).cast("double")


def gross_revenue(price: Column | str = "extended_price") -> Column:
    return col(price)


def discount_amount(price: Column | str = "extended_price",
                    discount: Column | str = "discount") -> Column:
    return col(price) * col(discount)


def net_revenue(price: Column | str = "extended_price",
                discount: Column | str = "discount") -> Column:
    return col(price) * (F.lit(Decimal("1")) - col(discount))


def tax_amount(price: Column | str = "extended_price",
               discount: Column | str = "discount",
               tax: Column | str = "tax") -> Column:
    """Tax is charged on the net (discounted) amount."""
    return net_revenue(price, discount) * col(tax)


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """numerator / divisor as a double; NULL unless the divisor is > 0."""
    d = col(divisor)
    return F.when(d > 0, F.try_divide(dbl(numerator), dbl(d)))


def ratio_nonzero(numerator: Column | str, divisor: Column | str) -> Column:
    """numerator / divisor as a double; NULL only when the divisor is 0 or NULL."""
    d = col(divisor)
    return F.when(d != 0, F.try_divide(dbl(numerator), dbl(d)))


def ladder(steps: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching step wins; a NULL input falls through to ``default``."""
    expr = None
    for cond, label in steps:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def above(value: Column | str, cuts: Sequence[tuple[float | int, str]], default: str) -> Column:
    """Ladder of ``value > cut`` steps, in the given order."""
    v = col(value)
    return ladder([(v > F.lit(c), label) for c, label in cuts], default)


def below(value: Column | str, cuts: Sequence[tuple[float | int, str]], default: str) -> Column:
    """Ladder of ``value < cut`` steps, in the given order."""
    v = col(value)
    return ladder([(v < F.lit(c), label) for c, label in cuts], default)


def at_most(value: Column | str, cuts: Sequence[tuple[float | int, str]], default: str) -> Column:
    """Ladder of ``value <= cut`` steps, in the given order."""
    v = col(value)
    return ladder([(v <= F.lit(c), label) for c, label in cuts], default)


def flag(predicate: Column) -> Column:
    """True or false, never NULL: a NULL predicate is false."""
    return F.coalesce(predicate, F.lit(False))


def count_if(predicate: Column) -> Column:
    """Rows where the predicate holds; 0 for no rows or only NULL rows."""
    return F.coalesce(F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def mean_of_decimal(value: Column | str) -> Column:
    """Mean as double(sum) / count, exact up to the final division."""
    v = col(value)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


# Class ladders shared by several marts (limits and labels as documented).
ORDER_SIZE_CUTS = [(100, "Large Order"), (50, "Medium Order")]
ORDER_SIZE_DEFAULT = "Small Order"

FULFILLMENT_SPEED = [(7, "Fast Fulfillment"), (14, "Standard Fulfillment"), (30, "Slow Fulfillment")]
FULFILLMENT_SPEED_DEFAULT = "Delayed Fulfillment"
COMMITMENT_ACCURACY = [(3, "On Time"), (7, "Slightly Delayed"), (14, "Delayed")]
COMMITMENT_ACCURACY_DEFAULT = "Significantly Delayed"
DELIVERY_SPEED = [(3, "Fast Delivery"), (7, "Standard Delivery"), (14, "Slow Delivery")]
DELIVERY_SPEED_DEFAULT = "Very Slow Delivery"


def order_size_category(quantity: Column | str = "quantity") -> Column:
    return above(quantity, ORDER_SIZE_CUTS, ORDER_SIZE_DEFAULT)


def fulfillment_speed(days: Column | str) -> Column:
    return at_most(days, FULFILLMENT_SPEED, FULFILLMENT_SPEED_DEFAULT)


def commitment_accuracy(days: Column | str) -> Column:
    return at_most(days, COMMITMENT_ACCURACY, COMMITMENT_ACCURACY_DEFAULT)


def delivery_speed(days: Column | str) -> Column:
    return at_most(days, DELIVERY_SPEED, DELIVERY_SPEED_DEFAULT)


def speed_flags(order_to_ship: Column | str, commit_to_ship: Column | str,
                ship_to_receipt: Column | str) -> dict[str, Column]:
    """The six service flags on three day gaps; false when a gap is NULL."""
    o, c, s = col(order_to_ship), col(commit_to_ship), col(ship_to_receipt)
    return {
        "is_fast_fulfillment": flag(o <= 7),
        "is_on_time_commitment": flag(c <= 3),
        "is_fast_delivery": flag(s <= 3),
        "is_delayed_fulfillment": flag(o > 30),
        "is_late_commitment": flag(c > 14),
        "is_slow_delivery": flag(s > 14),
    }


def priority_category(priority: Column | str = "order_priority") -> Column:
    p = col(priority)
    return ladder([(p.isin("1-URGENT", "2-HIGH"), "High Priority"),
                   (p == "3-MEDIUM", "Medium Priority")], "Low Priority")


def shipping_method_category(mode: Column | str = "ship_mode") -> Column:
    m = col(mode)
    return ladder([(m == "AIR", "Air Freight"), (m == "TRUCK", "Ground Transport"),
                   (m == "MAIL", "Mail Service"), (m == "SHIP", "Sea Freight")], "Other")


def days_between(start: Column | str, end: Column | str) -> Column:
    """end - start in days (negative when end is earlier); NULL if either is NULL."""
    return F.datediff(col(end), col(start))
