"""Points for loyalty purchases and prices for order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per dollar, and the multiplier for the bonus product or a promotion day.
POINTS_PER_DOLLAR = 10
BONUS_MULTIPLIER = 2
BONUS_PRODUCT_ID = 1


def points(price: Column, doubled: Column, rate: int = POINTS_PER_DOLLAR,
           multiplier: int = BONUS_MULTIPLIER) -> Column:
    """``price * rate``, times ``multiplier`` when ``doubled`` holds; bonuses never stack.

    NULL when the price is NULL (an unpriced purchase earns nothing).
    """
    factor = F.when(F.coalesce(doubled, F.lit(False)), F.lit(multiplier)).otherwise(F.lit(1))
    return price.cast("bigint") * F.lit(rate) * factor


def is_bonus_product(product_id: Column, bonus_product_id: int = BONUS_PRODUCT_ID) -> Column:
    return product_id == F.lit(bonus_product_id)
