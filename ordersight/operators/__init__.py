"""Reusable DataFrame operators: each takes DataFrames and returns a DataFrame.

* ``cleaning`` - trip and order-line cleaning, delivered orders, line folding.
* ``ranking`` - top rows per group with ties, overall maxima, rows relative to a date.
* ``periods`` - counts per hour, weekday or week; waits in minutes.
* ``lists`` - id-list explosion, ordered and labelled name lists.
* ``ingredients`` - what a line or an order's pizza carries.
* ``pricing`` - loyalty points.
* ``lookups`` - bounded id-to-name dictionaries.
* ``dealing`` - rows dealt out by key, so that a task's memory stays small.
* ``history`` - sums and maxima of all that came before, over long histories.
"""

from ordersight.operators.cleaning import clean_order_lines, clean_trips, delivered_trips, lines_of_delivered
from ordersight.operators.history import so_far
from ordersight.operators.ingredients import pair_items, with_line_items
from ordersight.operators.lists import explode_tokens, ordered_list
from ordersight.operators.lookups import dictionary
from ordersight.operators.periods import count_by_period, with_minutes_between
from ordersight.operators.pricing import points
from ordersight.operators.ranking import keep_max, keep_min, relative_to_anchor, top_one, top_per_group

__all__ = [
    "clean_order_lines",
    "clean_trips",
    "count_by_period",
    "delivered_trips",
    "dictionary",
    "explode_tokens",
    "keep_max",
    "keep_min",
    "lines_of_delivered",
    "ordered_list",
    "pair_items",
    "points",
    "relative_to_anchor",
    "so_far",
    "top_one",
    "top_per_group",
    "with_line_items",
    "with_minutes_between",
]
