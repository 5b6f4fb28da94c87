"""Column expressions shared by the cleaning, feature and report steps."""

from .columns import (
    PRICE_BAND_EDGES,
    complete_row,
    lenient_int,
    lenient_int_sql,
    price_band,
    price_band_sql,
    price_total,
)

__all__ = [
    "PRICE_BAND_EDGES",
    "complete_row",
    "lenient_int",
    "lenient_int_sql",
    "price_band",
    "price_band_sql",
    "price_total",
]
