"""Bookmaker prices: cleaning, favourites and implied probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_price(price: Column) -> Column:
    """A decimal price, with NaN, zero and negative values made null."""
    return F.when(~F.isnan(price) & (price > 0), price.cast("double"))


def home_favourite(home_price: Column, away_price: Column) -> Column:
    """1 if both prices are known and the home price is strictly lower, else 0."""
    return F.when(home_price.isNotNull() & away_price.isNotNull() & (home_price < away_price), 1
                  ).otherwise(0).cast("int")


def implied_probabilities(home: Column, draw: Column, away: Column) -> tuple[Column, Column, Column]:
    """Raw implied probabilities 1 / price; a null (or zero) price gives null."""
    return tuple(F.try_divide(F.lit(1.0), p) for p in (home, draw, away))


def margin_free_probabilities(raw_home: Column, raw_draw: Column, raw_away: Column
                              ) -> tuple[Column, Column, Column]:
    """Divide each raw probability by the sum of the known ones.

    Missing outcomes stay null and the known ones sum to one; with no known
    price all three are null.
    """
    total = (F.coalesce(raw_home, F.lit(0.0)) + F.coalesce(raw_draw, F.lit(0.0))
             + F.coalesce(raw_away, F.lit(0.0)))
    return tuple(F.try_divide(p, F.when(total > 0, total)) for p in (raw_home, raw_draw, raw_away))
