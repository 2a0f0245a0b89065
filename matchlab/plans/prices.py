"""How prices are distributed, from summaries that can be added up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.functions.odds import clean_price
from matchlab.sources.loader import typed_matches

#: The home, draw and away prices of three bookmakers, the market's average and its best.
PRICES = tuple(f"{source}{outcome}" for source in ("B365", "BW", "PS", "Avg", "Max") for outcome in "HDA")

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

#: Size of a sketch.  Up to so many values are kept exactly; beyond, ranks are off by 0.3 % at most in 99 of 100 cases.
SKETCH_SIZE = 2000


def summarise_prices(lines: DataFrame) -> DataFrame:
    """A count and a quantile sketch for each ``league``, ``season_label`` and ``price`` (the column's name).

    ``lines`` are current lines with ``season_label`` and all price columns; those that are no match, and
    prices that are null, NaN or not positive, are left out.
    """
    own = {f"price_{name}": clean_price(F.col(name)) for name in PRICES}
    matches = typed_matches(lines.withColumns(own), carry=("season_label", *own))
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("price"), F.col(f"price_{name}").alias("value")) for name in PRICES]))
    return matches.select("league", "season_label", values).where("value is not null").groupBy("league", "season_label", "price").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def price_distribution(summaries: DataFrame) -> DataFrame:
    """``n`` and five quantiles per league, season and price, per league and price, and per price alone.

    Only summaries are read, so a new season takes no more than adding its own to the stored ones; several
    summaries of one season are merged as well.  What a row covers as a whole is null in it.
    """
    def totals(*keys: str) -> DataFrame:
        merged = summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        names = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("league", "season_label", "price")]
        return merged.select(*names, "n", *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])

    return reduce(DataFrame.unionAll, [totals("league", "season_label", "price"), totals("league", "price"), totals("price")])
