"""Price quantiles from merged sketches, against the sorted prices themselves; all prices are made up."""

import random
from bisect import bisect_left, bisect_right

from matchlab.plans import prices

LINES = ("row_id long, file_name string, competition_code string, season_label string, Date string, HomeTeam string, AwayTeam string, "
         "FTHG int, FTAG int, FTR string, " + ", ".join(f"{name} double" for name in prices.PRICES))


def line(i, league, season, home, *values, away="Elm"):
    return (i, "f.csv", league, season, "16/08/2014", home, away, 1, 0, "H", *values, *[None] * (len(prices.PRICES) - len(values)))


def test_quantiles_and_totals(spark):
    draw = random.Random(2)
    rows = [line(i, draw.choice("AAB"), draw.choice(["2013-14", "2014-15"]), "Ash", round(1 + draw.expovariate(0.5), 2), draw.choice(
        [3.0, 3.0, 3.5, None, 0.0, -2.0, float("nan")])) for i in range(12_000)]
    rows += [line(90_000, "A", "2013-14", " ", 1000.0), line(90_001, "A", "2013-14", "Ash", 1000.0, away=None)]
    lines = spark.createDataFrame(rows, LINES).repartition(6)
    parts = [prices.summarise_prices(lines.where(f"row_id % 2 = {i}")) for i in range(2)]  # delivered one after the other
    expected = {}
    for row in rows[:12_000]:
        for name, value in zip(prices.PRICES, row[10:]):
            if value is not None and value > 0:
                for key in ((row[2], row[3], name), (row[2], None, name), (None, None, name)):
                    expected.setdefault(key, []).append(value)
    found = {(row.league, row.season_label, row.price): row for row in prices.price_distribution(parts[0].unionAll(parts[1])).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        values.sort()
        assert found[key].n == len(values)
        for name, q in prices.QUANTILES.items():
            below, until = (side(values, found[key][name]) / len(values) for side in (bisect_left, bisect_right))
            assert below < until and below <= q + 0.01 and until >= q - 0.01


def test_no_lines(spark):
    assert prices.price_distribution(prices.summarise_prices(spark.createDataFrame([], LINES))).count() == 0
