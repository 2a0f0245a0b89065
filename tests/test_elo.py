"""Elo ratings, pools, history and the final table against a plain sequential loop."""

import os

import pytest
from pyspark.sql import functions as F

from matchlab.operators import elo
from matchlab.sources import loader
from matchlab.sources.tables import read_table


def _brute_force(rows, k=20.0, start=1500.0):
    """One ordered pass over (match_id, date, home, away, result) tuples."""
    ratings, pre = {}, {}
    for mid, _, h, a, r in sorted(rows, key=lambda t: (t[1], t[0])):
        rh, ra = ratings.get(h, start), ratings.get(a, start)
        pre[mid] = (rh, ra, rh - ra)
        e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        s = 1.0 if r == 0 else (0.5 if r == 1 else 0.0)
        ratings[h] = rh + k * (s - e)
        ratings[a] = ra + k * ((1.0 - s) - (1.0 - e))
    return pre, ratings


def _matches(spark, rows):
    return spark.createDataFrame(
        rows, "match_id bigint, match_date date, HomeTeam string, AwayTeam string, Result int, league string")


def test_two_pools_with_unknown_results(spark):
    import datetime as dt
    d = dt.date(2020, 1, 1)
    # made-up fixtures: two leagues that never meet, a null result, one team twice on a day
    rows = [(1, d, "A", "B", 0, "L1"), (2, d, "C", "A", None, "L1"), (3, d + dt.timedelta(1), "B", "C", 1, "L1"),
            (4, d, "X", "Y", 2, "L2"), (5, d + dt.timedelta(2), "Y", "X", 0, "L2"),
            (6, d + dt.timedelta(3), "A", "C", 2, "L1")]
    got = {r["match_id"]: (r["ELO_Home"], r["ELO_Away"], r["ELO_Diff"])
           for r in elo.elo_ratings(_matches(spark, rows).repartition(3)).collect()}
    want, _ = _brute_force([(m, day, h, a, r) for m, day, h, a, r, _ in rows])
    assert set(got) == set(want)
    for mid in want:
        assert got[mid] == pytest.approx(want[mid], abs=1e-9)


def test_pool_spanning_two_competitions(spark):
    import datetime as dt
    d = dt.date(2020, 1, 1)
    # made-up fixtures: team B plays in both competitions, which links them into one pool
    rows = [(10, d, "A", "B", 0, "L1"), (11, d, "X", "Y", 1, "L2"), (12, d + dt.timedelta(1), "B", "X", 2, "L2"),
            (13, d + dt.timedelta(2), "P", "Q", 0, "L3")]
    pools = {r["team"]: (r["pool_id"], r["n_teams"], r["n_matches"])
             for r in elo.elo_pools(_matches(spark, rows)).collect()}
    assert pools["A"] == pools["B"] == pools["X"] == pools["Y"] == (10, 4, 3)
    assert pools["P"] == pools["Q"] == (13, 2, 1)
    got = {r["match_id"]: r["ELO_Home"] for r in elo.elo_ratings(_matches(spark, rows)).collect()}
    want, _ = _brute_force([(m, day, h, a, r) for m, day, h, a, r, _ in rows])
    assert got[12] == pytest.approx(want[12][0], abs=1e-9)


def test_pools_of_one_league_stay_apart(spark):
    import datetime as dt
    d = dt.date(2020, 1, 1)
    # made-up fixtures: two groups of one league that never meet
    rows = [(1, d, "A", "B", 0, "L1"), (2, d, "X", "Y", 1, "L1"), (3, d, "B", "A", 1, "L1")]
    assert {(r.team, r.pool_id) for r in elo.rating_pools(_matches(spark, rows)).collect()} == {
        ("A", 1), ("B", 1), ("X", 2), ("Y", 2)}


def test_a_long_chain_of_teams_is_one_pool(spark):
    import datetime as dt
    # made-up fixtures: each of 301 teams only meets the next one
    rows = [(i, dt.date(2020, 1, 1), f"T{i * 37 % 301}", f"T{(i + 1) * 37 % 301}", 0, "L1") for i in range(300)]
    pools = elo.elo_pools(_matches(spark, rows)).collect()
    assert {(r.pool_id, r.n_teams, r.n_matches) for r in pools} == {(0, 301, 300)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ratings_equal_a_sequential_pass(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    m = loader.load_season_files(read_table(spark, d, "match_rows"), read_table(spark, d, "season_files"))
    rows = [(r["match_id"], r["match_date"], r["HomeTeam"], r["AwayTeam"], r["Result"])
            for r in m.select("match_id", "match_date", "HomeTeam", "AwayTeam", "Result").collect()]
    want, final = _brute_force(rows)
    ratings = elo.elo_ratings(m)
    got = {r["match_id"]: (r["ELO_Home"], r["ELO_Away"], r["ELO_Diff"]) for r in ratings.collect()}
    assert len(got) == len(want)
    worst = max(max(abs(x - y) for x, y in zip(got[k], want[k])) for k in want)
    assert worst < 1e-6
    hist = elo.elo_history(m, ratings)
    sums = hist.groupBy("match_id").agg(F.sum(F.col("rating_after") - F.col("rating_before")).alias("d"))
    assert sums.where(F.abs("d") > 1e-9).count() == 0
    table = {r["team"]: r["rating"] for r in elo.final_elo_table(hist).collect()}
    assert set(table) == set(final)
    assert max(abs(table[t] - final[t]) for t in final) < 1e-6


def test_pools_cover_every_match(spark, data_root):
    d = os.path.join(data_root, "odd")
    m = loader.load_season_files(read_table(spark, d, "match_rows"), read_table(spark, d, "season_files"))
    pools = elo.rating_pools(m)
    crossing = (m.join(pools.select(F.col("team").alias("HomeTeam"), F.col("pool_id").alias("ph")), "HomeTeam")
                .join(pools.select(F.col("team").alias("AwayTeam"), F.col("pool_id").alias("pa")), "AwayTeam")
                .where(F.col("ph") != F.col("pa")))
    assert crossing.count() == 0
    smallest = m.join(pools.select(F.col("team").alias("HomeTeam"), "pool_id"), "HomeTeam") \
        .groupBy("pool_id").agg(F.min("match_id").alias("m"))
    assert smallest.where(F.col("m") != F.col("pool_id")).count() == 0


def test_pools_equal_union_find(spark, data_root):
    d = os.path.join(data_root, "odd")
    m = loader.load_season_files(read_table(spark, d, "match_rows"), read_table(spark, d, "season_files"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = m.select("match_id", "HomeTeam", "AwayTeam").collect()
    for _, h, a in rows:
        ra, rb = find(h), find(a)
        if ra != rb:
            parent[ra] = rb
    smallest, n_matches = {}, {}
    for mid, h, _ in rows:
        c = find(h)
        smallest[c] = min(smallest.get(c, mid), mid)
        n_matches[c] = n_matches.get(c, 0) + 1
    sizes = {}
    for t in parent:
        sizes[find(t)] = sizes.get(find(t), 0) + 1
    got = {r["team"]: (r["pool_id"], r["n_teams"], r["n_matches"]) for r in elo.elo_pools(m).collect()}
    want = {t: (smallest[find(t)], sizes[find(t)], n_matches[find(t)]) for t in parent}
    assert got == want
