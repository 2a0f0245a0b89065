"""Elo ratings over the match table.

Ratings are a sequential recurrence: each match reads both teams' latest
ratings.  The unit of parallel work is therefore a *pool*: a connected set
of teams (a chain of matches links any two of them).  Teams of different
pools never influence each other, so pools are rated independently in
parallel.  Within a pool the matches stream through one Python worker in
(match_date, match_id) order, holding only one rating per team; no group is
collected into memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlab.functions.ratings import DEFAULT_K, DEFAULT_START, ELO_SCALE, actual_score, expected_score
from matchlab.operators.components import connected_components


def rating_pools(matches: DataFrame) -> DataFrame:
    """Groups of teams connected by matches: one row per team with its pool.

    ``pool_id`` is the smallest match_id of any match in the pool.  Pairs are
    aggregated first, so the work follows distinct pairings, not matches.
    """
    pairs = matches.groupBy("HomeTeam", "AwayTeam").agg(F.min("match_id").alias("first_match"))
    teams = connected_components(pairs, "HomeTeam", "AwayTeam").withColumnRenamed("node", "team")
    firsts = (pairs.join(teams, F.col("HomeTeam") == F.col("team"))
              .groupBy("component").agg(F.min("first_match").alias("pool_id")))
    return teams.join(firsts, "component").select("team", "pool_id")


def elo_pools(matches: DataFrame, pools: DataFrame | None = None) -> DataFrame:
    """Pools with their sizes: team, pool_id, n_teams, n_matches."""
    pools = rating_pools(matches) if pools is None else pools
    n_teams = pools.groupBy("pool_id").agg(F.count(F.lit(1)).alias("n_teams"))
    n_matches = (matches.select(F.col("HomeTeam").alias("team"), "match_id")
                 .join(pools, "team")
                 .groupBy("pool_id").agg(F.count(F.lit(1)).alias("n_matches")))
    return (pools.join(n_teams, "pool_id").join(n_matches, "pool_id")
            .select("team", "pool_id", "n_teams", "n_matches"))


#: Update factors that are compared unless others are given.
K_FACTORS = (5.0, 10.0, 20.0, 40.0, 80.0)

ELO_SCHEMA = "match_id long, ELO_Home double, ELO_Away double, ELO_Diff double"


def elo_pass(k: float, start: float, skip_unplayed: bool = False):
    """A per-partition Elo fold over rows sorted by (pool, date, match_id)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        current = None
        for pdf in batches:
            n = len(pdf)
            pools = pdf["pool_id"].to_numpy()
            homes = pdf["HomeTeam"].to_numpy()
            aways = pdf["AwayTeam"].to_numpy()
            result = pdf["Result"].fillna(-1).to_numpy()
            pre_h = np.empty(n)
            pre_a = np.empty(n)
            for i in range(n):
                if pools[i] != current:  # no team of one pool plays in another
                    ratings, current = {}, pools[i]
                h, a = homes[i], aways[i]
                rh = ratings.get(h, start)
                ra = ratings.get(a, start)
                pre_h[i] = rh
                pre_a[i] = ra
                if skip_unplayed and result[i] < 0:
                    continue
                e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / ELO_SCALE))
                r = result[i]
                s = 1.0 if r == 0 else (0.5 if r == 1 else 0.0)
                ratings[h] = rh + k * (s - e)
                ratings[a] = ra + k * ((1.0 - s) - (1.0 - e))
            yield pd.DataFrame({"match_id": pdf["match_id"].to_numpy(), "ELO_Home": pre_h,
                                "ELO_Away": pre_a, "ELO_Diff": pre_h - pre_a})

    return run


def elo_ratings(matches: DataFrame, k: float = DEFAULT_K, start: float = DEFAULT_START,
                pools: DataFrame | None = None, skip_unplayed: bool = False) -> DataFrame:
    """Pre-match ratings of both teams and their difference, per match.

    A match without a result counts as an away win, or with ``skip_unplayed`` changes no rating.

    ``pools`` (team, pool_id) may be passed when already known; otherwise the
    connected components are computed.  Matches are hash-partitioned by pool
    and sorted within each partition, so every pool is rated by exactly one
    task in date order, many pools per task.
    """
    return in_pool_order(matches, pools).mapInPandas(elo_pass(k, start, skip_unplayed), ELO_SCHEMA)


def last_ratings(k: float, start: float):
    """Like ``elo_pass``, but for each team its rating after its last match and its number of matches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, tuple[float, int]] = {}
        current = None

        def rated() -> pd.DataFrame:
            return pd.DataFrame({"team": list(ratings), "pool_id": current, "rating": [r for r, _ in ratings.values()],
                                 "matches": [n for _, n in ratings.values()]})

        for pdf in batches:
            for pool, home, away, result in zip(pdf["pool_id"], pdf["HomeTeam"], pdf["AwayTeam"], pdf["Result"].fillna(-1)):
                if pool != current:
                    if ratings:
                        yield rated()
                    ratings, current = {}, pool
                (home_rating, _), (away_rating, _) = ratings.get(home, (start, 0)), ratings.get(away, (start, 0))
                e = 1.0 / (1.0 + 10.0 ** ((away_rating - home_rating) / ELO_SCALE))
                s = 1.0 if result == 0 else 0.5 if result == 1 else 0.0
                for team, rating in ((home, home_rating + k * (s - e)), (away, away_rating + k * ((1.0 - s) - (1.0 - e)))):
                    ratings[team] = rating, ratings.get(team, (start, 0))[1] + 1
        if ratings:
            yield rated()

    return run


def in_pool_order(matches: DataFrame, pools: DataFrame | None) -> DataFrame:
    """The matches of each pool in one partition, in date order."""
    if pools is None:
        pools = rating_pools(matches)
    narrow = (matches.select("match_id", "match_date", "HomeTeam", "AwayTeam", "Result")
              .join(pools.select(F.col("team").alias("HomeTeam"), "pool_id"), "HomeTeam"))
    return narrow.repartition("pool_id").sortWithinPartitions("pool_id", "match_date", "match_id")


def compare_k_factors(matches: DataFrame, k_factors: Sequence[float] = K_FACTORS, start: float = DEFAULT_START,
                      pools: DataFrame | None = None) -> DataFrame:
    """How well ratings foresee results with each update factor: ``k_factor``, ``n``, ``mean_squared_error``.

    One pass in date order carries a rating for each factor and team, so more factors cost no further
    shuffle.  The error is that of the home side's expected score; matches without a result change ratings
    like an away win, but aren't scored.  Without any scored match, the error is null.
    """
    factors = np.array(k_factors, float)
    if len(factors) == 0 or len(np.unique(factors)) < len(factors):
        raise ValueError("k_factors must be distinct numbers")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, np.ndarray] = {}
        current, n, errors = None, 0, np.zeros(len(factors))
        for pdf in batches:
            rows = zip(pdf["pool_id"], pdf["HomeTeam"], pdf["AwayTeam"], pdf["Result"].fillna(-1))
            for pool, home, away, result in rows:
                if pool != current:
                    ratings, current = {}, pool
                home_rating, away_rating = ratings.get(home, start), ratings.get(away, start)
                miss = (1.0 if result == 0 else 0.5 if result == 1 else 0.0) - 1.0 / (1.0 + 10.0 ** ((away_rating - home_rating) / ELO_SCALE))
                if result >= 0:
                    n += 1
                    errors += miss * miss
                change = factors * miss
                ratings[home] = home_rating + change
                ratings[away] = away_rating - change
        yield pd.DataFrame({"k_factor": factors, "matches": n, "errors": errors})

    sums = in_pool_order(matches, pools).mapInPandas(run, "k_factor double, matches long, errors double")
    none = matches.sparkSession.createDataFrame([(float(k), 0, 0.0) for k in factors], sums.schema)  # no matches, no tasks
    return sums.unionAll(none).groupBy("k_factor").agg(F.sum("matches").alias("n"), F.sum("errors").alias("errors")).select(
        "k_factor", "n", F.try_divide("errors", "n").alias("mean_squared_error"))


def elo_expected_score(ratings: DataFrame) -> DataFrame:
    e = expected_score(F.col("ELO_Home"), F.col("ELO_Away"))
    return ratings.select("match_id", e.alias("E_home"), (F.lit(1.0) - e).alias("E_away"))


def elo_history(matches: DataFrame, ratings: DataFrame, k: float = DEFAULT_K) -> DataFrame:
    """Each team's rating before and after every match it played."""
    joined = matches.select("match_id", "match_date", "league", "HomeTeam", "AwayTeam", "Result") \
        .join(ratings, "match_id")
    e = expected_score(F.col("ELO_Home"), F.col("ELO_Away"))
    s = actual_score(F.col("Result"))
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("HomeTeam").alias("Team"),
                 F.col("ELO_Home").alias("rating_before"),
                 (F.col("ELO_Home") + F.lit(k) * (s - e)).alias("rating_after")),
        F.struct(F.lit("away").alias("side"), F.col("AwayTeam").alias("Team"),
                 F.col("ELO_Away").alias("rating_before"),
                 (F.col("ELO_Away") + F.lit(k) * ((1 - s) - (1 - e))).alias("rating_after")))
    return joined.select("match_id", "match_date", "league", F.inline(sides))


def final_elo_table(history: DataFrame) -> DataFrame:
    """Rating after each team's last match, its match count, league and rank.

    The per-team reduction is a partial aggregate (``max_by`` over the match
    order); only the small per-team result is ranked within leagues.
    """
    last = (history.groupBy(F.col("Team").alias("team"))
            .agg(F.max_by(F.struct("rating_after", "league"),
                          F.struct("match_date", "match_id", F.col("side") == "away")).alias("last"),
                 F.count(F.lit(1)).alias("matches"))
            .select("team", F.col("last.league").alias("league"),
                    F.col("last.rating_after").alias("rating"), "matches"))
    w = Window.partitionBy("league").orderBy(F.col("rating").desc())
    return last.withColumn("rank", F.dense_rank().over(w).cast("int"))
