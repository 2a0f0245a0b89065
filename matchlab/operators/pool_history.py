"""How rating pools grow together over the seasons, as teams move between competitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.operators.components import connected_components


def pool_history(matches: DataFrame) -> DataFrame:
    """``season_label``, ``pool``, ``n_teams``, ``n_matches`` and ``n_merged``, for each season and pool.

    ``matches`` needs ``season_label``, ``HomeTeam`` and ``AwayTeam``.  A season's pools are the groups of teams
    that matches of this season and all earlier ones connect; ``pool`` is the first team name, ``n_merged`` how
    many pools of the season before it holds (0 for a new one).

    First, each season's own matches are reduced to stars: one connection from every team to the first team
    it is linked to.  Then all seasons are solved at once, as one graph whose nodes are a team in a season: a
    star's connection holds in its own season and all later ones.  So no season starts again from matches.
    """
    folder = storage.run_dir(matches.sparkSession, "pool_history")
    # one row for each season, not for each match
    seasons = matches.select("season_label").distinct().withColumn("season", F.row_number().over(Window.orderBy("season_label")))
    seasons = storage.write_table(seasons, f"{folder}/seasons")
    last = seasons.agg(F.max("season")).first()[0] or 0

    def node(team: str):
        return F.struct("season", F.col(team).alias("team"))

    pairs = storage.write_table(matches.join(seasons, "season_label").groupBy("season", "HomeTeam", "AwayTeam").agg(
        F.count(F.lit(1)).alias("n")), f"{folder}/pairs")
    stars = connected_components(pairs.select(node("HomeTeam").alias("one"), node("AwayTeam").alias("other")), "one", "other").select(
        "node.season", "node.team", F.col("component.team").alias("first"))
    lasting = stars.groupBy("team", "first").agg(F.min("season").alias("season")).select(
        "team", "first", F.explode(F.sequence("season", F.lit(last))).alias("season"))
    pools = storage.write_table(
        connected_components(lasting.select(node("team").alias("one"), node("first").alias("other")), "one", "other").select(
            "node.season", "node.team", F.col("component.team").alias("pool")), f"{folder}/pools")

    played = pairs.groupBy("season", F.col("HomeTeam").alias("team")).agg(F.sum("n").alias("n"))
    before = pools.select((F.col("season") + 1).alias("season"), "team", F.col("pool").alias("earlier"))
    so_far = Window.partitionBy("team").orderBy("season")
    teams = pools.join(played, ["season", "team"], "left").join(before, ["season", "team"], "left").withColumn(
        "n", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    # pools of the season before are counted once each, by their first team
    sizes = teams.groupBy("season", "pool").agg(
        F.count(F.lit(1)).alias("n_teams"), F.sum("n").alias("n_matches"),
        F.count_if(F.col("earlier") == F.col("team")).alias("n_merged"))
    return sizes.join(seasons, "season").select("season_label", "pool", "n_teams", "n_matches", "n_merged")
