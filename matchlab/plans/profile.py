"""Profiling reports over the match and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlab.functions.odds import implied_probabilities
from matchlab.operators.form import team_match_rows


def matches_per_season(matches: DataFrame) -> DataFrame:
    """Match count per season file, most frequent first."""
    return (matches.groupBy("SeasonFile").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("SeasonFile")))


def outcome_distribution(matches: DataFrame) -> DataFrame:
    """Count and share of H, D and A among matches with a known result."""
    counts = (matches.where(F.col("Result").isNotNull())
              .groupBy("FTR").agg(F.count(F.lit(1)).alias("n")))
    # at most three rows reach this unpartitioned window
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def order_matches(matches: DataFrame, by_season: bool = False) -> DataFrame:
    """All matches with a 1-based position in chronological order.

    A global ``row_number`` would put every row in one task.  Instead the
    rows are range-partitioned and sorted on the order key, each row gets its
    index inside its partition, and a tiny per-partition count table (one
    row per partition, so its size is bounded by the partition count) supplies
    the offsets.  The ordered rows are checkpointed first so both uses see the
    same partitioning.
    """
    from matchlab.storage import ensure_checkpoint_dir
    ensure_checkpoint_dir(matches.sparkSession)
    keys = (["SeasonFile"] if by_season else []) + ["match_date", "match_id"]
    ordered = (matches.select("match_id", "match_date", "SeasonFile")
               .repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("_tag", F.monotonically_increasing_id())
               .checkpoint())
    part = F.shiftright("_tag", 33)
    index = F.col("_tag").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), part == F.col("_part"))
            .select((F.col("_offset") + index + 1).alias("position"), "match_id", "match_date", "SeasonFile"))


def preview_matches(features: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` matches by date with teams, result and market probabilities."""
    return (features.orderBy("match_date", "match_id").limit(n)
            .select("match_id", "match_date", "HomeTeam", "AwayTeam", "FTR", "p_home", "p_draw", "p_away"))


def duplicate_match_report(matches: DataFrame) -> DataFrame:
    """Groups of (SeasonFile, date, teams) holding more than one match."""
    keys = ["SeasonFile", "match_date", "HomeTeam", "AwayTeam"]
    return (matches.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.min("match_id").alias("min_match_id"),
                 F.max("match_id").alias("max_match_id"))
            .where(F.col("n") > 1))


def team_double_booking(matches: DataFrame) -> DataFrame:
    """Teams with more than one match on one day, with the sorted match ids.

    Days are first counted with a partial aggregate; only rows of the
    flagged (team, day) groups are then gathered into id lists.
    """
    rows = team_match_rows(matches).select("Team", "match_date", "match_id")
    flagged = (rows.groupBy("Team", "match_date").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1))
    listed = (rows.join(flagged.select("Team", "match_date"), ["Team", "match_date"], "left_semi")
              .groupBy("Team", "match_date")
              .agg(F.array_sort(F.collect_list("match_id")).alias("match_ids")))
    return flagged.join(listed, ["Team", "match_date"]).select("Team", "match_date", "n", "match_ids")


def season_end_strength(matches: DataFrame) -> DataFrame:
    """Games and end-of-season means of goals for, against and points per team and season."""
    return (team_match_rows(matches).groupBy("SeasonFile", "Team")
            .agg(F.count(F.lit(1)).alias("games"), F.avg("GF").alias("GF_avg"),
                 F.avg("GA").alias("GA_avg"), F.avg("Points").alias("PTS_avg")))


def bookmaker_margin(matches: DataFrame) -> DataFrame:
    """Mean and maximum overround per league and season, over fully priced matches."""
    raw = implied_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    over = raw[0] + raw[1] + raw[2]
    return (matches.where(raw[0].isNotNull() & raw[1].isNotNull() & raw[2].isNotNull())
            .groupBy("league", "SeasonFile")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(over).alias("mean_overround"),
                 F.max(over).alias("max_overround")))


def competition_profile(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Seasons, teams, matches and result shares per competition.

    Distinct counts are computed as distinct (league, value) pairs followed by
    a count, i.e. two partial aggregates instead of one exact distinct
    aggregate holding every value of a league in one buffer.
    """
    per_league = matches.groupBy("league").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count(F.when(F.col("Result") == 0, 1)).alias("_h"),
        F.count(F.when(F.col("Result") == 1, 1)).alias("_d"),
        F.count(F.when(F.col("Result") == 2, 1)).alias("_a"))
    seasons = (matches.select("league", "SeasonFile").distinct()
               .groupBy("league").agg(F.count(F.lit(1)).alias("n_seasons")))
    teams = (matches.select("league", F.explode(F.array("HomeTeam", "AwayTeam")).alias("team")).distinct()
             .groupBy("league").agg(F.count(F.lit(1)).alias("n_teams")))
    known = F.col("_h") + F.col("_d") + F.col("_a")
    stats = per_league.join(seasons, "league").join(teams, "league")
    # no broadcast hint: adaptive execution broadcasts the competition list
    # once it has measured it as small
    return (competitions.select("competition_code", "competition_name")
            .join(stats, F.col("competition_code") == F.col("league"), "left")
            .select("competition_code", "competition_name",
                    F.coalesce("n_seasons", F.lit(0)).cast("long").alias("n_seasons"),
                    F.coalesce("n_teams", F.lit(0)).cast("long").alias("n_teams"),
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
                    *[F.when(known > 0, F.col(c) / known).alias(n)
                      for c, n in (("_h", "share_h"), ("_d", "share_d"), ("_a", "share_a"))]))


# DuckDB statements for the same reports over the tables registered under their names.
def _matches_sql(select: str) -> str:
    from matchlab.sources.loader import MATCHES_CTE_SQL
    return f"WITH {MATCHES_CTE_SQL}\n{select}"


MATCHES_PER_SEASON_SQL = _matches_sql(
    "SELECT SeasonFile, count(*) AS n FROM matches GROUP BY SeasonFile ORDER BY n DESC, SeasonFile")
OUTCOME_DISTRIBUTION_SQL = _matches_sql(
    "SELECT FTR, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
    "FROM matches WHERE Result IS NOT NULL GROUP BY FTR")
ORDERED_MATCHES_SQL = _matches_sql(
    "SELECT row_number() OVER (ORDER BY match_date, match_id) AS position, match_id, match_date, SeasonFile "
    "FROM matches")
DUPLICATE_MATCHES_SQL = _matches_sql(
    "SELECT SeasonFile, match_date, HomeTeam, AwayTeam, count(*) AS n, min(match_id) AS min_match_id, "
    "max(match_id) AS max_match_id FROM matches GROUP BY ALL HAVING count(*) > 1")
TEAM_DOUBLE_BOOKING_SQL = _matches_sql(
    "SELECT Team, match_date, count(*) AS n, list(match_id ORDER BY match_id) AS match_ids FROM ("
    "SELECT HomeTeam AS Team, match_date, match_id FROM matches UNION ALL "
    "SELECT AwayTeam, match_date, match_id FROM matches) GROUP BY Team, match_date HAVING count(*) > 1")
SEASON_END_STRENGTH_SQL = _matches_sql(
    "SELECT SeasonFile, Team, count(*) AS games, avg(GF) AS GF_avg, avg(GA) AS GA_avg, avg(Points) AS PTS_avg "
    "FROM (SELECT SeasonFile, HomeTeam AS Team, FTHG AS GF, FTAG AS GA, "
    "CASE Result WHEN 0 THEN 3 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS Points FROM matches UNION ALL "
    "SELECT SeasonFile, AwayTeam, FTAG, FTHG, CASE Result WHEN 2 THEN 3 WHEN 1 THEN 1 WHEN 0 THEN 0 END "
    "FROM matches) GROUP BY SeasonFile, Team")
BOOKMAKER_MARGIN_SQL = _matches_sql(
    "SELECT league, SeasonFile, count(*) AS n, avg(1.0 / B365H + 1.0 / B365D + 1.0 / B365A) AS mean_overround, "
    "max(1.0 / B365H + 1.0 / B365D + 1.0 / B365A) AS max_overround FROM matches "
    "WHERE B365H IS NOT NULL AND B365D IS NOT NULL AND B365A IS NOT NULL GROUP BY league, SeasonFile")
COMPETITION_PROFILE_SQL = _matches_sql("""
SELECT c.competition_code, c.competition_name,
  count(DISTINCT m.SeasonFile) AS n_seasons,
  (SELECT count(DISTINCT t) FROM (SELECT HomeTeam AS t FROM matches x WHERE x.league = c.competition_code
     UNION ALL SELECT AwayTeam FROM matches x WHERE x.league = c.competition_code)) AS n_teams,
  count(m.match_id) AS n_matches,
  count(*) FILTER (WHERE m.Result = 0) / nullif(count(m.Result), 0) AS share_h,
  count(*) FILTER (WHERE m.Result = 1) / nullif(count(m.Result), 0) AS share_d,
  count(*) FILTER (WHERE m.Result = 2) / nullif(count(m.Result), 0) AS share_a
FROM competitions c LEFT JOIN matches m ON m.league = c.competition_code
GROUP BY c.competition_code, c.competition_name""")
