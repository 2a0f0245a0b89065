"""Head-to-head history of a pairing as a window over the pair's matches.

The pair is the unordered set {HomeTeam, AwayTeam}; its meetings are its
matches before the current one in (match_date, match_id) order, at either
ground, and the last ``window`` of them are summarised.  No per-pair list is
ever collected: the frame ``rowsBetween(-window, -1)`` over the pair
partition does the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _host_points() -> Column:
    # a null result counts as an away win, so the host gets nothing
    return F.when(F.col("Result") == 0, 3).when(F.col("Result") == 1, 1).otherwise(0)


def _visitor_points() -> Column:
    return F.when(F.col("Result") == 0, 0).when(F.col("Result") == 1, 1).otherwise(3)


def _host_goal_difference() -> Column:
    # a draw's goal difference is 0; a missing goal leaves it unknown
    return F.when(F.col("Result") == 1, F.lit(0)).otherwise(F.col("FTHG") - F.col("FTAG"))


def head_to_head(matches: DataFrame, window: int = 10, perspective: str = "host",
                 skip_unplayed: bool = False) -> DataFrame:
    """``H2H_PTS_avg``, ``H2H_GD_avg`` and ``H2H_Count`` per match.

    ``perspective="host"`` averages each past meeting's values as its host
    saw them; ``"current_home"`` takes them from the side of the current
    match's home team.  No earlier meeting gives 0, 0, 0; one unknown goal
    difference in the frame makes ``H2H_GD_avg`` null.  A match without a result counts as an away win,
    or with ``skip_unplayed`` is no meeting at all.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    if perspective not in ("host", "current_home"):
        raise ValueError("perspective must be 'host' or 'current_home'")
    low = F.least("HomeTeam", "AwayTeam")
    high = F.greatest("HomeTeam", "AwayTeam")
    base = matches.select("match_id", "match_date", "HomeTeam", "AwayTeam", "Result", "FTHG", "FTAG",
                          low.alias("_low"), high.alias("_high"))
    pair = Window.partitionBy("_low", "_high")
    w = pair.orderBy("match_date", "match_id").rowsBetween(-window, -1)
    if skip_unplayed:
        # frames reach back by the number of meetings played, and fixtures carry no values
        played = F.count("Result").over(pair.orderBy("match_date", "match_id").rowsBetween(Window.unboundedPreceding, -1))
        base = base.withColumn("_played", played)
        w = pair.orderBy("_played").rangeBetween(-window, -1)

    def counted(value: Column) -> Column:
        return F.when(F.col("Result").isNotNull(), value) if skip_unplayed else value

    count = F.count(counted(F.lit(1))).over(w)

    def gd_mean(gd: Column) -> Column:
        return (F.when(count == 0, F.lit(0.0))
                .when(F.count(counted(gd)).over(w) < count, F.lit(None).cast("double"))
                .otherwise(F.avg(counted(gd)).over(w)))

    if perspective == "host":
        pts = F.coalesce(F.avg(counted(_host_points())).over(w), F.lit(0.0))
        gd = gd_mean(_host_goal_difference())
    else:
        low_hosted = F.col("HomeTeam") == F.col("_low")
        pts_low = F.when(low_hosted, _host_points()).otherwise(_visitor_points())
        pts_high = F.when(low_hosted, _visitor_points()).otherwise(_host_points())
        gd_low = F.when(low_hosted, _host_goal_difference()).otherwise(-_host_goal_difference())
        gd_high = F.when(low_hosted, -_host_goal_difference()).otherwise(_host_goal_difference())
        home_is_low = F.col("HomeTeam") == F.col("_low")
        pts = F.coalesce(F.when(home_is_low, F.avg(counted(pts_low)).over(w)).otherwise(F.avg(counted(pts_high)).over(w)),
                         F.lit(0.0))
        gd = F.when(home_is_low, gd_mean(gd_low)).otherwise(gd_mean(gd_high))
    return base.select("match_id", pts.cast("double").alias("H2H_PTS_avg"),
                       gd.cast("double").alias("H2H_GD_avg"), count.cast("long").alias("H2H_Count"))


def _head_to_head_sql(perspective: str) -> str:
    from matchlab.sources.loader import MATCHES_CTE_SQL
    if perspective == "host":
        pts, gd = "hp", "hgd"
        pts_avg = "coalesce(avg(hp) OVER w, 0.0)"
        gd_avg = ("CASE WHEN count(*) OVER w = 0 THEN 0.0 WHEN count(hgd) OVER w < count(*) OVER w THEN NULL "
                  "ELSE avg(hgd) OVER w END")
    else:
        pts_avg = ("coalesce(CASE WHEN HomeTeam = lo THEN avg(p_lo) OVER w ELSE avg(p_hi) OVER w END, 0.0)")
        gd_avg = ("CASE WHEN count(*) OVER w = 0 THEN 0.0 "
                  "WHEN HomeTeam = lo THEN (CASE WHEN count(g_lo) OVER w < count(*) OVER w THEN NULL "
                  "ELSE avg(g_lo) OVER w END) "
                  "ELSE (CASE WHEN count(g_hi) OVER w < count(*) OVER w THEN NULL ELSE avg(g_hi) OVER w END) END")
    return f"""WITH {MATCHES_CTE_SQL},
m AS (
  SELECT *, least(HomeTeam, AwayTeam) AS lo, greatest(HomeTeam, AwayTeam) AS hi,
    CASE WHEN Result = 0 THEN 3 WHEN Result = 1 THEN 1 ELSE 0 END AS hp,
    CASE WHEN Result = 0 THEN 0 WHEN Result = 1 THEN 1 ELSE 3 END AS vp,
    CASE WHEN Result = 1 THEN 0 ELSE FTHG - FTAG END AS hgd
  FROM matches),
v AS (
  SELECT *,
    CASE WHEN HomeTeam = lo THEN hp ELSE vp END AS p_lo, CASE WHEN HomeTeam = lo THEN vp ELSE hp END AS p_hi,
    CASE WHEN HomeTeam = lo THEN hgd ELSE -hgd END AS g_lo, CASE WHEN HomeTeam = lo THEN -hgd ELSE hgd END AS g_hi
  FROM m)
SELECT match_id, CAST({pts_avg} AS DOUBLE) AS H2H_PTS_avg, CAST({gd_avg} AS DOUBLE) AS H2H_GD_avg,
  count(*) OVER w AS H2H_Count
FROM v WINDOW w AS (PARTITION BY lo, hi ORDER BY match_date, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""


HEAD_TO_HEAD_SQL = _head_to_head_sql("host")
HEAD_TO_HEAD_CURRENT_HOME_SQL = _head_to_head_sql("current_home")
