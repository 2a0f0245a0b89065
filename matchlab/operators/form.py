"""Team form, season strength and venue form as window aggregates.

Each match becomes two team rows (one per side), so a team's matches form a
time series ordered by (match_date, match_id).  All team windows partition
by ``Team`` first, so after one hash exchange on ``Team`` the three window
families (rolling form, season-to-date, venue) run as sorts on the same
partitioning.  Frames count rows, not days.

With ``include_current=True`` a frame ends at the current match (its own
result is in its features, which suits describing a match but leaks the
label into a model).  ``include_current=False`` ends every frame at the row
before, which is the setting for real forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab.functions.results import away_points, home_points

ORDER = ("match_date", "match_id")
# Venue form uses the last five home (or away) matches and needs three values.
VENUE_WINDOW = 5
VENUE_MINIMUM = 3
#: Team rows that one task sorts for the window means, about.
ROWS_PER_TASK = 250_000
MEASURES = (("GF", "GF"), ("GA", "GA"), ("PTS", "Points"))


def with_points(matches: DataFrame) -> DataFrame:
    """Add ``HomePoints`` and ``AwayPoints`` (3 / 1 / 0, null for unknown results)."""
    return matches.withColumns({"HomePoints": home_points(F.col("Result")),
                                "AwayPoints": away_points(F.col("Result"))})


def team_match_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with goals for / against and points."""
    hp, ap = home_points(F.col("Result")), away_points(F.col("Result"))
    sides = F.array(
        F.struct(F.lit("home").alias("side"), F.col("HomeTeam").alias("Team"),
                 F.col("FTHG").alias("GF"), F.col("FTAG").alias("GA"), hp.alias("Points")),
        F.struct(F.lit("away").alias("side"), F.col("AwayTeam").alias("Team"),
                 F.col("FTAG").alias("GF"), F.col("FTHG").alias("GA"), ap.alias("Points")))
    return (matches.select("match_id", "SeasonFile", "match_date", F.inline(sides))
            .select("match_id", "side", "SeasonFile", "match_date", "Team", "GF", "GA", "Points"))


def _order() -> list[Column]:
    # side breaks the tie of a team listed on both sides of one match
    return [F.col("match_date"), F.col("match_id"), F.col("side").desc()]


def _frame(lo_current: int, include_current: bool) -> tuple[int, int]:
    """Rows frame covering ``-lo_current..0``, or the same length ending one row earlier."""
    return (lo_current, Window.currentRow) if include_current else (lo_current - 1, -1)


def form_columns(window: int = 5, include_current: bool = True) -> dict[str, Column]:
    """Rolling means over a team's last ``window`` rows, needing all of them known."""
    if window < 1:
        raise ValueError("window must be at least 1")
    lo, hi = _frame(-(window - 1), include_current)
    w = Window.partitionBy("Team").orderBy(*_order()).rowsBetween(lo, hi)
    return {f"{name}_roll": F.when(F.count(src).over(w) == window, F.avg(src).over(w))
            for name, src in MEASURES}


def season_columns(include_current: bool = True) -> dict[str, Column]:
    """Season-to-date means per (Team, SeasonFile); null when no value is known."""
    hi = Window.currentRow if include_current else -1
    w = (Window.partitionBy("Team", "SeasonFile").orderBy(*_order())
         .rowsBetween(Window.unboundedPreceding, hi))
    return {f"Season_{name}_avg": F.avg(src).over(w) for name, src in MEASURES}


def venue_columns(include_current: bool = True, window: int = VENUE_WINDOW,
                  minimum: int = VENUE_MINIMUM) -> dict[str, Column]:
    """Means over the team's last ``window`` matches on the same side (home or away)."""
    lo, hi = _frame(-(window - 1), include_current)
    w = Window.partitionBy("Team", "side").orderBy(*_order()).rowsBetween(lo, hi)
    return {f"Venue_{name}_roll": F.when(F.count(src).over(w) >= minimum, F.avg(src).over(w))
            for name, src in MEASURES}


def _by_team(matches: DataFrame) -> DataFrame:
    """The team rows partitioned by ``Team``, in as many partitions as keep a task's sorts small."""
    n_tasks = max(2 * matches.count() // ROWS_PER_TASK, matches.sparkSession.sparkContext.defaultParallelism)
    return team_match_rows(matches).repartition(n_tasks, "Team")


def team_features(team_rows: DataFrame, window: int = 5, include_current: bool = True) -> DataFrame:
    """Form, season and venue means on every team row.

    Rows that are partitioned by ``Team`` satisfy all three window
    partitionings, so the plan has one shuffle and three sorts.
    """
    return (team_rows.withColumns(form_columns(window, include_current))
            .withColumns(season_columns(include_current))
            .withColumns(venue_columns(include_current)))


def earlier_team_features(team_rows: DataFrame, window: int = 5) -> DataFrame:
    """The same means over earlier matches only, of which those without a result take no place in any frame.

    Each row knows how many played matches of its team precede it (in all, in the season and on its side), and
    frames reach back by these numbers.  So a fixture gets the values that a match played on its day would
    have, and adding a fixture changes no other row.
    """
    groups = {"_played": ["Team"], "_played_season": ["Team", "SeasonFile"], "_played_venue": ["Team", "side"]}
    rows = team_rows.withColumns({name: F.count("Points").over(
        Window.partitionBy(*keys).orderBy(*_order()).rowsBetween(Window.unboundedPreceding, -1)) for name, keys in groups.items()})

    def earlier(name: str, length: int) -> Window:
        return Window.partitionBy(*groups[name]).orderBy(name).rangeBetween(length, -1)

    form, season = earlier("_played", -window), earlier("_played_season", Window.unboundedPreceding)
    venue = earlier("_played_venue", -VENUE_WINDOW)
    known = {name: F.when(F.col("Points").isNotNull(), F.col(source)) for name, source in MEASURES}
    means = {f"{m}_roll": F.when(F.count(c).over(form) == window, F.avg(c).over(form)) for m, c in known.items()}
    means |= {f"Season_{m}_avg": F.avg(c).over(season) for m, c in known.items()}
    means |= {f"Venue_{m}_roll": F.when(F.count(c).over(venue) >= VENUE_MINIMUM, F.avg(c).over(venue)) for m, c in known.items()}
    return rows.withColumns(means).drop(*groups)


def latest_form(team_rows: DataFrame, window: int = 5) -> DataFrame:
    """One row per team: form and season means at its last match, and venue means at its last one on each side.

    ``team_rows`` must hold all matches of its teams.  Each team's rows are numbered from its last one backwards, in
    all and by side, so one sort serves all means and no frame is worked out for the other rows.
    """
    backwards = Window.partitionBy("Team").orderBy(F.desc("match_date"), F.desc("match_id"), "side")
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = team_rows.withColumns({
        "_place": F.row_number().over(backwards), "_season": F.first("SeasonFile").over(so_far),
        "_home": F.count_if(F.col("side") == "home").over(so_far), "_away": F.count_if(F.col("side") == "away").over(so_far)})

    def means(prefix: str, taken: Column, minimum: int) -> list[Column]:
        values = {name: F.when(taken, F.col(source)) for name, source in MEASURES}
        return [F.when(F.count(v) >= minimum, F.avg(v)).alias(prefix.format(name)) for name, v in values.items()]

    last = rows.groupBy("Team").agg(
        F.max("match_date").alias("last_match_date"), F.max("_season").alias("SeasonFile"),
        *means("{}_roll", F.col("_place") <= window, window), *means("Season_{}_avg", F.col("SeasonFile") == F.col("_season"), 1),
        *[mean for side, prefix in (("home", "Home_Home"), ("away", "Away_Away")) for mean in means(
            prefix + "_{}_roll", (F.col("side") == side) & (F.col(f"_{side}") <= VENUE_WINDOW), VENUE_MINIMUM)])
    return last.select(
        F.col("Team").alias("team"), "last_match_date", "SeasonFile", *[f"{m}_roll" for m, _ in MEASURES],
        *[f"Season_{m}_avg" for m, _ in MEASURES],
        *[f"{prefix}_{m}_roll" for prefix in ("Home_Home", "Away_Away") for m in ("PTS", "GF", "GA")])


def rolling_form(team_rows: DataFrame, window: int = 5, include_current: bool = True) -> DataFrame:
    return team_rows.select("match_id", "side", *[c.alias(n) for n, c in
                                                  form_columns(window, include_current).items()])


def season_strength(team_rows: DataFrame, include_current: bool = True) -> DataFrame:
    return team_rows.select("match_id", "side", *[c.alias(n) for n, c in
                                                  season_columns(include_current).items()])


def venue_form(matches: DataFrame, side: str, include_current: bool = True) -> DataFrame:
    """Venue form straight from the match table: ``side`` is 'home' or 'away'."""
    team = "HomeTeam" if side == "home" else "AwayTeam"
    prefix = "Home_Home" if side == "home" else "Away_Away"
    gf, ga = ("FTHG", "FTAG") if side == "home" else ("FTAG", "FTHG")
    pts = home_points(F.col("Result")) if side == "home" else away_points(F.col("Result"))
    lo, hi = _frame(-(VENUE_WINDOW - 1), include_current)
    w = Window.partitionBy(team).orderBy(*ORDER).rowsBetween(lo, hi)

    def mean(c: Column) -> Column:
        return F.when(F.count(c).over(w) >= VENUE_MINIMUM, F.avg(c).over(w))

    return matches.select("match_id", mean(pts).alias(f"{prefix}_PTS_roll"),
                          mean(F.col(gf)).alias(f"{prefix}_GF_roll"),
                          mean(F.col(ga)).alias(f"{prefix}_GA_roll"))


def sides_to_matches(team_feats: DataFrame, columns: list[str]) -> DataFrame:
    """One row per match with ``Home_<c>`` and ``Away_<c>`` for each team-row column.

    A single hash aggregation on ``match_id`` (fixed-width buffers, so it stays
    a codegen hash aggregate) replaces two join-backs on (date, team).
    """
    aggs = []
    for c in columns:
        for side, prefix in (("home", "Home"), ("away", "Away")):
            aggs.append(F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{prefix}_{c}"))
    return team_feats.groupBy("match_id").agg(*aggs)


def form_gaps(prefix_roll: str = "{side}_{m}_roll") -> dict[str, Column]:
    """Signed gaps favouring the home side and their absolute balances."""
    def col(side: str, m: str) -> Column:
        return F.col(prefix_roll.format(side=side, m=m))
    return {
        "PTS_gap": col("Home", "PTS") - col("Away", "PTS"),
        "GF_gap": col("Home", "GF") - col("Away", "GF"),
        "GA_gap": col("Away", "GA") - col("Home", "GA"),
        "Form_balance_PTS": F.abs(col("Home", "PTS") - col("Away", "PTS")),
        "Form_balance_GF": F.abs(col("Home", "GF") - col("Away", "GF")),
        "Form_balance_GA": F.abs(col("Home", "GA") - col("Away", "GA")),
    }


def season_gaps() -> dict[str, Column]:
    return {
        "Season_PTS_gap": F.col("Home_Season_PTS_avg") - F.col("Away_Season_PTS_avg"),
        "Season_GF_gap": F.col("Home_Season_GF_avg") - F.col("Away_Season_GF_avg"),
        "Season_GA_gap": F.col("Away_Season_GA_avg") - F.col("Home_Season_GA_avg"),
    }


def venue_gaps() -> dict[str, Column]:
    return {
        "PTS_gap_split": F.col("Home_Home_PTS_roll") - F.col("Away_Away_PTS_roll"),
        "GF_gap_split": F.col("Home_Home_GF_roll") - F.col("Away_Away_GF_roll"),
        "GA_gap_split": F.col("Away_Away_GA_roll") - F.col("Home_Home_GA_roll"),
    }


FORM_COLUMNS = [f"{s}_{m}_roll" for s in ("Home", "Away") for m in ("GF", "GA", "PTS")]
GAP_COLUMNS = ["PTS_gap", "GF_gap", "GA_gap", "Form_balance_PTS", "Form_balance_GF", "Form_balance_GA"]
SEASON_COLUMNS = [f"{s}_Season_{m}_avg" for s in ("Home", "Away") for m in ("GF", "GA", "PTS")] + \
    ["Season_PTS_gap", "Season_GF_gap", "Season_GA_gap"]
VENUE_COLUMNS = [f"Home_Home_{m}_roll" for m in ("PTS", "GF", "GA")] + \
    [f"Away_Away_{m}_roll" for m in ("PTS", "GF", "GA")] + ["PTS_gap_split", "GF_gap_split", "GA_gap_split"]


def match_form_features(matches: DataFrame, window: int = 5, include_current: bool = True,
                        skip_unplayed: bool = False) -> DataFrame:
    """Per match: form, form gaps, season strength, venue form and their gaps.

    One team-row pass computes every window; one aggregation on ``match_id``
    brings the two sides together.  Returns ``match_id`` plus the 30 columns.
    With ``skip_unplayed``, matches without a result enter no history.
    """
    if skip_unplayed and include_current:
        raise ValueError("a match without a result has no values of its own: skip_unplayed needs include_current=False")
    rows = _by_team(matches)
    feats = earlier_team_features(rows, window) if skip_unplayed else team_features(rows, window, include_current)
    per_side = ["GF_roll", "GA_roll", "PTS_roll", "Season_GF_avg", "Season_GA_avg", "Season_PTS_avg",
                "Venue_GF_roll", "Venue_GA_roll", "Venue_PTS_roll"]
    wide = sides_to_matches(feats, per_side)
    venue = {}
    for m in ("PTS", "GF", "GA"):
        venue[f"Home_Home_{m}_roll"] = F.col(f"Home_Venue_{m}_roll")
        venue[f"Away_Away_{m}_roll"] = F.col(f"Away_Venue_{m}_roll")
    wide = wide.withColumns(venue)
    wide = wide.withColumns(form_gaps()).withColumns(season_gaps()).withColumns(venue_gaps())
    return wide.select("match_id", *FORM_COLUMNS, *GAP_COLUMNS, *SEASON_COLUMNS, *VENUE_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB statements for the same results over the tables registered under their
# own names; the tests compare the Spark operators with them.

def _team_window_sql(include_current: bool) -> str:
    from matchlab.sources.loader import MATCHES_CTE_SQL
    form = "4 PRECEDING AND CURRENT ROW" if include_current else "5 PRECEDING AND 1 PRECEDING"
    season = "UNBOUNDED PRECEDING AND CURRENT ROW" if include_current else "UNBOUNDED PRECEDING AND 1 PRECEDING"
    order = "ORDER BY match_date, match_id, side DESC"
    roll = ",\n    ".join(
        f"CASE WHEN count({src}) OVER wf = 5 THEN avg({src}) OVER wf END AS {name}_roll" for name, src in MEASURES)
    seas = ",\n    ".join(f"avg({src}) OVER ws AS Season_{name}_avg" for name, src in MEASURES)
    venue = ",\n    ".join(
        f"CASE WHEN count({src}) OVER wv >= 3 THEN avg({src}) OVER wv END AS Venue_{name}_roll"
        for name, src in MEASURES)
    sides = ",\n    ".join(
        f"max(CASE WHEN side = '{s}' THEN {c} END) AS {p}_{c}"
        for c in ("GF_roll", "GA_roll", "PTS_roll", "Season_GF_avg", "Season_GA_avg", "Season_PTS_avg")
        for s, p in (("home", "Home"), ("away", "Away")))
    venue_sides = ",\n    ".join(
        [f"max(CASE WHEN side = 'home' THEN Venue_{m}_roll END) AS Home_Home_{m}_roll" for m in ("PTS", "GF", "GA")]
        + [f"max(CASE WHEN side = 'away' THEN Venue_{m}_roll END) AS Away_Away_{m}_roll" for m in ("PTS", "GF", "GA")])
    return f"""{MATCHES_CTE_SQL},
team_rows AS (
  SELECT match_id, 'home' AS side, SeasonFile, match_date, HomeTeam AS Team, FTHG AS GF, FTAG AS GA,
         CAST(CASE Result WHEN 0 THEN 3 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS INTEGER) AS Points FROM matches
  UNION ALL
  SELECT match_id, 'away', SeasonFile, match_date, AwayTeam, FTAG, FTHG,
         CAST(CASE Result WHEN 2 THEN 3 WHEN 1 THEN 1 WHEN 0 THEN 0 END AS INTEGER) FROM matches),
team_feats AS (
  SELECT *,
    {roll},
    {seas},
    {venue}
  FROM team_rows
  WINDOW wf AS (PARTITION BY Team {order} ROWS BETWEEN {form}),
         ws AS (PARTITION BY Team, SeasonFile {order} ROWS BETWEEN {season}),
         wv AS (PARTITION BY Team, side {order} ROWS BETWEEN {form})),
match_feats AS (
  SELECT match_id,
    {sides},
    {venue_sides}
  FROM team_feats GROUP BY match_id),
gaps AS (
  SELECT *,
    Home_PTS_roll - Away_PTS_roll AS PTS_gap, Home_GF_roll - Away_GF_roll AS GF_gap,
    Away_GA_roll - Home_GA_roll AS GA_gap,
    abs(Home_PTS_roll - Away_PTS_roll) AS Form_balance_PTS, abs(Home_GF_roll - Away_GF_roll) AS Form_balance_GF,
    abs(Home_GA_roll - Away_GA_roll) AS Form_balance_GA,
    Home_Season_PTS_avg - Away_Season_PTS_avg AS Season_PTS_gap,
    Home_Season_GF_avg - Away_Season_GF_avg AS Season_GF_gap,
    Away_Season_GA_avg - Home_Season_GA_avg AS Season_GA_gap,
    Home_Home_PTS_roll - Away_Away_PTS_roll AS PTS_gap_split,
    Home_Home_GF_roll - Away_Away_GF_roll AS GF_gap_split,
    Away_Away_GA_roll - Home_Home_GA_roll AS GA_gap_split
  FROM match_feats)"""


TEAM_WINDOWS_CTE_SQL = _team_window_sql(True)
EARLIER_MATCH_WINDOWS_CTE_SQL = _team_window_sql(False)

TEAM_ROWS_SQL = f"WITH {TEAM_WINDOWS_CTE_SQL}\nSELECT match_id, side, SeasonFile, match_date, Team, GF, GA, Points FROM team_rows"
ROLLING_FORM_SQL = f"WITH {TEAM_WINDOWS_CTE_SQL}\nSELECT match_id, side, GF_roll, GA_roll, PTS_roll FROM team_feats"
SEASON_STRENGTH_SQL = (f"WITH {TEAM_WINDOWS_CTE_SQL}\n"
                       "SELECT match_id, side, Season_GF_avg, Season_GA_avg, Season_PTS_avg FROM team_feats")
HOME_VENUE_FORM_SQL = (f"WITH {TEAM_WINDOWS_CTE_SQL}\n"
                       "SELECT match_id, Home_Home_PTS_roll, Home_Home_GF_roll, Home_Home_GA_roll FROM gaps")
AWAY_VENUE_FORM_SQL = (f"WITH {TEAM_WINDOWS_CTE_SQL}\n"
                       "SELECT match_id, Away_Away_PTS_roll, Away_Away_GF_roll, Away_Away_GA_roll FROM gaps")
TEAM_FORM_FEATURES_SQL = f"""WITH {TEAM_WINDOWS_CTE_SQL}
SELECT g.match_id,
  CAST(CASE m.Result WHEN 0 THEN 3 WHEN 1 THEN 1 WHEN 2 THEN 0 END AS INTEGER) AS HomePoints,
  CAST(CASE m.Result WHEN 2 THEN 3 WHEN 1 THEN 1 WHEN 0 THEN 0 END AS INTEGER) AS AwayPoints,
  Home_GF_roll, Home_GA_roll, Home_PTS_roll, Away_GF_roll, Away_GA_roll, Away_PTS_roll
FROM gaps g JOIN matches m USING (match_id)"""
FORM_GAPS_SQL = (f"WITH {TEAM_WINDOWS_CTE_SQL}\nSELECT match_id, PTS_gap, GF_gap, GA_gap, "
                 "Form_balance_PTS, Form_balance_GF, Form_balance_GA FROM gaps")
TEAM_STRENGTH_FEATURES_SQL = f"""WITH {TEAM_WINDOWS_CTE_SQL}
SELECT match_id, Home_Season_PTS_avg, Away_Season_PTS_avg, Home_Season_GF_avg, Away_Season_GF_avg,
  Home_Season_GA_avg, Away_Season_GA_avg, Season_PTS_gap, Season_GF_gap, Season_GA_gap,
  PTS_gap_split, GF_gap_split, GA_gap_split FROM gaps"""
LEAK_FREE_FORM_SQL = f"""WITH {EARLIER_MATCH_WINDOWS_CTE_SQL}
SELECT match_id, Home_PTS_roll, Away_PTS_roll, Home_Season_PTS_avg, Away_Season_PTS_avg,
  Home_Home_PTS_roll, Away_Away_PTS_roll FROM gaps"""
