"""Delivery upserts and the delivery streams, on small made-up deliveries."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlab.operators import form
from matchlab.sources import loader

LINE_SCHEMA = ("row_id bigint, file_id bigint, line_no int, Date string, HomeTeam string, AwayTeam string, "
               "FTHG int, FTAG int, FTR string, B365H double, B365D double, B365A double")
FILE_SCHEMA = ("file_id bigint, file_name string, competition_code string, season_label string, "
               "delivered_at timestamp, column_names array<string>")


def _t(day):
    return dt.datetime(2020, 1, day, 12, 0, 0)


def _tables(spark):
    """Made-up deliveries: a partial file then its full redelivery (one score changed, one
    line dropped), a second file, a redelivery with no usable line, and a delivery that
    arrives late but is older than the one already applied."""
    cols = ["Date", "HomeTeam", "AwayTeam"]
    files = [
        (1, "A 2019-20.csv", "AAA1", "2019-20", _t(1), cols),
        (2, "A 2019-20.csv", "AAA1", "2019-20", _t(5), cols),
        (3, "B+ 2019-20.csv", "BBB1", "2019-20", _t(2), cols),
        (4, "C 2019-20.csv", "CCC1", "2019-20", _t(3), cols),
        (5, "C 2019-20.csv", "CCC1", "2019-20", _t(6), cols),
        (6, "B+ 2019-20.csv", "BBB1", "2019-20", _t(1), cols),
    ]
    lines = [
        (10, 1, 2, "01/08/2019", "Ash", "Birch", 1, 0, "H", 2.0, 3.0, 4.0),
        (11, 1, 3, "08/08/2019", "Birch", "Cedar", 0, 0, "D", 2.5, 3.0, 3.0),
        (12, 1, 4, "15/08/2019", "Cedar", "Ash", 2, 2, "D", 2.5, 3.0, 3.0),
        (20, 2, 2, "01/08/2019", "Ash", "Birch", 1, 0, "H", 2.0, 3.0, 4.0),
        (21, 2, 3, "08/08/2019", "Birch", "Cedar", 0, 1, "A", 2.5, 3.0, 3.0),
        (22, 2, 4, "22/08/2019", "Ash", "Cedar", None, None, "X", float("nan"), 3.0, 0.0),
        (23, 2, 5, None, None, None, None, None, None, None, None, None),
        (30, 3, 2, "2019-08-03", "Oak", "Pine", 3, 1, "H", 1.5, 4.0, 6.0),
        (31, 3, 3, "2019-08-10", "Pine", "Oak", 0, 2, "A", 2.0, 3.5, 3.5),
        (40, 4, 2, "02/08/19", "Yew", "Elm", 1, 1, "D", 2.0, 3.0, 4.0),
        (50, 5, 2, "31/02/2019", "Yew", "Elm", 1, 1, "D", 2.0, 3.0, 4.0),
        (60, 6, 2, "2019-08-03", "Oak", "Pine", 9, 9, "D", 1.5, 4.0, 6.0),
    ]
    return (spark.createDataFrame(lines, LINE_SCHEMA), spark.createDataFrame(files, FILE_SCHEMA))


def _expected(match_rows, season_files):
    return loader.load_season_files(match_rows, season_files)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _stage(lines, landing, file_ids):
    for fid in file_ids:
        lines.where(F.col("file_id") == fid).coalesce(1).write.mode("append").parquet(landing)


def _sequential_ratings(matches):
    ratings, counts = {}, {}
    for r in sorted(matches.collect(), key=lambda r: (r["match_date"], r["match_id"])):
        h, a = r["HomeTeam"], r["AwayTeam"]
        rh, ra = ratings.get(h, 1500.0), ratings.get(a, 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
        s = 1.0 if r["Result"] == 0 else (0.5 if r["Result"] == 1 else 0.0)
        ratings[h] = rh + 20.0 * (s - e)
        ratings[a] = ra + 20.0 * ((1.0 - s) - (1.0 - e))
        counts[h] = counts.get(h, 0) + 1
        counts[a] = counts.get(a, 0) + 1
    return ratings, counts


def _batch_form(matches):
    """Each team's form from the batch operators, put together by plain loops."""
    team_rows = form.team_match_rows(matches)
    at = {(r.match_id, r.side): tuple(r)[2:] for r in form.rolling_form(team_rows).collect()}
    season = {(r.match_id, r.side): tuple(r)[2:] for r in form.season_strength(team_rows).collect()}
    venue = {side: {r.match_id: tuple(r)[1:] for r in form.venue_form(matches, side).collect()} for side in ("home", "away")}
    result = {}
    for r in sorted(team_rows.collect(), key=lambda r: (r.match_date, r.match_id)):
        own = result.setdefault(r.Team, {"home": (None,) * 3, "away": (None,) * 3})
        own[r.side] = venue[r.side][r.match_id]
        own["last"] = (r.match_date, r.SeasonFile, *at[r.match_id, r.side], *season[r.match_id, r.side])
    return {team: (*own["last"], *own["home"], *own["away"]) for team, own in result.items()}


def test_latest_form_needs_one_window(spark):
    # made-up matches: the last home match of Ash is its sixth, its last away match its first of a new season
    rows = [(n, "home" if n < 7 else "away", "A 2019-20.csv" if n < 7 else "A 2020-21.csv", _t(n).date(), "Ash", n, 1, 3) for n in range(1, 8)]
    team_rows = spark.createDataFrame(rows, "match_id bigint, side string, SeasonFile string, match_date date, Team string, GF int, GA int, Points int")
    latest = form.latest_form(team_rows)
    plan = latest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
    row = latest.first()
    assert (row.last_match_date, row.SeasonFile, row.GF_roll, row.Season_GF_avg) == (_t(7).date(), "A 2020-21.csv", 5.0, 7.0)
    assert (row.Home_Home_GF_roll, row.Away_Away_GF_roll) == (4.0, None)
