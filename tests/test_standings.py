"""Standings, schedules, forecast reports and written tables, on small made-up rows with hand-worked results."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlab import jobs
from matchlab.plans import metrics, standings

MATCHES = ("match_id bigint, SeasonFile string, league string, match_date date, HomeTeam string, AwayTeam string, "
           "FTHG int, FTAG int, Result int, B365H double, B365D double, B365A double")


def _day(n):
    return dt.date(2020, 3, n)


@pytest.fixture(scope="module")
def played(spark):
    # made-up fixtures: a win, a draw, a repeated win, an abandoned match
    rows = [(1, "f", "L", _day(1), "Ash", "Elm", 2, 0, 0, 2.0, 3.0, 5.0), (2, "f", "L", _day(4), "Elm", "Oak", 1, 1, 1, 2.0, None, 4.0),
            (3, "f", "L", _day(20), "Oak", "Ash", 0, 3, 2, 3.0, 3.0, 2.0), (4, "f", "L", _day(20), "Oak", "Ash", 0, 3, 2, 3.0, 3.0, 2.0),
            (5, "f", "L", _day(21), "Yew", "Ash", 1, None, None, 3.0, 3.0, 2.0)]
    return spark.createDataFrame(rows, MATCHES)


def test_league_table(played):
    rows = {r.Team: tuple(r)[3:] for r in standings.league_table(played).collect()}
    assert rows == {"Ash": (3, 3, 0, 0, 8, 0, 8, 9, 1), "Elm": (2, 0, 1, 1, 1, 3, -2, 1, 2),
                    "Oak": (3, 0, 1, 2, 1, 7, -6, 1, 3), "Yew": (0, 0, 0, 0, 0, 0, 0, 0, 4)}


def test_table_positions(played):
    # before day 20, Ash leads with 3 points; Yew has not played and stands above Elm by goals
    rows = {r.match_id: tuple(r)[1:] for r in standings.table_positions(played).collect()}
    assert rows == {1: (1, 1, 0, 0, 0), 2: (4, 2, -2, 0, 0), 3: (2, 1, -1, 1, 3), 4: (2, 1, -1, 1, 3), 5: (4, 1, -3, 0, 9)}


def test_last_positions_follow_the_league_table(spark, small_dir):
    matches = jobs.matches(spark, small_dir)
    # one more match day after the season, without a result: its positions are those of the final table
    late = matches.groupBy("SeasonFile").agg(F.max("match_date").alias("last"), F.collect_set("HomeTeam").alias("teams"))
    late = late.select((-F.row_number().over(Window.orderBy("SeasonFile"))).cast("bigint").alias("match_id"), "SeasonFile",
                       F.date_add("last", 1).alias("match_date"), F.element_at("teams", 1).alias("HomeTeam"),
                       F.element_at("teams", -1).alias("AwayTeam"))
    got = standings.table_positions(matches.unionByName(late, allowMissingColumns=True)).where("match_id < 0").join(late, "match_id")
    table = {(r.SeasonFile, r.Team): (r.position, r.points) for r in standings.league_table(matches).collect()}
    rows = got.collect()
    assert rows
    for r in rows:
        assert (r.Home_position, r.Home_table_points) == table[r.SeasonFile, r.HomeTeam]
        assert (r.Away_position, r.Away_table_points) == table[r.SeasonFile, r.AwayTeam]


def test_run_pairs(spark):
    # run 1 is right twice, run 2 half right; run 3 shares one match with each and has a NaN on another
    nan = float("nan")
    rows = spark.createDataFrame([(1, 1, 0, 1.0, 0.0, 0.0), (1, 2, 1, 0.0, 1.0, 0.0), (2, 1, 0, 0.5, 0.5, 0.0), (2, 2, 1, 0.0, 1.0, 0.0),
                                  (3, 1, 0, 0.0, 1.0, 0.0), (3, 2, 1, nan, 1.0, 0.0)],
                                 "run_id bigint, row_id bigint, label int, p0 double, p1 double, p2 double")
    got = {(r.run_a, r.run_b): tuple(r)[2:] for r in metrics.compare_run_pairs(rows).collect()}
    assert got.keys() == {(1, 2), (1, 3), (2, 3)}
    assert got[1, 2] == pytest.approx((2, -0.5 / 6, 0.5 / 6))
    assert got[1, 3] == (1, pytest.approx(-2 / 3), None) and got[2, 3] == (1, pytest.approx(-0.5), None)


def test_schedule(played):
    rows = {r.match_id: tuple(r)[1:] for r in standings.schedule_features(played).collect()}
    assert rows == {1: (None, None, None, 0, 0), 2: (3, None, None, 1, 0), 3: (16, 19, -3, 0, 0), 4: (16, 19, -3, 0, 0),
                    5: (None, 1, None, 0, 1)}


def test_forecast_reliability(spark):
    rows = spark.createDataFrame([(1, 0, 0.3, 0.7, 0.0), (1, 1, 0.35, 0.65, float("nan")), (1, 2, 0.0, 0.0, 1.0)],
                                 "run_id bigint, label int, p0 double, p1 double, p2 double")
    got = {(r["class"], r["bin"]): (r.n, round(r.mean_forecast, 9), r.observed_share) for r in metrics.forecast_reliability(rows).collect()}
    assert got == {(0, 3): (2, 0.325, 0.5), (0, 0): (1, 0.0, 0.0), (1, 7): (1, 0.7, 0.0), (1, 6): (1, 0.65, 1.0),
                   (1, 0): (1, 0.0, 0.0), (2, 0): (1, 0.0, 0.0), (2, 9): (1, 1.0, 1.0)}


def test_value_bets(spark, played):
    # match 1: the home win pays 2 and the draw bet is lost; match 2: no price for the draw
    rows = spark.createDataFrame([(7, 1, 0, 0.6, 0.4, 0.0), (7, 2, 1, 0.1, 0.8, 0.1)],
                                 "run_id bigint, row_id bigint, label int, p0 double, p1 double, p2 double")
    runs = spark.createDataFrame([(7,), (8,)], "run_id bigint")
    got = {tuple(r) for r in metrics.value_bet_backtest(rows, played, runs).collect()}
    assert got == {(7, 2, 1, 0.0, 0.0), (8, 0, 0, 0.0, None)}


def _deliver(spark, folder, score):
    # made-up delivery of one line, by a competition whose code is a number
    spark.createDataFrame([(1, "x.csv", "002", "2019-20", dt.datetime(2020, 1, 1), ["Date"])],
                          "file_id bigint, file_name string, competition_code string, season_label string, delivered_at timestamp, "
                          "column_names array<string>").write.mode("overwrite").parquet(f"{folder}/season_files.parquet")
    spark.createDataFrame([(5, 1, 2, "01/08/2019", "Ash", "Elm", score, 0, "H", 2.0, 3.0, 4.0)],
                          "row_id bigint, file_id bigint, line_no int, Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, "
                          "FTR string, B365H double, B365D double, B365A double").write.mode("overwrite").parquet(f"{folder}/match_rows.parquet")


def test_written_tables_are_reused_until_the_input_changes(spark, tmp_path, monkeypatch):
    folder, writes = f"file://{tmp_path}", []
    write = jobs.storage.write_table
    monkeypatch.setattr(jobs.storage, "write_table", lambda *a, **k: writes.append(1) or write(*a, **k))
    _deliver(spark, folder, 1)
    assert [(r.league, r.FTHG) for r in jobs.matches(spark, folder).collect()] == [("002", 1)]
    jobs.matches(spark, folder)
    assert len(writes) == 1
    _deliver(spark, folder, 4)
    assert [r.FTHG for r in jobs.matches(spark, folder).collect()] == [4]
    assert len(writes) == 2
