"""Runnable jobs: each takes a SparkSession and the folder of delivered tables.

Every function returns a DataFrame.  Jobs that must leave durable output
(the match table, the quarantine, the feature table, models, scored rows)
write it below the shared output folder (see ``matchlab.storage``) and return
the table read back, which also cuts the plan's lineage.

Within one Python process the written match and feature tables are reused
by later jobs over the same input folder as long as the input files are
unchanged (checked by their modification times), so a batch of reports over
one delivery does not rebuild the features for every report.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.functions.odds import home_favourite, implied_probabilities, margin_free_probabilities
from matchlab.functions.ratings import DEFAULT_K, DEFAULT_START
from matchlab.functions.results import away_points, goal_difference, home_points
from matchlab.operators import elo as elo_ops
from matchlab.operators import form as form_ops
from matchlab.operators.head_to_head import head_to_head as h2h
from matchlab.operators.pool_history import pool_history
from matchlab.operators.strength import rate_teams
from matchlab.plans import features as feature_plan
from matchlab.plans import metrics as metric_plan
from matchlab.plans import modeling
from matchlab.plans import profile as profile_plan
from matchlab.plans import goals, prices, simulation, standings
from matchlab.sources import deliveries, loader
from matchlab.sources.tables import read_table
from matchlab.streaming import deliveries as stream_ops

_lock = threading.Lock()
_written: dict[tuple, str] = {}
_models: dict[tuple, str] = {}
_splits: dict[tuple, DataFrame] = {}
_key_locks: dict[tuple, threading.RLock] = {}


def forget_written() -> None:
    """Forget the tables and models written in this process, so the next job rebuilds them."""
    with _lock:
        _written.clear()
        _models.clear()
        _splits.clear()


def _identity(spark: SparkSession, data_dir: str, key: str) -> tuple:
    """What a written table stands for: the job, its input folder and the state of the input files."""
    folder = data_dir.rstrip("/")
    stamps = [storage.fingerprint(spark, f"{folder}/{name}.parquet") for name in ("match_rows", "season_files")]
    return (spark.sparkContext.applicationId, folder, key, *stamps)


def _key_lock(ident: tuple) -> threading.RLock:
    with _lock:
        return _key_locks.setdefault(ident, threading.RLock())


def _reuse_or_write(spark: SparkSession, data_dir: str, key: str, build, partition_by=None,
                    schema: str | None = None) -> DataFrame:
    """Write ``build()`` once per (input folder, key) and read it back afterwards.

    Jobs submitted from several threads at once wait for one another per
    key, so a shared table is built once.  With a ``schema``, the columns are
    read back with its types, also those that name the folders.
    """
    ident = _identity(spark, data_dir, key)
    reader = spark.read.schema(schema) if schema else spark.read
    with _key_lock(ident):
        with _lock:
            path = _written.get(ident)
        if not path or not storage.exists(spark, path + "/_SUCCESS"):
            path = storage.run_dir(spark, key)
            storage.write_table(build(), path, partition_by)
            with _lock:
                _written[ident] = path
        return reader.parquet(path)


def _ordered(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


# ---------------------------------------------------------------------------
# Season files and the match table


def _raw(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "match_rows"), read_table(spark, data_dir, "season_files")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed match table, written once (partitioned by league) and read back.

    The lines are rebalanced by league before the write: adaptive execution
    puts small leagues together and splits a large one by its size.
    """
    def build():
        mr, sf = _raw(spark, data_dir)
        return (loader.load_season_files(mr, sf).hint("rebalance", "league")
                .sortWithinPartitions("league", "match_date", "match_id"))
    df = _reuse_or_write(spark, data_dir, "matches", build, ["league"], loader.MATCH_SCHEMA)
    return _ordered(df, loader.MATCH_COLUMNS)


def team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team name of the match table once, as written."""
    return matches(spark, data_dir).select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("team")).distinct()


def load_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every current season file into the typed match table and write the quarantine."""
    quarantine_bad_lines(spark, data_dir)
    return matches(spark, data_dir)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of current deliveries the loader drops, with the reason (written table)."""
    def build():
        mr, sf = _raw(spark, data_dir)
        return loader.quarantine_bad_lines(mr, sf)
    return _reuse_or_write(spark, data_dir, "quarantine", build).select("match_id", "SeasonFile",
                                                                       "line_no", "reason")


def scan_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.scan_season_files(*_raw(spark, data_dir))


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.tag_source_file(*_raw(spark, data_dir))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.union_seasons(*_raw(spark, data_dir))


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loader.parse_match_dates(*_raw(spark, data_dir))


def odds_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.odds_columns(read_table(spark, data_dir, "season_files"))


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.price_quality_report(*_raw(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of every bookmaker's prices by league and season, and their totals, from stored summaries."""
    def build():
        match_rows, season_files = _raw(spark, data_dir)
        columns = dict.fromkeys([*loader.LINE_COLUMNS, *prices.PRICES])
        return prices.summarise_prices(deliveries.current_lines(
            match_rows.select(*columns), season_files, ["file_id", "file_name", "competition_code", "season_label"]))
    return prices.price_distribution(_reuse_or_write(spark, data_dir, "price_summaries", build))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_changes(*_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Per-match columns


def encode_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches(spark, data_dir).select("match_id", "FTR", "Result")


def goal_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches(spark, data_dir).select(
        "match_id", goal_difference(F.col("FTHG"), F.col("FTAG")).alias("GoalDiff"))


def home_favourite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches(spark, data_dir).select(
        "match_id", home_favourite(F.col("B365H"), F.col("B365A")).alias("HomeFav"))


def implied_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_plan.implied_probability(matches(spark, data_dir))


def remove_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = implied_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A"))
    p = margin_free_probabilities(*raw)
    return matches(spark, data_dir).select("match_id", p[0].alias("p_home"), p[1].alias("p_draw"),
                                           p[2].alias("p_away"))


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches(spark, data_dir).select("match_id", home_points(F.col("Result")).alias("HomePoints"),
                                           away_points(F.col("Result")).alias("AwayPoints"))


def basic_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_plan.basic_match_features(matches(spark, data_dir)).select(
        "match_id", *feature_plan.BASIC_COLUMNS)


# ---------------------------------------------------------------------------
# Team rows and windows


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_ops.team_match_rows(matches(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return form_ops.rolling_form(form_ops.team_match_rows(matches(spark, data_dir)), n)


def season_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_ops.season_strength(form_ops.team_match_rows(matches(spark, data_dir)))


def home_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_ops.venue_form(matches(spark, data_dir), "home")


def away_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form_ops.venue_form(matches(spark, data_dir), "away")


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table (all derived columns), written once and read back."""
    def build():
        return feature_plan.build_match_features(matches(spark, data_dir), ratings=elo_ratings(spark, data_dir))
    return _reuse_or_write(spark, data_dir, "features", build)


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table whose form, season and venue columns use earlier matches only."""
    def build():
        m = matches(spark, data_dir)
        base = feature_plan.build_match_features(m, with_head_to_head=False, ratings=elo_ratings(spark, data_dir))
        forms = feature_plan.leak_free_form_features(m)
        keep = [c for c in base.columns if c not in forms.columns or c == "match_id"]
        return base.select(*keep).join(forms, "match_id", "left")
    return _reuse_or_write(spark, data_dir, "leak_free_features", build)


def _form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, gap, season and venue columns per match (no Elo or head-to-head work)."""
    return form_ops.match_form_features(matches(spark, data_dir))


def team_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    points = form_ops.with_points(matches(spark, data_dir)).select("match_id", "HomePoints", "AwayPoints")
    return points.join(_form_features(spark, data_dir), "match_id", "left").select(
        "match_id", "HomePoints", "AwayPoints", "Home_GF_roll", "Home_GA_roll", "Home_PTS_roll",
        "Away_GF_roll", "Away_GA_roll", "Away_PTS_roll")


def gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _form_features(spark, data_dir).select("match_id", *form_ops.GAP_COLUMNS)


def team_strength_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _form_features(spark, data_dir).select(
        "match_id", "Home_Season_PTS_avg", "Away_Season_PTS_avg", "Home_Season_GF_avg", "Away_Season_GF_avg",
        "Home_Season_GA_avg", "Away_Season_GA_avg", "Season_PTS_gap", "Season_GF_gap", "Season_GA_gap",
        "PTS_gap_split", "GF_gap_split", "GA_gap_split")


def leak_free_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_plan.leak_free_form_features(matches(spark, data_dir)).select(
        "match_id", "Home_PTS_roll", "Away_PTS_roll", "Home_Season_PTS_avg", "Away_Season_PTS_avg",
        "Home_Home_PTS_roll", "Away_Away_PTS_roll")


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return h2h(matches(spark, data_dir))


def head_to_head_current_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return h2h(matches(spark, data_dir), perspective="current_home")


BUILD_COLUMNS = ["match_id", "Result", "HomeFav", "p_home", "p_draw", "p_away", "Home_PTS_roll",
                 "Away_PTS_roll", "PTS_gap", "Form_balance_PTS", "Home_Season_PTS_avg", "Away_Season_PTS_avg",
                 "Season_PTS_gap", "Home_Home_PTS_roll", "Away_Away_PTS_roll", "PTS_gap_split",
                 "ELO_Home", "ELO_Away", "ELO_Diff"]


def build_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table and return its headline columns."""
    return match_features(spark, data_dir).select(*BUILD_COLUMNS)


# ---------------------------------------------------------------------------
# Elo


def _pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating pool of every team, found once for all jobs that rate teams."""
    return _reuse_or_write(spark, data_dir, "rating_pools", lambda: elo_ops.rating_pools(matches(spark, data_dir)))


def elo_ratings(spark: SparkSession, data_dir: str, k: float = DEFAULT_K, start: float = DEFAULT_START) -> DataFrame:
    """Pre-match ratings per match, written once for each K factor and start rating."""
    return _reuse_or_write(spark, data_dir, f"elo-{k}-{start}", lambda: elo_ops.elo_ratings(
        matches(spark, data_dir), k, start, _pools(spark, data_dir)))


def elo_expected_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ops.elo_expected_score(elo_ratings(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ops.elo_history(matches(spark, data_dir), elo_ratings(spark, data_dir))


def elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select("match_id", "side", "Team", "rating_before", "rating_after")


def final_elo_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ops.final_elo_table(_history(spark, data_dir))


def elo_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    return elo_ops.elo_pools(matches(spark, data_dir), _pools(spark, data_dir))


def elo_k_factor_search(spark: SparkSession, data_dir: str, k_factors: Sequence[float] = elo_ops.K_FACTORS) -> DataFrame:
    """How well ratings with each update factor foresee results, to choose the factor by."""
    return elo_ops.compare_k_factors(matches(spark, data_dir), k_factors, pools=_pools(spark, data_dir))


def _with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match table with the ``season_label`` of each file."""
    files = deliveries.latest_deliveries(read_table(spark, data_dir, "season_files"))
    return matches(spark, data_dir).join(files.select(F.col("file_name").alias("SeasonFile"), "season_label"), "SeasonFile")


def rating_pool_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rating pools merge season by season, also by the matches of teams that changed their competition."""
    moved = read_table(spark, data_dir, "moved_team_matches").where(
        "match_date is not null and trim(HomeTeam) <> '' and trim(AwayTeam) <> ''")
    columns = ["season_label", "HomeTeam", "AwayTeam"]
    return pool_history(_with_season(spark, data_dir).select(*columns).unionByName(moved.select(*columns)))


def rate_teams_across_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """All teams on one scale, also by the matches of teams that changed their competition."""
    moved = read_table(spark, data_dir, "moved_team_matches").where("trim(HomeTeam) <> '' and trim(AwayTeam) <> ''")
    columns = ["HomeTeam", "AwayTeam", "FTR"]
    return rate_teams(matches(spark, data_dir).select(*columns).unionByName(moved.select(*columns)))


def current_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest rolling form and rating, as of its most recent match."""
    m = matches(spark, data_dir)
    form = form_ops.rolling_form(form_ops.team_match_rows(m))
    rows = (form_ops.team_match_rows(m).select("match_id", "side", "Team", "match_date")
            .join(form, ["match_id", "side"])
            .join(_history(spark, data_dir).select("match_id", "side", "rating_after"), ["match_id", "side"]))
    last = rows.groupBy(F.col("Team").alias("team")).agg(
        F.max_by(F.struct("match_date", "GF_roll", "GA_roll", "PTS_roll", "rating_after"),
                 F.struct("match_date", "match_id", F.col("side") == "away")).alias("r"))
    return last.select("team", F.col("r.match_date").alias("last_match_date"), F.col("r.GF_roll").alias("GF_roll"),
                       F.col("r.GA_roll").alias("GA_roll"), F.col("r.PTS_roll").alias("PTS_roll"),
                       F.col("r.rating_after").alias("rating"))


# ---------------------------------------------------------------------------
# Profiles


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the match table, the feature table and each complete set."""
    feats = match_features(spark, data_dir)
    n_feature_columns = len(feats.columns)
    aggs = [F.count(F.lit(1)).alias("features")]
    for s in sorted(modeling.FEATURE_SETS):
        aggs.append(F.count(F.when(modeling.complete(feats, s), 1)).alias(f"set_{s}"))
    counts = feats.agg(*aggs)
    parts = ["'matches', features, 13", f"'features', features, {n_feature_columns}"]
    parts += [f"'set_{s}', set_{s}, {len(modeling.FEATURE_SETS[s]) + 2}" for s in sorted(modeling.FEATURE_SETS)]
    return counts.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS (stage, n_rows, n_columns)") \
        .select("stage", F.col("n_rows").cast("long"), F.col("n_columns").cast("int"))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standings of every season file."""
    return standings.league_table(matches(spark, data_dir))


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest and recent match days of both sides before every match."""
    return standings.schedule_features(matches(spark, data_dir))


def table_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """League position and points of both sides before every match."""
    return standings.table_positions(matches(spark, data_dir))


def matches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.matches_per_season(matches(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.outcome_distribution(matches(spark, data_dir))


def order_matches(spark: SparkSession, data_dir: str, by_season: bool = False) -> DataFrame:
    return profile_plan.order_matches(matches(spark, data_dir), by_season)


def preview_matches(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    # the previewed columns are all per-match: no team window is needed
    return profile_plan.preview_matches(feature_plan.basic_match_features(matches(spark, data_dir)), n)


def duplicate_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.duplicate_match_report(matches(spark, data_dir))


def team_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.team_double_booking(matches(spark, data_dir))


def season_end_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.season_end_strength(matches(spark, data_dir))


def bookmaker_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.bookmaker_margin(matches(spark, data_dir))


def competition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_plan.competition_profile(matches(spark, data_dir),
                                            read_table(spark, data_dir, "competitions"))


def market_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    # the market probabilities depend on a match's own prices only, so they
    # come straight from the match table (same rows as the feature table)
    return metric_plan.market_baseline_metrics(feature_plan.basic_match_features(matches(spark, data_dir)))


def _goal_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of the newest season from goals; every team's strengths are written, too."""
    def build():
        labelled = _with_season(spark, data_dir)
        newest = labelled.agg(F.max("season_label")).first()[0]
        model = goals.fit_goal_strengths(labelled.where(F.col("season_label") < newest))
        strengths = storage.write_table(model.strengths, storage.run_dir(spark, "team_strengths"))
        return goals.forecast_goals(labelled.where(F.col("season_label") == newest), model._replace(strengths=strengths))
    return _reuse_or_write(spark, data_dir, "goal_forecasts", build)


def goal_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and Brier scores of the forecasts from goals, beside the market's on the same matches."""
    return _reuse_or_write(spark, data_dir, "goal_forecast_scores", lambda: goals.compare_with_market(
        _goal_forecasts(spark, data_dir), feature_plan.basic_match_features(matches(spark, data_dir))))


def forecast_from_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals and results of the newest season, forecast from the goals of all earlier ones.

    Also writes every team's strengths, and how the forecasts score beside the market's.
    """
    goal_forecast_scores(spark, data_dir)
    return _goal_forecasts(spark, data_dir)


# ---------------------------------------------------------------------------
# Stored forecasts


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.scored_rows(read_table(spark, data_dir, "scored_matches"),
                                   read_table(spark, data_dir, "match_rows"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.accuracy(_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.classification_report(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.confusion_matrix(_scored(spark, data_dir))


def brier_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.brier_per_class(_scored(spark, data_dir))


def brier_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.brier_macro(_scored(spark, data_dir))


def compare_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one stored run forecasts better than another, on the matches that both scored."""
    return metric_plan.compare_run_pairs(_scored(spark, data_dir))


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.calibration_comparison(_scored(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def evaluate_scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.evaluate_scored_runs(_scored(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def tipster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_plan.tipster_leaderboard(_scored(spark, data_dir), read_table(spark, data_dir, "model_runs"))


def forecast_reliability(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Stored forecasts against the share of results that came true, by run, class and bin."""
    return metric_plan.forecast_reliability(_scored(spark, data_dir), n_bins)


def value_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every run would have won by betting wherever its forecast makes the price worth taking."""
    loaded = matches(spark, data_dir)
    rows = metric_plan.scored_rows(read_table(spark, data_dir, "scored_matches"), loaded.withColumnRenamed("match_id", "row_id"))
    return metric_plan.value_bet_backtest(rows, loaded, read_table(spark, data_dir, "model_runs"))


# ---------------------------------------------------------------------------
# Models: frames, split, fits, calibration, experiments



def _features_for(spark: SparkSession, data_dir: str, leak_free: bool) -> DataFrame:
    return leak_free_features(spark, data_dir) if leak_free else match_features(spark, data_dir)


def _split(spark: SparkSession, data_dir: str, feature_set: int = 7, leak_free: bool = False) -> DataFrame:
    """Complete rows of a set with ``is_test`` and ``fold``, read from the written features (cuts found once)."""
    features = _features_for(spark, data_dir, leak_free)
    # features that had to be written again need a new split
    ident = _identity(spark, data_dir, f"split_set{feature_set}") + tuple(features.inputFiles()[:1])
    with _key_lock(ident):
        with _lock:
            split = _splits.get(ident)
        if split is None:
            split = modeling.stratified_split(modeling.model_frame(features, feature_set))
            with _lock:
                _splits[ident] = split
        return split


def _model_key(spark: SparkSession, data_dir: str, key: str) -> tuple:
    return _identity(spark, data_dir, key)


def _fitted(spark: SparkSession, data_dir: str, feature_set: int = 7,
            leak_free: bool = False) -> modeling.OutcomeModel:
    """The set's model fitted on its training rows; saved once, then loaded."""
    key = f"model_set{feature_set}" + ("_leak_free" if leak_free else "")
    ident = _model_key(spark, data_dir, key)
    with _key_lock(ident):
        with _lock:
            path = _models.get(ident)
        if path and storage.exists(spark, path + "/_SUCCESS"):
            return modeling.OutcomeModel.load(spark, path)
        split = _split(spark, data_dir, feature_set, leak_free)
        model = modeling.fit_outcome_model(split.where(~F.col("is_test")))
        path = storage.run_dir(spark, key)
        model.save(spark, path)
        with _lock:
            _models[ident] = path
        return model


def model_frame(spark: SparkSession, data_dir: str, feature_set: int = 7) -> DataFrame:
    """Complete rows of one feature set: match_id, Result and the features array."""
    return modeling.model_frame(match_features(spark, data_dir), feature_set)


def stratified_split(spark: SparkSession, data_dir: str, feature_set: int = 7) -> DataFrame:
    return _split(spark, data_dir, feature_set).select("match_id", "Result", "is_test")


def stratified_folds(spark: SparkSession, data_dir: str, feature_set: int = 5) -> DataFrame:
    return (_split(spark, data_dir, feature_set).where(~F.col("is_test"))
            .select("match_id", "Result", "fold"))


def fit_outcome_model(spark: SparkSession, data_dir: str, feature_set: int = 7) -> DataFrame:
    """Weights and intercepts (position 0) of the set's fitted model, per class."""
    return modeling.model_weights(spark, _fitted(spark, data_dir, feature_set))


def _scored_test_rows(spark: SparkSession, data_dir: str, feature_set: int = 7,
                      leak_free: bool = False) -> DataFrame:
    model = _fitted(spark, data_dir, feature_set, leak_free)
    return modeling.score(model, _split(spark, data_dir, feature_set, leak_free).where(F.col("is_test")))


def predict_probabilities(spark: SparkSession, data_dir: str, feature_set: int = 7) -> DataFrame:
    return _scored_test_rows(spark, data_dir, feature_set).select("match_id", "Result", "probability")


def predict_outcome(spark: SparkSession, data_dir: str, feature_set: int = 7) -> DataFrame:
    return _scored_test_rows(spark, data_dir, feature_set).select("match_id", "Result", "prediction")


def _write_scored(spark: SparkSession, data_dir: str, key: str, leak_free: bool) -> DataFrame:
    def build():
        return _scored_test_rows(spark, data_dir, 7, leak_free).select(
            "match_id", "Result", "p0", "p1", "p2", "prediction")
    return _reuse_or_write(spark, data_dir, key, build)


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 36-feature model (saved) and write its scored held-out matches."""
    return _write_scored(spark, data_dir, "scored_test_rows", leak_free=False)


def leak_free_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36-feature model on features built from earlier matches only."""
    return _write_scored(spark, data_dir, "scored_test_rows_leak_free", leak_free=True)


def _calibration(spark: SparkSession, data_dir: str, feature_set: int = 5):
    """Five fold models and fifteen curves for a set, saved once and loaded afterwards."""
    key = f"calibration_set{feature_set}"
    ident = _model_key(spark, data_dir, key)
    with _key_lock(ident):
        with _lock:
            path = _models.get(ident)
        if path and storage.exists(spark, f"{path}/fold_{modeling.N_FOLDS - 1}/curve_2"):
            return modeling.load_calibration(spark, path)
        train = _split(spark, data_dir, feature_set).where(~F.col("is_test"))
        models, curves = modeling.fit_calibration(train)
        path = storage.run_dir(spark, key)
        modeling.save_calibration(spark, models, curves, path)
        with _lock:
            _models[ident] = path
        return models, curves


def fit_isotonic_calibration(spark: SparkSession, data_dir: str, feature_set: int = 5) -> DataFrame:
    models, curves = _calibration(spark, data_dir, feature_set)
    train = _split(spark, data_dir, feature_set).where(~F.col("is_test"))
    return modeling.curve_points(train, models, curves)


def _calibrated_test_rows(spark: SparkSession, data_dir: str, feature_set: int = 5) -> DataFrame:
    models, curves = _calibration(spark, data_dir, feature_set)
    test = _split(spark, data_dir, feature_set).where(F.col("is_test")).select("match_id", "Result", "features")
    return modeling.calibrated_scores(test, models, curves)


def calibrated_probabilities(spark: SparkSession, data_dir: str, feature_set: int = 5) -> DataFrame:
    return _calibrated_test_rows(spark, data_dir, feature_set).select("match_id", "Result", "probability")


def calibrated_outcome_model(spark: SparkSession, data_dir: str, feature_set: int = 5) -> DataFrame:
    """Raw and calibrated Brier scores of the set's model on the same test rows."""
    raw = _scored_test_rows(spark, data_dir, feature_set).select(
        F.lit("raw").alias("variant"), "match_id", F.col("Result").alias("label"), "p0", "p1", "p2",
        "prediction")
    cal = _calibrated_test_rows(spark, data_dir, feature_set).select(
        F.lit("calibrated").alias("variant"), "match_id", F.col("Result").alias("label"), "p0", "p1", "p2",
        "prediction")
    m = metric_plan.forecast_metrics(raw.unionByName(cal), ["variant"])
    return m.select("variant", F.col("n").alias("n_test"), "brier_0", "brier_1", "brier_2", "brier_macro")


def forecast_unplayed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of all matches without a result, from what was known before each of them."""
    features = _reuse_or_write(spark, data_dir, "forecast_features", lambda: feature_plan.build_match_features(
        matches(spark, data_dir), include_current=False, with_head_to_head=False, skip_unplayed=True,
        ratings=elo_ops.elo_ratings(matches(spark, data_dir), pools=_pools(spark, data_dir), skip_unplayed=True)))
    return modeling.forecast_unplayed(features)


def simulate_seasons(spark: SparkSession, data_dir: str, runs: int = simulation.RUNS, seed: int = simulation.SEED) -> DataFrame:
    """Each team's expected points and title chance per season file, by the market's probabilities."""
    return simulation.simulate_seasons(matches(spark, data_dir), runs, seed)


def feature_set_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven feature sets: rows, split sizes, fit, and held-out metrics per set.

    Each set drops its own incomplete rows before splitting, so test sets
    differ; the counts are reported beside the metrics.
    """
    from concurrent.futures import ThreadPoolExecutor

    sets = sorted(modeling.FEATURE_SETS)
    # the seven fits are independent Spark jobs: submit them side by side
    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        fitted = dict(zip(sets, pool.map(lambda s: _fitted(spark, data_dir, s), sets)))
    parts = []
    for s in sets:
        model = fitted[s]
        split = _split(spark, data_dir, s)
        scored = (modeling.score(model, split.where(F.col("is_test")))
                  .select(F.lit(s).alias("feature_set"), F.col("Result").alias("label"), "p0", "p1", "p2",
                          "prediction"))
        sizes = split.agg(F.count(F.lit(1)).alias("n_rows"),
                          F.count(F.when(F.col("is_test"), 1)).alias("n_test")).select(
            F.lit(s).alias("feature_set"), "n_rows", "n_test")
        m = metric_plan.forecast_metrics(scored, ["feature_set"]).drop("n")
        f1 = (metric_plan.classification_report(scored, ["feature_set"]).where(F.col("row") == "macro")
              .select("feature_set", F.col("f1").alias("f1_macro")))
        cm = metric_plan.confusion_counts(scored, ["feature_set"]).select(
            "feature_set", F.array(*[F.col(f"c{t}{p}") for t in range(3) for p in range(3)]).alias("confusion"))
        parts.append(sizes.join(m, "feature_set").join(f1, "feature_set").join(cm, "feature_set")
                     .withColumns({"n_features": F.lit(len(modeling.FEATURE_SETS[s])),
                                   "iterations": F.lit(model.iterations),
                                   "gradient_max": F.lit(model.gradient_max)}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("feature_set").cast("int"), F.col("n_features").cast("int"), "n_rows",
                      (F.col("n_rows") - F.col("n_test")).alias("n_train"), "n_test", "accuracy", "f1_macro",
                      "brier_0", "brier_1", "brier_2", "brier_macro", "confusion",
                      F.col("iterations").cast("int"), "gradient_max")


def time_split_backtest(spark: SparkSession, data_dir: str, feature_set: int = 7) -> DataFrame:
    """Season-by-season backtest: train on all earlier seasons, score the held-out season.

    Seasons are the ``season_label`` of each match's file; features come from
    earlier matches only, so no score leaks into its own row.  Every season
    with earlier complete rows gets its own model, and all of them are
    fitted together (each Newton pass serves every expanding window at
    once).  One row per held-out season with counts and metrics.
    """
    seasons_of_files = deliveries.latest_deliveries(read_table(spark, data_dir, "season_files")).select(
        F.col("file_name").alias("SeasonFile"), "season_label")
    feats = _features_for(spark, data_dir, True)

    def build():
        frame = modeling.model_frame(feats, feature_set)
        return frame.join(feats.select("match_id", "SeasonFile"), "match_id").join(seasons_of_files, "SeasonFile")
    rows = _reuse_or_write(spark, data_dir, f"backtest_frame_set{feature_set}", build)
    # one label per season: a few dozen values, whatever the data size
    labels = [r["season_label"] for r in rows.select("season_label").distinct().orderBy("season_label").collect()]
    index = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    rows = rows.withColumn("_g", index[F.col("season_label")].cast("long"))
    models = modeling.fit_expanding_models(rows, list(range(1, len(labels))))
    if not models:
        return spark.createDataFrame([], "season_label string, n_train long, n_test bigint, accuracy double, "
                                         "brier_0 double, brier_1 double, brier_2 double, brier_macro double, "
                                         "iterations int")
    # one small row per held-out season: the model fitted on the seasons before it
    table = modeling.model_table(spark, models, "_g")
    facts = spark.createDataFrame([(int(i), int(m.n_train), int(m.iterations)) for i, m in models.items()],
                                  "_g long, n_train long, iterations int")
    scored = modeling.score_by_key(rows, table, "_g").select(
        "_g", "season_label", F.col("Result").alias("label"), "p0", "p1", "p2", "prediction")
    out = metric_plan.forecast_metrics(scored, ["_g", "season_label"]).join(F.broadcast(facts), "_g")
    return out.select("season_label", "n_train", F.col("n").alias("n_test"), "accuracy",
                      "brier_0", "brier_1", "brier_2", "brier_macro", "iterations")


# ---------------------------------------------------------------------------
# Upserts of redelivered files

# 2015-01-01 00:00 UTC: deliveries before it form the initial match table.
MERGE_CUTOFF_EPOCH = 1420070400


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line with its delivery's metadata (the input of the upserts).

    A delivery without lines is one row without a ``row_id``.
    """
    mr, sf = _raw(spark, data_dir)
    files = sf.select(*stream_ops.DELIVERY_META)
    # not a left join, for which the small table could not be broadcast
    without_lines = files.join(mr.select("file_id").distinct(), "file_id", "left_anti")
    return files.join(mr.select(*loader.LINE_COLUMNS), "file_id").unionByName(without_lines, allowMissingColumns=True)


def merge_redelivered_files(spark: SparkSession, data_dir: str,
                            cutoff_epoch: int = MERGE_CUTOFF_EPOCH) -> DataFrame:
    """Write the match table of early deliveries, then upsert later ones by file name.

    The initial table holds the deliveries before the cutoff.  Later
    deliveries are merged one delivery year at a time in delivered_at order;
    each merge replaces the rows of the file names it carries (newest
    delivery wins) and adds new files.  The last merge is applied twice to
    show that a repeated merge changes nothing.  Returns the final table's
    match_id, SeasonFile, Result and delivered_at.
    """
    table_dir = storage.run_dir(spark, "merged_matches")
    later = F.col("delivered_at") >= F.timestamp_seconds(F.lit(cutoff_epoch))
    # every merge reads its own deliveries only
    merges = delivery_lines(spark, data_dir).where(later.isNotNull()).withColumn(
        "merge_year", F.when(later, F.year("delivered_at")).otherwise(0))
    lines = storage.write_table(merges.hint("rebalance", "merge_year"), storage.run_dir(spark, "delivered_lines"), ["merge_year"])
    years = [r[0] for r in read_table(spark, data_dir, "season_files").where(later).select(F.year("delivered_at").alias("year"))
             .distinct().orderBy("year").collect()]
    for batch_id, year in enumerate([0, *years, *years[-1:]]):
        stream_ops.apply_deliveries(lines.where(F.col("merge_year") == year).drop("merge_year"), table_dir, batch_id).unpersist()
    return stream_ops.read_match_table(spark, table_dir).select("match_id", "SeasonFile", "Result", "delivered_at")
