"""Play seasons many times over, with the market's probabilities."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlab.functions.odds import implied_probabilities, margin_free_probabilities
from matchlab.functions.results import away_points, home_points

#: With so many runs, the standard error of a title chance is 0.005 at most.
RUNS = 10_000
SEED = 42

#: Teams of a file whose points a task holds at once, 4 bytes for each run.
_HELD_TEAMS = 1000


def _drawer(seed: int, runs: int) -> Callable[[int], np.ndarray]:
    """A function that gives a match one number from 0 to 2**53 for each run, which depends on the match and the seed alone.

    The numbers stand in one array, which the next call fills anew.
    """
    steps = np.arange(runs, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x, shifted = np.empty_like(steps), np.empty_like(steps)

    def draw(match_id: int) -> np.ndarray:
        np.add(steps, np.uint64((match_id * 0xBF58476D1CE4E5B9 + seed * 0x94D049BB133111EB) % (1 << 64)), out=x)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15), (29, None)):
            np.bitwise_xor(x, np.right_shift(x, np.uint64(shift), out=shifted), out=x)
            if factor:
                np.multiply(x, np.uint64(factor), out=x)
        return np.right_shift(x, np.uint64(11), out=x)

    return draw


def _title_chances(points: list[np.ndarray]) -> np.ndarray:
    """The share of runs that each team wins, from every team's points in each run."""
    table = np.array(points)
    first = table == table.max(0)
    return (first / first.sum(0)).mean(1)


def _with_chances(matches: DataFrame) -> DataFrame:
    """The matches with the market's chances ``home``, ``draw`` and ``away``; all null unless all three are known."""
    p = margin_free_probabilities(*implied_probabilities(F.col("B365H"), F.col("B365D"), F.col("B365A")))
    drawn = p[0].isNotNull() & p[1].isNotNull() & p[2].isNotNull()
    return matches.select("match_id", "SeasonFile", "HomeTeam", "AwayTeam", "Result", *[
        F.when(drawn, value).alias(name) for name, value in zip(("home", "draw", "away"), p)])


def play_seasons(matches: DataFrame, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """``SeasonFile``, ``Team`` and either its ``title_chance`` or its ``points`` in each run, as 4-byte integers.

    A task that holds all matches of a file settles its titles at once.  A long file is spread over several tasks,
    each of which adds up its own matches' points; only these have to be sent on.
    """
    sizes = matches.groupBy("SeasonFile").agg(F.count(F.lit(1)).alias("matches"))

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: dict[str, np.ndarray] = {}
        file, left = None, 0  # matches of the file that this task has not seen
        numbers = _drawer(seed, runs)

        def flush() -> pa.RecordBatch:
            whole = left == 0
            titles = pa.array(_title_chances(list(points.values())) if whole else [None] * len(points), pa.float64())
            sent = pa.array([None if whole else x.tobytes() for x in points.values()], pa.binary())
            batch = pa.RecordBatch.from_arrays([pa.array([file] * len(points)), pa.array(list(points)), titles, sent],
                                               ["SeasonFile", "Team", "title_chance", "points"])
            points.clear()
            return batch

        for batch in batches:
            for match_id, name, home, away, result, win, draw, matches_of_file in zip(*[column.to_pylist() for column in batch.columns]):
                if name != file:
                    if points:
                        yield flush()
                    file, left = name, matches_of_file
                elif len(points) >= _HELD_TEAMS and not (home in points and away in points):
                    left = -1  # the file's points are sent on in parts
                    yield flush()
                own, other = [points.setdefault(team, np.zeros(runs, np.int32)) for team in (home, away)]
                left -= 1
                if win is None:
                    own += 3 * (result == 0) + (result == 1)
                    other += 3 * (result == 2) + (result == 1)
                else:
                    number = numbers(match_id)
                    # both are 1 if the home side wins; only the second is 1 after a draw
                    won, unbeaten = [(number < np.uint64(math.ceil(chance * (1 << 53)))).view(np.uint8) for chance in (win, win + draw)]
                    own += 2 * won + unbeaten
                    other += 3 - won - 2 * unbeaten
        if points:
            yield flush()

    return (_with_chances(matches).join(sizes, "SeasonFile")
            .select("match_id", "SeasonFile", "HomeTeam", "AwayTeam", "Result", "home", "draw", "matches")
            .hint("rebalance", "SeasonFile").sortWithinPartitions("SeasonFile")
            .mapInArrow(play, "SeasonFile string, Team string, title_chance double, points binary"))


def simulate_seasons(matches: DataFrame, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """``expected_points`` (exact) and ``title_chance`` of every team in each season file.

    A match whose three prices are known is drawn by their margin-free probabilities, in each run and
    independently of all others; any other match keeps its result, and gives no points without one.  Teams
    level at the top share the title.  Draws follow from ``match_id`` and the seed, not from the partitioning.

    What meets in one task are the teams of a file, not its matches (see ``play_seasons``).
    """
    expected = _with_chances(matches).select("SeasonFile", F.inline(F.array(*[
        F.struct(F.col(team).alias("Team"), F.coalesce(3 * F.col(win) + F.col("draw"), points.cast("double"), F.lit(0.0)).alias("points"))
        for team, win, points in (("HomeTeam", "home", home_points(F.col("Result"))), ("AwayTeam", "away", away_points(F.col("Result"))))
    ]))).groupBy("SeasonFile", "Team").agg(F.sum("points").alias("expected_points"))

    def award(key: tuple, rows: pa.Table) -> pa.Table:
        if rows["points"].null_count:  # settled before
            return rows.select(["SeasonFile", "Team", "title_chance"])
        teams: dict[str, np.ndarray] = {}
        for team, points in zip(rows["Team"].to_pylist(), rows["points"]):
            teams[team] = teams.get(team, 0) + np.frombuffer(points.as_buffer(), np.int32)
        return pa.table({"SeasonFile": [key[0].as_py()] * len(teams), "Team": list(teams), "title_chance": _title_chances(list(teams.values()))})

    titles = play_seasons(matches, runs, seed).groupBy("SeasonFile").applyInArrow(award, "SeasonFile string, Team string, title_chance double")
    return expected.join(titles, ["SeasonFile", "Team"]).select("SeasonFile", "Team", "expected_points", "title_chance")
