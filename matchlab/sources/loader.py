"""The typed match table every later job reads, and the lines it rejects.

``load_season_files`` keeps the lines of the newest delivery of each file,
drops lines without a usable date or teams, parses the date, encodes the
result and cleans the three main prices.  ``quarantine_bad_lines`` lists the
dropped lines with the first reason that applies, so kept plus quarantined
lines always equal the lines of current deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab.functions.dates import parse_match_date
from matchlab.functions.odds import clean_price
from matchlab.functions.results import encode_result
from matchlab.sources.deliveries import LATEST_DELIVERIES_SQL, current_lines

MATCH_COLUMNS = ["match_id", "SeasonFile", "league", "match_date", "HomeTeam", "AwayTeam",
                 "FTHG", "FTAG", "FTR", "Result", "B365H", "B365D", "B365A"]
MATCH_SCHEMA = ("match_id bigint, SeasonFile string, league string, match_date date, "
                "HomeTeam string, AwayTeam string, FTHG int, FTAG int, FTR string, "
                "Result int, B365H double, B365D double, B365A double")

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("blank_line", "missing_date", "missing_team", "bad_date")


def _empty(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def reject_reason(date: Column, home: Column, away: Column, match_date: Column) -> Column:
    """First applicable reason a line cannot become a match, or null if it can."""
    return (F.when(_empty(date) & _empty(home) & _empty(away), F.lit("blank_line"))
            .when(_empty(date), F.lit("missing_date"))
            .when(_empty(home) | _empty(away), F.lit("missing_team"))
            .when(match_date.isNull(), F.lit("bad_date")))


def typed_matches(lines: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Turn current lines (with ``file_name`` and ``competition_code``) into matches.

    Shared by the batch loader, the merge and the streaming ingest, so all
    three produce identical rows; ``carry`` names extra line columns to keep.
    """
    dated = lines.withColumn("match_date", parse_match_date(F.col("Date")))
    kept = dated.where(reject_reason(F.col("Date"), F.col("HomeTeam"), F.col("AwayTeam"),
                                     F.col("match_date")).isNull())
    return kept.select(
        F.col("row_id").alias("match_id"),
        F.col("file_name").alias("SeasonFile"),
        F.col("competition_code").alias("league"),
        "match_date", "HomeTeam", "AwayTeam",
        F.col("FTHG").cast("int").alias("FTHG"), F.col("FTAG").cast("int").alias("FTAG"),
        "FTR", encode_result(F.col("FTR")).alias("Result"),
        *[clean_price(F.col(p)).alias(p) for p in ("B365H", "B365D", "B365A")], *carry)


def rejected_lines(lines: DataFrame, carry: list[str] | tuple = ()) -> DataFrame:
    """Lines that ``typed_matches`` drops, with the reason."""
    dated = lines.withColumn("match_date", parse_match_date(F.col("Date")))
    reason = reject_reason(F.col("Date"), F.col("HomeTeam"), F.col("AwayTeam"), F.col("match_date"))
    return (dated.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("row_id").alias("match_id"), F.col("file_name").alias("SeasonFile"),
                    "line_no", "reason", *carry))


LINE_COLUMNS = ["row_id", "file_id", "line_no", "Date", "HomeTeam", "AwayTeam",
                "FTHG", "FTAG", "FTR", "B365H", "B365D", "B365A"]


def load_season_files(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """The typed match table: one row per usable line of the newest deliveries.

    ``match_id`` is the line's ``row_id``; repeated lines stay separate
    matches; team names are kept exactly as written.
    """
    lines = current_lines(match_rows.select(*LINE_COLUMNS), season_files,
                          ["file_id", "file_name", "competition_code"])
    return typed_matches(lines)


def quarantine_bad_lines(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """Every line of a newest delivery that the loader drops, with its reason."""
    lines = current_lines(match_rows.select("row_id", "file_id", "line_no", "Date", "HomeTeam", "AwayTeam"),
                          season_files, ["file_id", "file_name"])
    return rejected_lines(lines)


def parse_match_dates(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """Raw and parsed dates of every current line (null where unreadable)."""
    lines = current_lines(match_rows.select("row_id", "file_id", "Date"), season_files, ["file_id"])
    return lines.select("row_id", "Date", parse_match_date(F.col("Date")).alias("match_date"))


# DuckDB statements for the same results (tables registered under their names).
PARSED_DATE_SQL = """CASE
  WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_cast(printf('%04d-%02d-%02d',
    CAST(regexp_extract(trim({c}), '^([0-9]+)-([0-9]+)-([0-9]+)$', 1) AS INT),
    CAST(regexp_extract(trim({c}), '^([0-9]+)-([0-9]+)-([0-9]+)$', 2) AS INT),
    CAST(regexp_extract(trim({c}), '^([0-9]+)-([0-9]+)-([0-9]+)$', 3) AS INT)) AS DATE)
  WHEN regexp_matches(trim({c}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_cast(printf('%04d-%02d-%02d',
    CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INT),
    CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INT),
    CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INT)) AS DATE)
  WHEN regexp_matches(trim({c}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$') THEN try_cast(printf('%04d-%02d-%02d',
    CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INT)
      + CASE WHEN CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 3) AS INT) < 50 THEN 2000 ELSE 1900 END,
    CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 2) AS INT),
    CAST(regexp_extract(trim({c}), '^([0-9]+)/([0-9]+)/([0-9]+)$', 1) AS INT)) AS DATE)
END"""

CLASSIFIED_LINES_SQL = f"""{LATEST_DELIVERIES_SQL},
dated AS (SELECT *, {PARSED_DATE_SQL.format(c='Date')} AS match_date FROM current_lines),
classified AS (
  SELECT *, CASE
    WHEN coalesce(trim(Date), '') = '' AND coalesce(trim(HomeTeam), '') = '' AND coalesce(trim(AwayTeam), '') = ''
      THEN 'blank_line'
    WHEN coalesce(trim(Date), '') = '' THEN 'missing_date'
    WHEN coalesce(trim(HomeTeam), '') = '' OR coalesce(trim(AwayTeam), '') = '' THEN 'missing_team'
    WHEN match_date IS NULL THEN 'bad_date' END AS reason
  FROM dated)"""

# The loaded match table as a CTE named `matches`, for reuse by other statements.
MATCHES_CTE_SQL = f"""{CLASSIFIED_LINES_SQL},
matches AS (
  SELECT row_id AS match_id, file_name AS SeasonFile, competition_code AS league, match_date,
         HomeTeam, AwayTeam, FTHG, FTAG, FTR,
         CAST(CASE FTR WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS INTEGER) AS Result,
         CASE WHEN NOT isnan(B365H) AND B365H > 0 THEN B365H END AS B365H,
         CASE WHEN NOT isnan(B365D) AND B365D > 0 THEN B365D END AS B365D,
         CASE WHEN NOT isnan(B365A) AND B365A > 0 THEN B365A END AS B365A
  FROM classified WHERE reason IS NULL)"""

LOADED_MATCHES_SQL = f"WITH {MATCHES_CTE_SQL}\nSELECT * FROM matches"

QUARANTINED_LINES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT row_id AS match_id, file_name AS SeasonFile, line_no, reason FROM classified WHERE reason IS NOT NULL"""

PARSED_DATES_SQL = f"""WITH {LATEST_DELIVERIES_SQL}
SELECT row_id, Date, {PARSED_DATE_SQL.format(c='Date')} AS match_date FROM current_lines"""
