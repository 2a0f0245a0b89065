"""Season-file deliveries: which delivery is current, and the raw lines of it.

A results feed delivers one file per competition group and season, possibly
several times (a partial file first, the full file later).  The newest
delivery of a file name supersedes every earlier one: largest
``delivered_at``, ties broken by the larger ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY_COLUMNS = ["file_id", "file_name", "competition_code", "season_label", "delivered_at"]


def latest_deliveries(season_files: DataFrame) -> DataFrame:
    """One row per file name: its newest delivery, all columns kept.

    The newest delivery is found with a partial (map-side) aggregate, so a
    file name delivered very many times never gathers in one task; the small
    per-name result is then semi-joined back to the deliveries.
    """
    newest = (season_files.groupBy("file_name")
              .agg(F.max(F.struct("delivered_at", "file_id")).alias("_newest"))
              .select(F.col("_newest.file_id").alias("file_id")))
    return season_files.join(newest, "file_id", "left_semi")


def require_deliveries(season_files: DataFrame) -> None:
    """Raise ``FileNotFoundError`` when no season file has been delivered."""
    if season_files.isEmpty():
        raise FileNotFoundError("no season files have been delivered")


def current_lines(match_rows: DataFrame, season_files: DataFrame,
                  delivery_columns: list[str] | None = None) -> DataFrame:
    """Lines of current (newest) deliveries, tagged with their delivery's metadata.

    The delivery table is one row per file, tiny next to the lines; the join
    is left to the planner, which broadcasts it once adaptive execution has
    measured its size against ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    cols = delivery_columns or DELIVERY_COLUMNS
    files = latest_deliveries(season_files).select(*cols)
    return match_rows.join(files, "file_id")


def scan_season_files(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """All lines of current files, untyped and uncleaned, with their file name."""
    require_deliveries(season_files)
    lines = current_lines(match_rows, season_files, ["file_id", "file_name"])
    return lines.select("row_id", F.col("file_name").alias("SeasonFile"), "line_no",
                        "Date", "HomeTeam", "AwayTeam", "FTR")


def tag_source_file(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """Each current line with the exact name, competition and season of its file."""
    require_deliveries(season_files)
    lines = current_lines(match_rows.select("row_id", "file_id"), season_files,
                          ["file_id", "file_name", "competition_code", "season_label"])
    return lines.select("row_id", F.col("file_name").alias("SeasonFile"),
                        "competition_code", "season_label")


def union_seasons(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """How the differing headers of current files line up by column name.

    Per distinct column name: the current files whose header holds it, their
    line count, and the line count of the other files, for which the stacked
    column is null.  Line counts are aggregated per file before anything is
    exploded, so the work on the lines is one partial aggregate.
    """
    files = latest_deliveries(season_files).select("file_id", "column_names")
    per_file = (match_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
                .join(files, "file_id", "right")
                .select("file_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "column_names"))
    total = per_file.agg(F.sum("n")).scalar()
    names = per_file.select("file_id", "n", F.explode(F.array_distinct("column_names")).alias("column_name"))
    return (names.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines"))
            .select("column_name", "n_files", "n_lines",
                    (F.coalesce(total, F.lit(0)) - F.col("n_lines")).cast("long").alias("n_lines_missing")))


def odds_columns(season_files: DataFrame, limit: int = 40) -> DataFrame:
    """Column names of current files that look like prices (ending in H, D or A).

    The loader's ``SeasonFile`` column is included, names are sorted by code
    point and the first ``limit`` are numbered from 1.  This is a top-k report:
    the limit is the feature.
    """
    spark = season_files.sparkSession
    names = (latest_deliveries(season_files)
             .select(F.explode("column_names").alias("column_name"))
             .unionByName(spark.createDataFrame([("SeasonFile",)], "column_name string"))
             .distinct()
             .where(F.substring("column_name", -1, 1).isin("H", "D", "A")))
    top = names.orderBy("column_name").limit(limit)
    # At most `limit` rows reach this unpartitioned window.
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy("column_name")).cast("int").alias("position"),
                      "column_name")


PRICE_COLUMNS = ("B365H", "B365D", "B365A")


def price_quality_report(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """Missing, NaN and non-positive prices per current file and price column.

    Blank lines (date and both teams null) are left out.  One partial
    aggregate per file computes all twelve counts; ``stack`` then turns the
    per-file row into one row per price column.
    """
    lines = current_lines(match_rows.select("file_id", "Date", "HomeTeam", "AwayTeam", *PRICE_COLUMNS),
                          season_files, ["file_id", "file_name"])
    lines = lines.where(~(F.col("Date").isNull() & F.col("HomeTeam").isNull() & F.col("AwayTeam").isNull()))
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    for p in PRICE_COLUMNS:
        c = F.col(p)
        aggs += [F.count(F.when(c.isNull(), 1)).alias(f"{p}_null"),
                 F.count(F.when(F.isnan(c), 1)).alias(f"{p}_nan"),
                 F.count(F.when(c <= 0, 1)).alias(f"{p}_nonpositive")]
    per_file = lines.groupBy(F.col("file_name").alias("SeasonFile")).agg(*aggs)
    stack_args = ", ".join(f"'{p}', {p}_null, {p}_nan, {p}_nonpositive" for p in PRICE_COLUMNS)
    return per_file.selectExpr(
        "SeasonFile", "n_lines",
        f"stack({len(PRICE_COLUMNS)}, {stack_args}) AS (price, n_null, n_nan, n_nonpositive)"
    ).select("SeasonFile", "price", "n_lines", "n_null", "n_nan", "n_nonpositive")


def delivery_changes(match_rows: DataFrame, season_files: DataFrame) -> DataFrame:
    """For each redelivered file, what changed against the previous delivery.

    Deliveries of one file name are put in ``delivered_at`` order; each later
    delivery is compared with the one before it.  Lines are matched on the
    stored (Date, HomeTeam, AwayTeam), each key once per delivery (its lowest
    line).  Instead of a full outer join per pair, every keyed line is tagged
    with the comparison(s) it takes part in (as the newer or the older side)
    and one aggregation per (comparison, key) decides added / removed /
    changed; a second partial aggregate counts them per comparison.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    pairs = (season_files.select("file_id", "file_name", "delivered_at")
             .withColumn("prev_file_id", F.lag("file_id").over(order))
             .where(F.col("prev_file_id").isNotNull())
             .select("file_id", "file_name", "prev_file_id"))
    named = match_rows.where(F.coalesce("Date", "HomeTeam", "AwayTeam").isNotNull())  # a blank line is no match
    keyed = (named.groupBy("file_id", "Date", "HomeTeam", "AwayTeam")
             .agg(F.min_by(F.struct("FTHG", "FTAG", "FTR"), "line_no").alias("v")))
    as_new = keyed.join(pairs.select(F.col("file_id"), F.col("file_id").alias("cmp")), "file_id") \
                  .select("cmp", "Date", "HomeTeam", "AwayTeam", F.col("v").alias("new_v"),
                          F.lit(None).cast(keyed.schema["v"].dataType).alias("old_v"),
                          F.lit(1).alias("in_new"), F.lit(0).alias("in_old"))
    as_old = keyed.join(pairs.select(F.col("prev_file_id").alias("file_id"), F.col("file_id").alias("cmp")),
                        "file_id") \
                  .select("cmp", "Date", "HomeTeam", "AwayTeam",
                          F.lit(None).cast(keyed.schema["v"].dataType).alias("new_v"),
                          F.col("v").alias("old_v"), F.lit(0).alias("in_new"), F.lit(1).alias("in_old"))
    per_key = (as_new.unionByName(as_old)
               .groupBy("cmp", "Date", "HomeTeam", "AwayTeam")
               .agg(F.max("in_new").alias("in_new"), F.max("in_old").alias("in_old"),
                    F.max("new_v").alias("new_v"), F.max("old_v").alias("old_v")))
    changed = ~(F.col("new_v.FTHG").eqNullSafe(F.col("old_v.FTHG"))
                & F.col("new_v.FTAG").eqNullSafe(F.col("old_v.FTAG"))
                & F.col("new_v.FTR").eqNullSafe(F.col("old_v.FTR")))
    counts = per_key.groupBy("cmp").agg(
        F.count(F.when((F.col("in_new") == 1) & (F.col("in_old") == 0), 1)).alias("n_added"),
        F.count(F.when((F.col("in_new") == 0) & (F.col("in_old") == 1), 1)).alias("n_removed"),
        F.count(F.when((F.col("in_new") == 1) & (F.col("in_old") == 1) & changed, 1)).alias("n_changed"))
    return (pairs.join(counts, pairs.file_id == counts.cmp, "left")
            .select(pairs.file_id, "file_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_added", "n_removed", "n_changed")]))


# DuckDB statements stating the same results over tables registered under
# their own names; the tests compare the Spark jobs with them.
LATEST_DELIVERIES_SQL = """
latest AS (
  SELECT * FROM season_files
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1),
current_lines AS (
  SELECT m.*, l.file_name, l.competition_code, l.season_label, l.delivered_at
  FROM match_rows m JOIN latest l USING (file_id))"""

SCANNED_LINES_SQL = f"""WITH {LATEST_DELIVERIES_SQL}
SELECT row_id, file_name AS SeasonFile, line_no, Date, HomeTeam, AwayTeam, FTR FROM current_lines"""

TAGGED_LINES_SQL = f"""WITH {LATEST_DELIVERIES_SQL}
SELECT row_id, file_name AS SeasonFile, competition_code, season_label FROM current_lines"""

HEADER_ALIGNMENT_SQL = f"""WITH {LATEST_DELIVERIES_SQL},
per_file AS (
  SELECT l.file_id, l.column_names, (SELECT count(*) FROM match_rows m WHERE m.file_id = l.file_id) AS n
  FROM latest l),
names AS (SELECT DISTINCT file_id, n, unnest(column_names) AS column_name FROM per_file)
SELECT column_name, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n_lines,
       CAST((SELECT sum(n) FROM per_file) - sum(n) AS BIGINT) AS n_lines_missing
FROM names GROUP BY column_name"""

PRICE_COLUMN_NAMES_SQL = f"""WITH {LATEST_DELIVERIES_SQL},
names AS (
  SELECT DISTINCT column_name FROM (
    SELECT unnest(column_names) AS column_name FROM latest UNION ALL SELECT 'SeasonFile'))
SELECT CAST(row_number() OVER (ORDER BY column_name) AS INTEGER) AS position, column_name
FROM names WHERE right(column_name, 1) IN ('H', 'D', 'A')
ORDER BY column_name LIMIT 40"""

PRICE_QUALITY_SQL = f"""WITH {LATEST_DELIVERIES_SQL},
l AS (SELECT * FROM current_lines WHERE NOT (Date IS NULL AND HomeTeam IS NULL AND AwayTeam IS NULL)),
u AS (
  SELECT file_name, 'B365H' AS price, B365H AS v FROM l UNION ALL
  SELECT file_name, 'B365D', B365D FROM l UNION ALL
  SELECT file_name, 'B365A', B365A FROM l)
SELECT file_name AS SeasonFile, price, count(*) AS n_lines,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan,
       count(*) FILTER (WHERE v <= 0 AND NOT isnan(v)) AS n_nonpositive
FROM u GROUP BY file_name, price"""

DELIVERY_CHANGES_SQL = """
WITH pairs AS (
  SELECT file_id, file_name,
         lag(file_id) OVER (PARTITION BY file_name ORDER BY delivered_at, file_id) AS prev_file_id
  FROM season_files),
p AS (SELECT * FROM pairs WHERE prev_file_id IS NOT NULL),
keyed AS (
  SELECT file_id, Date, HomeTeam, AwayTeam,
         arg_min({'h': FTHG, 'a': FTAG, 'r': FTR}, line_no) AS v
  FROM match_rows WHERE coalesce(Date, HomeTeam, AwayTeam) IS NOT NULL
  GROUP BY file_id, Date, HomeTeam, AwayTeam),
tagged AS (
  SELECT p.file_id AS cmp, k.Date, k.HomeTeam, k.AwayTeam, 1 AS in_new, 0 AS in_old, k.v AS nv, NULL AS ov
  FROM p JOIN keyed k ON k.file_id = p.file_id
  UNION ALL
  SELECT p.file_id AS cmp, k.Date, k.HomeTeam, k.AwayTeam, 0, 1, NULL, k.v
  FROM p JOIN keyed k ON k.file_id = p.prev_file_id),
per_key AS (
  SELECT cmp, max(in_new) AS in_new, max(in_old) AS in_old, max(nv) AS nv, max(ov) AS ov
  FROM tagged GROUP BY cmp, Date, HomeTeam, AwayTeam),
counts AS (
  SELECT cmp,
         count(*) FILTER (WHERE in_new = 1 AND in_old = 0) AS n_added,
         count(*) FILTER (WHERE in_new = 0 AND in_old = 1) AS n_removed,
         count(*) FILTER (WHERE in_new = 1 AND in_old = 1 AND NOT (
             nv.h IS NOT DISTINCT FROM ov.h AND nv.a IS NOT DISTINCT FROM ov.a
             AND nv.r IS NOT DISTINCT FROM ov.r)) AS n_changed
  FROM per_key GROUP BY cmp)
SELECT p.file_id, p.file_name, coalesce(n_added, 0) AS n_added,
       coalesce(n_removed, 0) AS n_removed, coalesce(n_changed, 0) AS n_changed
FROM p LEFT JOIN counts ON counts.cmp = p.file_id"""
