"""Forecast evaluation: accuracy, classification report, confusion matrix, Brier.

Every metric is an algebraic aggregate (counts and sums) grouped by run,
league or variant, so it is computed with map-side partial aggregation and a
hot group (one run holding most rows) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab.functions.results import encode_result

CLASSES = (0, 1, 2)


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the largest of three values; the lowest index wins ties."""
    return (F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)).cast("int")


def scored_rows(scored_matches: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Usable stored forecasts: run_id, row_id, label, p0-p2 and prediction.

    Copies (equal run_id, row_id) count once; the label comes from the
    line's FTR; rows without a label or without exactly three known
    probabilities are skipped.  Both the de-duplication and the label join
    key on ``row_id``, so one exchange of the forecasts on ``row_id`` serves
    both (the aggregate's clustering on (row_id, run_id) is satisfied by it).
    """
    prob = F.col("probability")
    usable = (prob.isNotNull() & (F.size(prob) == 3)
              & F.forall(prob, lambda x: x.isNotNull()))
    forecasts = (scored_matches.select("run_id", "row_id", "probability")
                 .where(usable)
                 .repartition("row_id")
                 .dropDuplicates(["row_id", "run_id"]))
    labels = match_rows.select("row_id", encode_result(F.col("FTR")).alias("label")) \
        .where(F.col("label").isNotNull())
    p = [F.col("probability")[i] for i in CLASSES]
    return (forecasts.join(labels, "row_id")
            .select("run_id", "row_id", "label", p[0].alias("p0"), p[1].alias("p1"), p[2].alias("p2"),
                    argmax3(*p).alias("prediction")))


def _brier(k: int) -> Column:
    return F.avg(F.pow(F.col(f"p{k}") - (F.col("label") == k).cast("double"), 2))


def forecast_metrics(rows: DataFrame, group: list[str]) -> DataFrame:
    """n, accuracy, per-class and macro Brier per group (rows need label, prediction, p0-p2)."""
    return (rows.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                 *[_brier(k).alias(f"brier_{k}") for k in CLASSES])
            .withColumn("brier_macro", (F.col("brier_0") + F.col("brier_1") + F.col("brier_2")) / 3))


def confusion_counts(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row per group with the nine (label, prediction) cell counts."""
    cells = [F.count(F.when((F.col("label") == t) & (F.col("prediction") == p), 1)).alias(f"c{t}{p}")
             for t in CLASSES for p in CLASSES]
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *cells)


def accuracy(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = group or ["run_id"]
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def confusion_matrix(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Three rows per group (label 0-2) with counts per predicted class; empty cells are 0."""
    group = group or ["run_id"]
    counts = confusion_counts(rows, group)
    stack = ", ".join(f"{t}, c{t}0, c{t}1, c{t}2" for t in CLASSES)
    return counts.selectExpr(*group, f"stack(3, {stack}) AS (label, pred_0, pred_1, pred_2)") \
        .withColumn("label", F.col("label").cast("int"))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted rows; 0/0 is 0."""
    group = group or ["run_id"]
    c = confusion_counts(rows, group)
    cols = {}
    for k in CLASSES:
        tp = F.col(f"c{k}{k}")
        predicted = sum((F.col(f"c{t}{k}") for t in CLASSES), F.lit(0))
        support = sum((F.col(f"c{k}{p}") for p in CLASSES), F.lit(0))
        prec = _safe_div(tp, predicted)
        rec = _safe_div(tp, support)
        cols[f"precision_{k}"] = prec
        cols[f"recall_{k}"] = rec
        cols[f"support_{k}"] = support.cast("long")
    c = c.withColumns(cols)
    c = c.withColumns({f"f1_{k}": _safe_div(2 * F.col(f"precision_{k}") * F.col(f"recall_{k}"),
                                            F.col(f"precision_{k}") + F.col(f"recall_{k}"))
                       for k in CLASSES})
    macro = {f"macro_{m}": sum((F.col(f"{m}_{k}") for k in CLASSES), F.lit(0.0)) / 3
             for m in ("precision", "recall", "f1")}
    weighted = {f"weighted_{m}": _safe_div(sum((F.col(f"{m}_{k}") * F.col(f"support_{k}") for k in CLASSES),
                                               F.lit(0.0)), F.col("n"))
                for m in ("precision", "recall", "f1")}
    c = c.withColumns(macro).withColumns(weighted)
    parts = [f"'{k}', precision_{k}, recall_{k}, f1_{k}, support_{k}" for k in CLASSES]
    parts += ["'macro', macro_precision, macro_recall, macro_f1, n",
              "'weighted', weighted_precision, weighted_recall, weighted_f1, n"]
    return c.selectExpr(*group, f"stack(5, {', '.join(parts)}) AS (row, precision, recall, f1, support)")


def brier_per_class(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = group or ["run_id"]
    return rows.groupBy(*group).agg(*[_brier(k).alias(f"brier_{k}") for k in CLASSES])


def brier_macro(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    group = group or ["run_id"]
    return brier_per_class(rows, group).select(
        *group, ((F.col("brier_0") + F.col("brier_1") + F.col("brier_2")) / 3).alias("brier_macro"))


def calibration_comparison(rows: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Raw against calibrated Brier scores on the matches both runs scored.

    For each (feature_set, include_current) with both kinds of run, the
    smallest run_id of each kind is compared on the rows both scored.
    """
    runs = model_runs.groupBy("feature_set", "include_current").agg(
        F.min(F.when(~F.col("calibrated"), F.col("run_id"))).alias("raw_run"),
        F.min(F.when(F.col("calibrated"), F.col("run_id"))).alias("cal_run")) \
        .where(F.col("raw_run").isNotNull() & F.col("cal_run").isNotNull())
    tagged = (rows.join(F.broadcast(runs.select(F.col("raw_run").alias("run_id"), "feature_set",
                                                "include_current", "cal_run", F.lit("raw").alias("variant"))
                                    .unionByName(runs.select(F.col("cal_run").alias("run_id"), "feature_set",
                                                             "include_current", "cal_run",
                                                             F.lit("calibrated").alias("variant")))),
                        "run_id"))
    both = (tagged.groupBy("cal_run", "row_id").agg(F.count(F.lit(1)).alias("_k"))
            .where(F.col("_k") == 2).drop("_k"))
    paired = tagged.join(both, ["cal_run", "row_id"], "left_semi")
    m = forecast_metrics(paired, ["feature_set", "include_current", "variant"])
    return m.select(F.col("feature_set").cast("int").alias("feature_set"), "include_current", "variant", "n",
                    "brier_0", "brier_1", "brier_2", "brier_macro")


def evaluate_scored_runs(rows: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and macro Brier per stored run; runs without rows get n = 0."""
    f1 = (classification_report(rows).where(F.col("row") == "macro")
          .select("run_id", F.col("f1").alias("f1_macro")))
    m = forecast_metrics(rows, ["run_id"]).select("run_id", "n", "accuracy", "brier_macro")
    return (model_runs.select("run_id", "run_name").join(m, "run_id", "left").join(f1, "run_id", "left")
            .select("run_id", "run_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "accuracy", "f1_macro", "brier_macro"))


def tipster_leaderboard(rows: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Runs ranked by macro Brier on the rows every stored run scored."""
    n_runs = model_runs.select("run_id").distinct().agg(F.count(F.lit(1))).scalar()
    runs = model_runs.select("run_id").distinct()
    common = (rows.join(runs, "run_id", "left_semi")
              .groupBy("row_id").agg(F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") == n_runs).select("row_id"))
    on_common = rows.join(common, "row_id", "left_semi")
    scores = brier_macro(on_common).join(
        on_common.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_common")), "run_id")
    # one row per stored run: a small, fixed-size table
    ranked = runs.join(scores, "run_id", "left").withColumn(
        "rank", F.when(F.col("brier_macro").isNotNull(),
                       F.rank().over(Window.orderBy(F.col("brier_macro").asc_nulls_last(), "run_id"))))
    return ranked.select("run_id", F.coalesce("n_common", F.lit(0)).cast("long").alias("n_common"),
                         "brier_macro", F.col("rank").cast("int").alias("rank"))


def forecast_reliability(rows: DataFrame, n_bins: int = 10) -> DataFrame:
    """Per run, class and bin of equal width: the mean forecast beside the share of results that came true.

    A forecast that is not within 0 to 1 is in no bin.
    """
    edges = F.array(*[F.lit(i / n_bins) for i in range(1, n_bins)]).cast("array<double>")
    classes = F.array(*[F.struct(F.lit(k).alias("class"), F.col(f"p{k}").alias("p")) for k in CLASSES])
    values = rows.select("run_id", "label", F.inline(classes)).where((F.col("p") >= 0) & (F.col("p") <= 1))
    return values.groupBy("run_id", "class", F.size(F.filter(edges, lambda edge: edge <= F.col("p"))).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_forecast"),
        F.avg((F.col("label") == F.col("class")).cast("double")).alias("observed_share"))


def value_bet_backtest(rows: DataFrame, matches: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per run: the bets where its forecast times the price is above 1, one unit each, and what they return."""
    prices = matches.select(F.col("match_id").alias("row_id"), F.array("B365H", "B365D", "B365A").alias("prices"))
    bets = rows.join(prices, "row_id").select("run_id", "label", F.posexplode(F.arrays_zip(
        F.array("p0", "p1", "p2").alias("p"), F.col("prices").alias("price"))).alias("outcome", "bet")).select(
        "run_id", (F.col("label") == F.col("outcome")).alias("won"), F.col("bet.price").alias("price"), F.col("bet.p").alias("p"))
    placed = bets.where(~F.isnan("p") & (F.col("p") * F.col("price") > 1))
    totals = placed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_bets"), F.count_if("won").alias("n_won"),
        F.sum(F.when(F.col("won"), F.col("price")).otherwise(0.0) - 1).alias("profit"))
    none = F.lit(0).cast("long")
    return model_runs.select("run_id").join(totals, "run_id", "left").select(
        "run_id", F.coalesce("n_bets", none).alias("n_bets"), F.coalesce("n_won", none).alias("n_won"),
        F.coalesce("profit", F.lit(0.0)).alias("profit"), (F.col("profit") / F.col("n_bets")).alias("return_rate"))


def compare_run_pairs(rows: DataFrame) -> DataFrame:
    """For every two runs: how much their Brier losses differ on the matches that both scored.

    ``mean_difference`` is positive if ``run_b`` forecasts better; set it against ``standard_error`` to tell
    skill from luck.  Rows that hold a NaN are left out.  Runs are paired match by match, so a match gives as
    many rows as pairs of runs scored it.
    """
    loss = sum((F.pow(F.col(f"p{k}") - (F.col("label") == k).cast("double"), 2) for k in CLASSES), F.lit(0.0)) / len(CLASSES)
    losses = rows.select("row_id", "run_id", loss.alias("loss")).where(~F.isnan("loss"))
    runs = losses.groupBy("row_id").agg(F.collect_list(F.struct("run_id", "loss")).alias("runs"))
    pairs = runs.select(F.explode("runs").alias("a"), "runs").select("a", F.explode("runs").alias("b")).where("a.run_id < b.run_id")
    difference = F.col("a.loss") - F.col("b.loss")
    return pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(difference).alias("mean_difference"),
        (F.stddev_samp(difference) / F.sqrt(F.count(F.lit(1)))).alias("standard_error"))


def market_baseline_metrics(features: DataFrame) -> DataFrame:
    """The market's margin-free probabilities scored as a forecast, per league and overall.

    The overall row is derived from the per-league sums, so the match table is
    aggregated once.
    """
    rows = (features.where(F.col("Result").isNotNull() & F.col("p_home").isNotNull()
                           & F.col("p_draw").isNotNull() & F.col("p_away").isNotNull())
            .select("league", F.col("Result").alias("label"), F.col("p_home").alias("p0"),
                    F.col("p_draw").alias("p1"), F.col("p_away").alias("p2")))
    rows = rows.withColumn("prediction", argmax3(F.col("p0"), F.col("p1"), F.col("p2")))
    sq = {f"s{k}": F.sum(F.pow(F.col(f"p{k}") - (F.col("label") == k).cast("double"), 2)) for k in CLASSES}
    per_league = rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("hits"),
        *[c.alias(n) for n, c in sq.items()])
    overall = per_league.agg(F.lit(None).cast("string").alias("league"), F.sum("n").alias("n"),
                             F.sum("hits").alias("hits"), *[F.sum(n).alias(n) for n in sq])
    both = per_league.unionByName(overall)
    return both.select("league", F.col("n").cast("long").alias("n"), (F.col("hits") / F.col("n")).alias("accuracy"),
                       *[(F.col(f"s{k}") / F.col("n")).alias(f"brier_{k}") for k in CLASSES],
                       ((F.col("s0") + F.col("s1") + F.col("s2")) / F.col("n") / 3).alias("brier_macro"))


# DuckDB statements for the same metrics over the tables registered under their names.
SCORED_ROWS_CTE_SQL = """
scored AS (
  SELECT DISTINCT ON (run_id, row_id) run_id, row_id, probability FROM scored_matches
  WHERE probability IS NOT NULL AND len(probability) = 3 AND list_count(probability) = 3),
rows AS (
  SELECT s.run_id, s.row_id,
    CAST(CASE m.FTR WHEN 'H' THEN 0 WHEN 'D' THEN 1 WHEN 'A' THEN 2 END AS INTEGER) AS label,
    s.probability[1] AS p0, s.probability[2] AS p1, s.probability[3] AS p2
  FROM scored s JOIN match_rows m USING (row_id)
  WHERE m.FTR IN ('H', 'D', 'A')),
r AS (
  SELECT *, CAST(CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS INTEGER) AS prediction
  FROM rows)"""

BRIER_TERMS_SQL = ("avg(power(p0 - CAST(label = 0 AS DOUBLE), 2)) AS brier_0, "
                   "avg(power(p1 - CAST(label = 1 AS DOUBLE), 2)) AS brier_1, "
                   "avg(power(p2 - CAST(label = 2 AS DOUBLE), 2)) AS brier_2")

RUN_ACCURACY_SQL = f"""WITH {SCORED_ROWS_CTE_SQL}
SELECT run_id, count(*) AS n, avg(CAST(label = prediction AS DOUBLE)) AS accuracy FROM r GROUP BY run_id"""

RUN_CONFUSION_SQL = f"""WITH {SCORED_ROWS_CTE_SQL},
runs AS (SELECT DISTINCT run_id FROM r), labels AS (SELECT unnest([0, 1, 2]) AS label)
SELECT run_id, CAST(labels.label AS INTEGER) AS label,
  count(r.row_id) FILTER (WHERE r.prediction = 0) AS pred_0,
  count(r.row_id) FILTER (WHERE r.prediction = 1) AS pred_1,
  count(r.row_id) FILTER (WHERE r.prediction = 2) AS pred_2
FROM runs CROSS JOIN labels LEFT JOIN r USING (run_id, label)
GROUP BY run_id, labels.label"""

RUN_CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_ROWS_CTE_SQL},
runs AS (SELECT run_id, count(*) AS n FROM r GROUP BY run_id),
per_class AS (
  SELECT runs.run_id, runs.n, k.k,
    (SELECT count(*) FROM r x WHERE x.run_id = runs.run_id AND x.label = k.k AND x.prediction = k.k) AS tp,
    (SELECT count(*) FROM r x WHERE x.run_id = runs.run_id AND x.prediction = k.k) AS predicted,
    (SELECT count(*) FROM r x WHERE x.run_id = runs.run_id AND x.label = k.k) AS support
  FROM runs CROSS JOIN (SELECT unnest([0, 1, 2]) AS k) k),
pr AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM per_class),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM pr)
SELECT run_id, CAST(k AS VARCHAR) AS row, precision, recall, f1, support FROM f
UNION ALL
SELECT run_id, 'macro', avg(precision), avg(recall), avg(f1), max(n) FROM f GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(precision * support) / max(n), sum(recall * support) / max(n),
  sum(f1 * support) / max(n), max(n) FROM f GROUP BY run_id"""

RUN_BRIER_SQL = f"""WITH {SCORED_ROWS_CTE_SQL}
SELECT run_id, {BRIER_TERMS_SQL} FROM r GROUP BY run_id"""

RUN_BRIER_MACRO_SQL = f"""WITH {SCORED_ROWS_CTE_SQL},
b AS (SELECT run_id, {BRIER_TERMS_SQL} FROM r GROUP BY run_id)
SELECT run_id, (brier_0 + brier_1 + brier_2) / 3 AS brier_macro FROM b"""

CALIBRATION_COMPARISON_SQL = f"""WITH {SCORED_ROWS_CTE_SQL},
pairs AS (
  SELECT feature_set, include_current,
    min(run_id) FILTER (WHERE NOT calibrated) AS raw_run, min(run_id) FILTER (WHERE calibrated) AS cal_run
  FROM model_runs GROUP BY feature_set, include_current
  HAVING raw_run IS NOT NULL AND cal_run IS NOT NULL),
tagged AS (
  SELECT p.feature_set, p.include_current, 'raw' AS variant, r.*
  FROM pairs p JOIN r ON r.run_id = p.raw_run
  WHERE r.row_id IN (SELECT row_id FROM r WHERE run_id = p.cal_run)
  UNION ALL
  SELECT p.feature_set, p.include_current, 'calibrated', r.*
  FROM pairs p JOIN r ON r.run_id = p.cal_run
  WHERE r.row_id IN (SELECT row_id FROM r WHERE run_id = p.raw_run))
SELECT CAST(feature_set AS INTEGER) AS feature_set, include_current, variant, count(*) AS n, {BRIER_TERMS_SQL},
  (avg(power(p0 - CAST(label = 0 AS DOUBLE), 2)) + avg(power(p1 - CAST(label = 1 AS DOUBLE), 2))
   + avg(power(p2 - CAST(label = 2 AS DOUBLE), 2))) / 3 AS brier_macro
FROM tagged GROUP BY feature_set, include_current, variant"""
