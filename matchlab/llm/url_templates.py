"""URL filtering by rules and by path templates learned from them.

A rule names a host, its subdomains included, and the start of a path, and allows or blocks what it
fits.  Pages that no rule fits are judged by the path templates of their host.  The segments of a
path lead down a tree, as far as its nodes have enough pages.  Where many different segments of one shape (digits aside) follow the same
start, they are variable and become a wildcard.  So do segments of any shape, such as titles, where
many of them have few pages each for all that follow the start.  Branches of a node whose pages continue in the same
way are merged.  A template is blocked if the pages under it that rules judge are blocked almost
purely.  Its other pages have no say, however many they are.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlab import storage


class Rule(NamedTuple):
    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


#: Pages that a node needs to be split by the next segment; with fewer, they share one template.
SPLIT_FROM = 10

#: So many different segments of one shape, or with few pages each, behind one start are variable.
VARIABLE_FROM = 10

#: Labelled pages of average purity added to each template, and the purity from which it is blocked.
SMOOTHING = 10
BLOCKED_FROM = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Position of the longest rule that fits, or null."""
    order = sorted(range(len(rules)), key=lambda i: (-len(rules[i].text), i))
    fits = [F.when(((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path), i)
            for i in order]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def _split_nodes(paths: DataFrame) -> DataFrame:
    """Extend each template by its path's next segment, or by a wildcard where segments are variable."""
    segment = F.get("segments", F.size("template"))
    shaped = paths.withColumns({"segment": segment, "shape": F.regexp_replace(segment, "[0-9]+", "0")})
    nodes = shaped.select("host", "template", "shape", "segment").distinct()
    variable = nodes.groupBy("host", "template", "shape").count().where(F.col("count") >= VARIABLE_FROM).select(
        "host", "template", "shape", F.lit(True).alias("variable"))
    named = shaped.join(variable, ["host", "template", "shape"], "left").withColumn(
        "segment", F.when(F.col("variable"), F.concat(F.lit("*"), "shape")).otherwise(F.col("segment")))
    # among segments of equally many pages, each is rare if they outnumber its pages
    rare = named.groupBy("host", "template", "behind", "segment").agg(F.sum("pages").alias("own")).where(
        F.col("own") < F.sqrt("behind"))
    many = rare.groupBy("host", "template").count().where(F.col("count") >= VARIABLE_FROM)
    titles = rare.join(many, ["host", "template"]).select("host", "template", "segment", F.lit(True).alias("title"))
    segment = F.when(F.col("title"), "*").otherwise(F.col("segment"))
    return named.join(titles, ["host", "template", "segment"], "left").withColumn(
        "template", F.concat("template", F.array(segment))).select(*paths.columns)


def _find_templates(paths: DataFrame, folder: str) -> DataFrame:
    """Append ``template``, the segments of each path as far as its host's tree goes.

    Segments that all paths of a node share are taken in one step, so the rounds follow the branches of the
    tree and not the length of its paths.
    """
    paths = paths.withColumn("template", F.array().cast("array<string>"))
    rest = F.slice("segments", F.size("template") + 1, F.size("segments"))
    shared = F.zip_with("least", "most", lambda a, b: a.eqNullSafe(b))
    n_shared = F.when(F.array_contains(shared, False), F.array_position(shared, False) - 1).otherwise(F.size("least")).cast("int")
    level = 0
    while True:
        nodes = paths.groupBy("host", "template").agg(
            F.sum("pages").alias("behind"), F.min(rest).alias("least"), F.max(rest).alias("most"))
        walked = paths.join(nodes, ["host", "template"]).withColumn("template", F.when(F.col("behind") < SPLIT_FROM, F.col(
            "template")).otherwise(F.concat("template", F.slice(rest, F.lit(1), n_shared)))).drop("least", "most")
        ends = (F.col("behind") < SPLIT_FROM) | (F.size("segments") <= F.size("template"))
        told = storage.write_table(walked.withColumn("ends", ends), f"{folder}/level={level}")
        more = told.where("not ends")
        if more.isEmpty():
            return paths.sparkSession.read.parquet(folder).where("ends")
        paths = _split_nodes(more.drop("ends")).drop("behind")
        level += 1


def learn_templates(pages: DataFrame) -> DataFrame:
    """Judge each path of each host by its template: ``host``, ``path``, ``template``, ``purity``.

    ``pages`` has ``host``, ``path`` and ``blocked`` (null where no rule fits).
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = pages.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("blocked"),
    ).withColumn("segments", segments)
    folder = storage.run_dir(pages.sparkSession, "url-templates")
    paths = storage.write_table(paths, f"{folder}/paths")
    paths = _find_templates(paths, f"{folder}/levels")
    # a branch is the first segment; how its pages continue is told by the commonest templates behind it
    rest = F.slice("template", F.lit(2), F.size("template"))
    branches = paths.withColumns({"branch": F.coalesce(F.get("template", F.lit(0)), F.lit("")), "rest": rest})
    counted = branches.groupBy("host", "branch", "rest").agg(*[F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")])
    total = counted.groupBy("host", "branch").agg(F.sum("pages").alias("all_pages"))
    # shares are compared in quarters, so that branches of one make-up fall together
    shares = counted.join(total, ["host", "branch"]).withColumn("share", F.round(F.col("pages") * 4 / F.col("all_pages")))
    likeness = shares.where("share > 0").groupBy("host", "branch").agg(
        F.xxhash64(F.array_sort(F.collect_set(F.struct("rest", "share")))).alias("likeness"))
    grouped = counted.join(likeness, ["host", "branch"], "left").withColumn(
        "likeness", F.coalesce("likeness", F.xxhash64("branch")))
    average = grouped.agg(F.try_divide(F.sum("blocked"), F.sum("labelled")).alias("average"))  # one row
    pooled = grouped.groupBy("host", "likeness", "rest").agg(
        *[F.sum(c).alias(c) for c in ("labelled", "blocked")]).crossJoin(F.broadcast(average))
    purity = pooled.select("host", "likeness", "rest", (
        (F.col("blocked") + F.coalesce("average", F.lit(0.0)) * SMOOTHING) / (F.col("labelled") + SMOOTHING)).alias("purity"))
    return branches.join(grouped.select("host", "branch", "rest", "likeness"), ["host", "branch", "rest"]).join(
        purity, ["host", "likeness", "rest"]).select(
        "host", "path", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")


def filter_urls(df: DataFrame, rules: list[Rule], column: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` (null if none fits), ``template`` and ``verdict`` to every row.

    Existing columns of these names are replaced.  A null URL, or one without ``://``, has an empty host and
    path and is judged like any other.
    """
    own = {name: F.col(f"own{i}").alias(name) for i, name in enumerate(df.columns)}  # numbered, so no name clashes
    host, path = host_and_path(F.col(f"own{df.columns.index(column)}"))
    at = matching_rule(rules, F.col("host"), F.col("path"))
    texts = F.array(*[F.lit(rule.text) for rule in rules]).cast("array<string>")
    allows = F.array(*[F.lit(rule.allow) for rule in rules]).cast("array<boolean>")
    split = df.toDF(*[f"own{i}" for i in range(len(own))]).withColumns({"host": host, "path": path})
    ruled = split.withColumn("at", at).withColumns({"rule": F.get(texts, "at"), "allowed": F.get(allows, "at")}).drop("at")
    learned = learn_templates(ruled.select("host", "path", (~F.col("allowed")).alias("blocked")))
    by_method = F.coalesce(F.col("purity") < BLOCKED_FROM, F.lit(True))
    verdict = F.when(F.coalesce("allowed", by_method), "allow").otherwise("block")
    added = ["host", "path", "rule", "template", "verdict"]
    return ruled.join(learned, ["host", "path"], "left").withColumn("verdict", verdict).select(
        *[value for name, value in own.items() if name.lower() not in added], *added)
