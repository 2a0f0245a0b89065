"""Find benchmark passages in training texts by their word windows.

The windows of all benchmark items form a hash table that every task holds.  Each window of a
document's words is looked up by the hash of a few of its words, and a hit is verified word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-case ASCII letters, digits and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATED_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOW = 13

#: Benchmarks of more windows (of some 200 bytes each) are joined by a shuffle, not held by every task.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """The words of a text, A to Z lower-cased; none for a null text."""
    # a text of ASCII characters alone can take the fast way to lower case
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def _probe(words: Column, start: Column, length: Column) -> Column:
    """Hash of a window's length and four of its words, from the first to the last; ``start`` counts from 0."""
    at = [(start + F.floor((length - 1) * part / 3)).cast("int") for part in range(4)]
    return F.xxhash64(length, *[F.get(words, i) for i in at])


def benchmark_windows(benchmark: DataFrame, key: str, column: str, width: int) -> DataFrame:
    """Distinct windows: ``length``, ``probe``, ``window`` (its words) and the ``items`` that hold it."""
    items = benchmark.select(F.col(key).cast("string").alias("item"), words(F.col(column)).alias("words")).where(
        F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(width))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (items.select("item", length.alias("length"), "words", F.explode(starts).alias("start"))
            .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item").alias("items"))
            .withColumn("probe", _probe(F.col("window"), F.lit(0), F.col("length"))))


def find_passages(df: DataFrame, benchmark: DataFrame, width: int = WINDOW, key: str = "doc_id", column: str = "text",
                  item_key: str = "item_id", item_column: str = "text") -> DataFrame:
    """What each document shares with the benchmark: ``doc_id``, ``n_words``, ``hit`` (word positions from 0), ``items``.

    A benchmark item of fewer than ``width`` words is one window; one without words is ignored.
    Documents without an id are left out.  Rows that share an id are taken as copies of one document, of which
    the longest counts.  The ids of items are given as text, sorted; null ids are left out.
    """
    windows = benchmark_windows(benchmark, item_key, item_column, width)
    found = windows.groupBy("length").count().collect()  # one row for each length up to the width
    lengths = sorted(row["length"] for row in found)
    documents = df.select(F.col(f"`{key}`").alias("doc_id"), words(F.col(f"`{column}`")).alias("words")).where("doc_id is not null")

    sizes = F.array(*map(F.lit, lengths)).cast("array<int>")
    own = F.slice("words", F.greatest(F.col("start") + 1, F.lit(1)), F.col("size"))
    covered = F.when(F.col("size") > 0, F.sequence(F.col("start"), F.col("start") + F.col("size") - 1))

    def scanned(first: int, sizes: Column) -> DataFrame:
        starts = documents.select("doc_id", "words", F.explode(F.sequence(F.lit(first), F.size("words") - 1)).alias("start"))
        return starts.select("doc_id", "words", "start", F.explode(sizes).alias("size")).withColumn(
            "key", _probe(F.col("words"), F.col("start"), F.col("size")))

    if sum(row["count"] for row in found) <= BROADCAST_WINDOWS:
        # one pass over the texts: each document's empty window, before its first word, meets the one
        # below, so that its words are counted even if nothing is hit
        empty = df.sparkSession.range(1).select(
            F.lit(0).alias("length"), F.array().cast("array<string>").alias("window"), F.lit(None).cast("array<string>").alias("items")).withColumn(
            "probe", _probe(F.col("window"), F.lit(-1), F.lit(0)))
        hits = scanned(-1, F.when(F.col("start") < 0, F.array(F.lit(0))).otherwise(sizes)).join(
            F.broadcast(windows.unionByName(empty)),
            (F.col("key") == F.col("probe")) & (F.col("size") == F.col("length")) & (own == F.col("window")))
        hits = hits.select("doc_id", F.when(F.col("size") == 0, F.size("words")).alias("n"), covered.alias("covered"), "items")
    else:
        # only the words of a window are shuffled with it, not those of its document
        placed = scanned(0, sizes).where("start >= 0").select("doc_id", "start", "size", "key", own.alias("own"))
        hits = placed.join(windows, (F.col("key") == F.col("probe")) & (F.col("size") == F.col("length")) & (F.col("own") == F.col("window")))
        hits = hits.select("doc_id", F.lit(None).cast("int").alias("n"), covered.alias("covered"), "items").unionAll(
            documents.select("doc_id", F.size("words"), F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")))
    return hits.groupBy("doc_id").agg(
        F.max("n").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _judged(df: DataFrame, benchmark: DataFrame, key: str, column: str, **names) -> tuple[DataFrame, dict[str, Column]]:
    """The rows of ``df`` with what was found in them, and where each of its own columns stands there.

    Own columns are numbered meanwhile, so that none of their names can clash.
    """
    own = {name: F.col(f"own{i}").alias(name) for i, name in enumerate(df.columns)}
    rows = df.toDF(*[f"own{i}" for i in range(len(own))])
    key_column, text = F.col(f"own{df.columns.index(key)}"), F.col(f"own{df.columns.index(column)}")
    rows = rows.withColumn("alone", F.when(key_column.isNull(), F.size(words(text))).cast("long"))
    found = find_passages(df, benchmark, key=key, column=column, **names)
    joined = rows.join(found, key_column == found["doc_id"], "left").withColumns({
        "n_words": F.coalesce("n_words", "alone"), "hit": F.coalesce("hit", F.array().cast("array<int>")),
        "items": F.coalesce("items", F.array().cast("array<string>"))})
    return joined.withColumn("contaminated", (F.size("hit") > 0) & (F.size("hit") * 20 >= F.col("n_words"))), own


def judge(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", column: str = "text", **names) -> DataFrame:
    """Append ``n_words``, ``hit``, ``items`` and ``contaminated`` to every document.

    A document is contaminated if at least one in twenty of its words is hit.  Existing columns of
    these names are replaced.
    """
    judged, own = _judged(df, benchmark, key, column, **names)
    added = ["n_words", "hit", "items", "contaminated"]
    return judged.select(*[value for name, value in own.items() if name.lower() not in added], *added)


def remove_documents(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", column: str = "text", **names) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    judged, own = _judged(df, benchmark, key, column, **names)
    return judged.where("not contaminated").select(*own.values())


def remove_passages(df: DataFrame, benchmark: DataFrame, key: str = "doc_id", column: str = "text", **names) -> DataFrame:
    """All documents, without the words that are hit and the separators before them."""
    judged, own = _judged(df, benchmark, key, column, **names)
    text = F.col(f"own{df.columns.index(column)}")
    pieces = F.regexp_extract_all(text, F.lit(_SEPARATED_WORD), F.lit(0))
    whole = F.array_join(pieces, "")
    left = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("hit", i)), "")
    cut = F.concat(left, text.substr(F.length(whole) + 1, F.length(text)))
    return judged.select(*(own | {column: F.when(F.size("hit") > 0, cut).otherwise(text).alias(column)}).values())
