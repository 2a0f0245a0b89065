"""Jobs over a folder of corpus tables; each takes (spark, data_dir) and returns one DataFrame.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding)
are read as Parquet.  Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab import storage
from matchlab.llm import (
    byte_pairs,
    byte_repeats,
    collocations,
    decontamination,
    fingerprints,
    near_duplicates,
    resampling,
    shards,
    token_files,
    toxicity,
    url_templates,
    vector_search,
    word_windows,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels: ``score`` and ``predicted``.

    The rows ``held_out`` are those that nothing was learned from, a fifth by the hash of their id.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    classifier = toxicity.fit(documents.where(~held_out), _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(documents, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many others it is linked to."""
    return near_duplicates.find_groups(_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def place_on_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 64 shards: ``doc_id``, ``slot``, ``shard``."""
    names = [f"shard-{i:03d}" for i in range(64)]
    return shards.place(_table(spark, data_dir, "documents").select("doc_id"), names)


def store_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids and report what the files hold of each."""
    folder = storage.run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as digests."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(documents, ranks).drop("text")
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def cut_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-word windows that earlier documents have."""
    cut = word_windows.remove_repeated_windows(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def cut_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred before."""
    cut = byte_repeats.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and whether that contaminates it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    judged = decontamination.judge(documents, _table(spark, data_dir, "benchmark"))
    return judged.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, and by path templates where no rule fits."""
    rules = [url_templates.Rule("net", "/", False), url_templates.Rule("example.net", "/en/", True),
             url_templates.Rule("example.com", "/de/", False), url_templates.Rule("org", "/fr/", True)]
    return url_templates.filter_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "template")


def link_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-bit fingerprint of every document, and the component that similar fingerprints form."""
    return fingerprints.find_components(_table(spark, data_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two to four words that hold together best in the documents of each language."""
    return collocations.find_phrases(_table(spark, data_dir, "documents"))
