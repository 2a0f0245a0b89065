"""Prepare a corpus for training a language model, in stages.

``run`` cleans ``documents`` stage by stage.  Every stage is written as Parquet below the shared folder
and read again by the next one, so a lost executor never takes a finished stage with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchlab import storage
from matchlab.llm import byte_pairs, byte_repeats, decontamination, near_duplicates, toxicity
from matchlab.llm.batches import with_python_column


#: Whole texts that travel to a Python worker at once.  Spark's own limit, of 10,000, takes much of an executor's memory.
BATCH_ROWS = 1_000


def _packed(docs: DataFrame) -> DataFrame:
    """Only ``doc_id``, ``text`` and one column ``others``, so that no name clashes with an operator's.

    From then on, the session sends at most BATCH_ROWS rows to Python at once.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(docs.sparkSession.conf.get(setting))
    docs.sparkSession.conf.set(setting, min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> list:
    """The columns of ``docs`` again; a column ``n_chars`` counts the characters of the text."""
    columns = {c: F.col("others")[c].alias(c) for c in docs.columns if c != "text"} | {"text": packed["text"]}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return [columns[c] for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that are more likely toxic than not, as learned from the table ``labels``."""
    packed = _packed(docs)
    scored = toxicity.score(packed, toxicity.fit(packed, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.where("score < 0.5").select(_unpacked(scored, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    kept = near_duplicates.keep_one_of_each(_packed(docs))
    return kept.select(_unpacked(kept, docs))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 100 bytes that occurred before.  Parts of a cut character go too."""
    cut = byte_repeats.remove_repeated_bytes(_packed(docs).withColumnRenamed("doc_id", "id"), key="id")
    texts = with_python_column(cut, "kept", "text", StringType(), lambda: lambda kept: [
        text.decode("utf-8", "ignore") for text in kept])
    return texts.select(_unpacked(texts, docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents of which a twentieth or more stems from the table ``benchmark``."""
    clean = decontamination.remove_documents(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.select(_unpacked(clean, docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids`` (packed), ``n_tokens`` and whether the ids decode to the text, ``exact``.

    The ranks are read from ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(_packed(docs), ranks), ranks)
    added = {"token_ids": F.col("token_ids"), "n_tokens": (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
             "exact": (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("exact")}
    columns = dict(zip(docs.columns, _unpacked(decoded, docs)))
    return decoded.select(*(columns | added).values())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark contamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), storage.run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.write_table(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
