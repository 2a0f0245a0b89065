"""The corpus pipeline on made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_acts_and_odd_rows_pass(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    shared = " ".join(f"shared{i}" for i in range(40))
    own = {i: " ".join(f"d{i}w{k}" for k in range(60)) for i in range(1, 9)}
    texts = {1: own[1], 2: own[1] + " more", 3: own[3] + " " + shared, 4: own[4] + " " + shared, 5: own[5] + " " + item,
             6: None, 7: "", 8: own[8]}
    schema = "doc_id long, text string, lang string, n_chars long, score string, `words` string"
    spark.createDataFrame([(i, text, None, 0, "mine", "mine") for i, text in texts.items()] + [(None, "no id", None, 0, None, None)],
                          schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(8, 1), (1, 0), (3, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    got = {row.doc_id: row for row in result.collect()}
    assert {None, 1, 3, 4, 6, 7} <= got.keys() <= {None, 1, 3, 4, 6, 7, 8}
    assert "shared5" in got[3].text and "shared5" not in got[4].text
    assert got[1].exact and got[1].n_tokens * 4 == len(got[1].token_ids) and got[1].n_chars == len(got[1].text)
    assert result.columns[:6] == ["doc_id", "text", "lang", "n_chars", "score", "words"]


def test_no_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int",
                         "benchmark": "item_id string, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
