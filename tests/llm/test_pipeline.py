"""The corpus pipeline from documents to sequences, on small made-up and on empty tables."""

from __future__ import annotations

import corpus_pipeline
from made_up import prose


def test_the_pipeline_keeps_good_texts_once_and_without_secrets(spark, scratch):
    leaked = prose(60, 40)
    texts = {
        1: prose(61, 200),
        2: prose(61, 200) + " end",  # a near copy of 1
        3: f"{prose(62, 150)} {leaked} {prose(63, 30)}",
        4: f"{prose(64, 150)} password = abcdefgh12345",  # a made-up credential
        5: "too short",
        6: None,
        7: "",
    }
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    tests = spark.createDataFrame([(1, leaked)], "item_id long, text string")
    for name, keep in (("some", "true"), ("none", "false")):
        docs.filter(keep).write.parquet(f"{scratch}/{name}/documents.parquet")
        tests.write.parquet(f"{scratch}/{name}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/some").collect()
    assert len({r["doc_id"] for r in packed} & {1, 2}) == 1
    assert {r["doc_id"] for r in packed} - {1, 2} == {4}
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
    stage = dict(corpus_pipeline.STAGES)["secret scan"]
    clean = {r["doc_id"]: r["text"] for r in stage(spark, docs, scratch).collect()}
    assert clean[4].endswith(" [assign]") and clean[1] == texts[1] and clean[6] is None
