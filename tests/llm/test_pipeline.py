"""The corpus pipeline from end to end on the small tables."""

import os

import corpus_pipeline
from ledgerlint.llm import byte_bpe, decontamination, near_duplicates


def test_all_stages_run_in_turn(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf_small).persist()
        left.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
        if name == "near-duplicates":
            groups = near_duplicates.near_duplicate_groups(docs)
            assert groups.select("component_id").distinct().count() == docs.count()
        if name == "benchmark decontamination":
            tests = spark.read.parquet(f"{sf_small}/benchmark.parquet")
            assert decontamination.find_test_passages(docs, tests, []).where("contaminated").count() == 0
    assert left == sorted(left, reverse=True) and 0 < left[-1] < left[0]
    codec = byte_bpe.Codec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)))
    texts = {r.doc_id: r.text for r in before.collect()}
    for row in docs.limit(20).collect():
        assert len(codec.encode(texts[row.doc_id] or "")) == row.n_tokens
