import os

import corpus_pipeline
from strata.llm import token_store


def test_stages_keep_the_columns_and_take_documents_out(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, sf01)
        assert after.columns == docs.columns
        assert 0 < after.count() < docs.count() and after.join(docs, "doc_id", "left_anti").isEmpty(), name
    assert corpus_pipeline.mix_sources(spark, docs, sf01).columns == docs.columns


def test_a_stopped_run_goes_on_where_it_stopped(spark, sf001, tmp_path, monkeypatch):
    done, store_tokens = [], corpus_pipeline.store_tokens

    def stage(name, fails=False):
        def run(spark, docs, data_dir):
            done.append(name)
            if fails:
                raise RuntimeError("stopped")
            return docs.filter("doc_id % 2 = 0") if name == "a" else store_tokens(spark, docs, data_dir)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True)])
    try:
        corpus_pipeline.run(spark, sf001, str(tmp_path))
    except RuntimeError:
        os.makedirs(tmp_path / "b" / "attempt-0")   # as a write that did not finish leaves it
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b")])
    stored = corpus_pipeline.run(spark, sf001, str(tmp_path))
    assert done == ["a", "b", "b"]
    lengths = {r.doc_id: r.n_tokens for r in stored.collect()}
    ids = token_store.read_token_ids(spark, stored.first().path).collect()
    assert {r.doc_id: len(r.ids) for r in ids} == lengths and all(r.doc_id % 2 == 0 and r.ids[-1] == 0 for r in ids)
