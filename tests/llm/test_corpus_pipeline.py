"""All stages together, on small tables with NULLs, repeated ids and clashing columns, and on an empty one."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone lamp tree wind road house light water hill cloud bread".split()


@pytest.mark.parametrize("rows", [60, 0])
def test_pipeline_keeps_one_clean_copy(spark, tmp_path, rows):
    rng = random.Random(4)
    # texts, an address and a benchmark passage made up for the test
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    leaked = text(60)
    docs = [(i, text(80), "en", "web", 0, "x") for i in range(rows)]
    if rows:
        docs += [(500, docs[0][1], "en", "web", 0, "x"), (501, f"{text(20)} {leaked} {text(20)}", "en", "web", 0, "x"),
                 (502, f"{text(50)} write to ann.lee@example.org today", None, None, None, None), (503, None, None, None, None, None),
                 (7, text(70), "en", "web", 0, "x"), (None, text(70), "en", "web", 0, "x")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, token_ids string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, rows, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(kept) == bool(rows)
    ids = [r.doc_id for r in kept]
    assert 501 not in ids and not {0, 500} <= set(ids) and len(ids) <= len(docs)
    assert not any("ann.lee@example.org" in (r.text or "") for r in kept)
    assert all(len(r.token_ids_) > 0 for r in kept if r.text)
