"""The corpus pipeline over small documents made for the test."""

import numpy as np

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(1)
    fresh = lambda n: " ".join(f"{chr(97 + x % 26)}word{x}" for x in rng.integers(0, 10**6, n))
    copied, item = fresh(80), fresh(30)
    rows = [(1, copied, "en", "s", 1), (2, copied, "en", "s", 1), (3, None, None, None, None), (4, "12 34", "en", "s", 5),
            (5, f"{fresh(40)} {item}", "en", "s", 1),
            (6, f"{fresh(40)} someone@mail.example.com", None, "s", 1), (7, fresh(3000), "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept == {"language": [1, 2, 5, 6, 7], "near_duplicates": [1, 5, 6, 7], "decontamination": [1, 6, 7],
                    "personal_data": [1, 6, 7]}
    assert next(r.text for r in docs.collect() if r.doc_id == 6).endswith(" [EMAIL]")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 6, 7}
