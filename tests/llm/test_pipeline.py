"""The whole corpus pipeline on rows without ids and rows given twice."""

from __future__ import annotations

import random

from corpus_rows import SCHEMA, sentence

import corpus_pipeline


def test_rows_without_ids_stay_and_repeated_rows_become_one(spark, scratch_dir):
    rng = random.Random(8)
    # Made-up texts; the address is invented too.
    texts = [f"{sentence(rng, 60)} x@example.com {sentence(rng, 60)}" for _ in range(12)]
    rows = [(i if i < 9 else None, t, "en", "s", len(t), "x") for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], rows[10], (None, *rows[3][1:])]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect()) == sorted((i > 8, i if i < 9 else 0, t) for i, t in enumerate(texts))
    assert all("<email>" in r.text and "@" not in r.text for r in corpus_pipeline.mask_personal_data(spark, kept, scratch_dir).collect())
    ids = [r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()]
    assert ids.count(None) == 3 and sorted(i for i in ids if i is not None) == list(range(9))


def test_stages_take_clashing_columns_long_texts_and_empty_tables(spark, scratch_dir):
    rng = random.Random(9)
    extra = ["times", "_key", "_spans", "key", "KEY_", "spans", "masked_id", "mixed_id", "size", "id", "least"]
    # Made-up texts and an invented address.
    texts = [sentence(rng, 50), sentence(rng, 40_000), None, "", f"mail x@example.com {sentence(rng, 30)}"]
    rows = [(i, t, "en", "s", None if t is None else len(t), "x", *extra) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {', '.join(f'`{c}` string' for c in extra)}")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for given in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, scratch_dir)
            assert given.columns == docs.columns, name
            found = given.collect()
            assert all(tuple(r)[6:] == tuple(extra) for r in found), name
        # Texts without words are no part of the mix.
        assert {r.doc_id for r in found} == ({0, 1, 4} if found else set())
        corpus_pipeline.encode(spark, given, scratch_dir).collect()
