"""The trace table that grows by runs against one that is made at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_checks import data_folders, sf_folder, spark_rows
from test_ingest import far_folder
from tracefold.plans import imports, ingest
from tracefold.plans.reconstruction import reconstruct
from tracefold.sources import tables


def at_once(spark, folder):
    spans = ingest.translate_span_dumps_dedup(spark, folder).where("start_ns >= 0")
    return spark_rows(reconstruct(ingest.translated_as_spans(spans), grace_ms=None))


@pytest.mark.parametrize("folder", data_folders())
def test_runs_give_the_whole_table(spark, folder):
    got = imports.incremental_import(spark, folder, runs=3)
    assert spark_rows(got) == at_once(spark, folder)


def files(store: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{store}/traces/{d}")) for d in os.listdir(f"{store}/traces") if d.startswith("period=")}


def test_failed_and_repeated_runs_change_nothing(spark, scratch_dir, monkeypatch):
    folder = sf_folder()
    dumps = tables.read_span_dumps(spark, f"{folder}/span_dumps.parquet")
    last = dumps.agg(F.max("payload_seq")).first()[0]
    assert imports.import_run(dumps, scratch_dir, last - 3) == last - 3
    before = files(scratch_dir)
    with monkeypatch.context() as broken:
        broken.setattr(imports, "reconstruct", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            imports.import_run(dumps, scratch_dir, last - 1)
    # The failed run is finished first, then the rest comes.
    assert imports.import_run(dumps, scratch_dir, last) == last - 1
    assert imports.import_run(dumps, scratch_dir, last) == last
    after = files(scratch_dir)
    spans = spark.read.parquet(f"{scratch_dir}/spans").where("run > 0")
    touched = {f"period={r.period}" for r in spans.select("period").distinct().collect()}
    assert {d for d in after if after[d] != before.get(d)} == touched
    assert imports.import_run(dumps, scratch_dir, last) == last
    assert files(scratch_dir) == after
    assert spark_rows(imports.imported_traces(spark, scratch_dir)) == at_once(spark, folder)


def test_runs_far_along_the_topic_keep_the_order_of_arrival(spark, scratch_dir):
    [trace] = imports.incremental_import(spark, far_folder(spark, scratch_dir)).collect()
    assert [s.operation_name for s in trace.shape] == ["m30", "m31", "m20", "m21", "m10", "m11"]
    assert [s.request_count for s in trace.spans] == [1] * 6
