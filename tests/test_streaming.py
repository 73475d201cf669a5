"""The formulary file stream: bad rows quarantined with their file, files read
once, restarts losing and repeating nothing, listing equal to the batch query."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from carelens.operators.coverage import formulary_drug
from carelens.sources.extracts import COVERAGE_LAYOUTS
from carelens.streaming.formulary_stream import FormularyStream

COLS = COVERAGE_LAYOUTS["formulary_ndc"]


def rows(spark, data):
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in COLS))


def land(spark, df, folder, name):
    scratch = tempfile.mkdtemp(prefix="carelens-land-")
    df.coalesce(1).write.mode("overwrite").parquet(scratch)
    part = [f for f in os.listdir(scratch) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(scratch, part), os.path.join(folder, name))


def test_stream_quarantines_and_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="carelens-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    first = [("F1", "1", "2026", "A", "N1", "2", "Y", "30", "30", "N", "N", "N"),
             ("F1", "1", "2026", "A", "N1", "2", "Y", "30", "30", "N", "N", "N"),
             ("F1", "1", "2026", "A", "N2", "3", "N", " ", " ", "Y", "N", "N"),
             # Made-up bad rows: a blank drug id and a tier that is not an integer.
             ("F1", "1", "2026", " ", "N3", "1", "N", " ", " ", "N", "N", "N"),
             ("F1", "1", "2026", "B", "N4", "two", "N", " ", " ", "N", "N", "N")]
    second = [("F2", "1", "2026", "A", "N1", "1", "N", " ", " ", "N", "Y", "Y"),
              ("F1", "1", "2026", "B", "N5", " ", "N", " ", " ", "N", "N", "N")]
    land(spark, rows(spark, first), landing, "f1.parquet")
    out = os.path.join(base, "out")
    FormularyStream(spark, landing, out, buckets=8).run()
    land(spark, rows(spark, second), landing, "f2.parquet")
    # The first file delivered again under its name is not read again.
    land(spark, rows(spark, first), landing, "f1.parquet")
    stream = FormularyStream(spark, landing, out, buckets=8)
    stream.run()

    good = [r for r in first + second if r[3].strip() and r[5] != "two"]
    want = formulary_drug(rows(spark, good))
    got = stream.listing().select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    q = stream.quarantine()
    assert q.count() == 2
    assert q.where(F.col("source_file").endswith("f1.parquet")).count() == 2


def test_old_files_are_read_once_and_clean_input_leaves_no_quarantine(spark):
    base = tempfile.mkdtemp(prefix="carelens-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    row = lambda f, d: (f, "1", "2026", d, "N1", "1", "N", " ", " ", "N", "N", "N")
    day = 24 * 3600
    for name, age in (("new", 0), ("old", 30 * day)):
        land(spark, rows(spark, [row(name, "A")]), landing, name)
        os.utime(os.path.join(landing, name), (1.7e9 - age, 1.7e9 - age))
        stream = FormularyStream(spark, landing, os.path.join(base, "out"), buckets=2)
        stream.run()
    land(spark, rows(spark, [row("new", "B")]), landing, "new")  # the same name again, weeks later
    os.utime(os.path.join(landing, "new"), (1.7e9 + 30 * day, 1.7e9 + 30 * day))
    stream.run()
    assert sorted((r.formulary_id, r.rxcui) for r in stream.listing().collect()) == [("new", "A"), ("old", "A")]
    assert stream.quarantine().count() == 0


def test_a_replayed_batch_changes_nothing(spark):
    """Batches fail half-way and run again; counts of earlier batches are added once."""
    stream = FormularyStream(spark, "unused", tempfile.mkdtemp(prefix="carelens-stream-"), buckets=2)
    row = lambda f, d, ndc, tier: (f, "1", "2026", d, ndc, tier, "N", " ", " ", "N", "N", "N")
    batches = [[row("F1", "A", "N1", "1"), row("F2", "A", "N1", "4")], [row("F1", "A", "N2", "2"), row("F1", "A", "N3", "2")],
               [row("F3", "C", None, "3")], [row("F1", "A", "N1", "1"), row("F1", "A", "N1", "1")]]
    for number, data in enumerate(batches):
        batch = rows(spark, data).withColumn("source_file", F.lit("made up"))
        for _ in range(2):
            stream._batch(batch, number)
    want = formulary_drug(rows(spark, [r for data in batches for r in data]))
    assert sorted(map(tuple, stream.listing().collect())) == sorted(map(tuple, want.collect()))


def test_rows_of_a_batch_move_once_before_they_are_stored(spark):
    stream = FormularyStream(spark, "unused", tempfile.mkdtemp(prefix="carelens-stream-"), buckets=2)
    store, plans = stream._overwrite, {}

    def watched(df, path, *partitions):
        plans[path] = df._jdf.queryExecution().executedPlan().toString()
        store(df, path, *partitions)

    stream._overwrite = watched
    row = ("F1", "1", "2026", "A", "N1", "1", "N", " ", " ", "N", "N", "N")
    for number in range(2):
        stream._batch(rows(spark, [row]).withColumn("source_file", F.lit("made up")), number)
        assert "hashpartitioning(bucket" in plans[stream.counts_dir]
        assert "hashpartitioning(FORMULARY_ID" not in plans[stream.counts_dir]
