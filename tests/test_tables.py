"""Overwrites replace a table in full and refuse a changed schema."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vessel_lake.sources import SchemaMismatchError, read_table, replace_table, tables, write_table


def test_overwrite_replaces_and_rerun_adds_nothing(spark, workdir):
    path = f"{workdir}/t"
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    write_table(df, path)
    write_table(df, path)
    assert read_table(spark, path).count() == 5


def test_changed_schema_is_refused_and_old_table_stays(spark, workdir):
    path = f"{workdir}/t"
    write_table(spark.range(3).withColumn("x", F.lit("a")), path)
    bad = spark.range(4).withColumn("x", F.lit(1)).withColumn("extra", F.lit(True))
    with pytest.raises(SchemaMismatchError) as err:
        write_table(bad, path)
    assert err.value.added == ["extra"] and err.value.retyped == ["x"]
    assert "extra" in str(err.value) and "x" in str(err.value)
    kept = read_table(spark, path)
    assert kept.columns == ["id", "x"] and kept.count() == 3
    write_table(spark.range(7).withColumn("x", F.lit("b")), path)
    assert read_table(spark, path).count() == 7


def test_empty_batch_keeps_full_schema(spark, workdir):
    path = f"{workdir}/t"
    write_table(spark.range(0).withColumn("x", F.lit("a")), path)
    assert read_table(spark, path).columns == ["id", "x"]


WHOLE = {"partition_by": ["part"]}
PARTS = {**WHOLE, "only_given_partitions": True}


def numbered(spark, first: int, last: int, part: int | None = None):
    return spark.range(first, last).withColumn("part", F.lit(part).cast("long") if part is not None else F.col("id") % 3)


def ids(spark, path: str) -> list[int]:
    return sorted(r.id for r in read_table(spark, path).collect())


@pytest.mark.parametrize("options", [WHOLE, PARTS])
@pytest.mark.parametrize("stop_at", range(1, 6))
def test_a_stop_while_a_table_is_replaced_loses_nothing(spark, workdir, monkeypatch, options, stop_at):
    path = f"{workdir}/t"
    replace_table(numbered(spark, 0, 12), path, **options)
    replace_table(numbered(spark, 0, 12), path, **options)
    rename, left = tables._rename, [stop_at]

    def stopping(session, source, target):
        left[0] -= 1
        if not left[0]:
            raise KeyboardInterrupt
        rename(session, source, target)

    changed = numbered(spark, 0, 12).unionByName(numbered(spark, 50, 53, 1)).where("part < 2")
    want = [i for i in range(12) if i % 3 < 2 or options == PARTS] + [50, 51, 52]
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_rename", stopping)
        try:
            replace_table(changed, path, **options)
        except KeyboardInterrupt:
            want = list(range(12)) if stop_at == 1 else want
    assert ids(spark, path) == want == ids(spark, path)
    # Later batches win over the stopped one, whether or not anybody has read the table in between.
    replace_table(numbered(spark, 70, 72, 1), path, **PARTS)
    replace_table(numbered(spark, 80, 82, 1), path, **PARTS)
    assert ids(spark, path) == [i for i in want if i < 12 and i % 3 != 1] + [80, 81]


@pytest.mark.parametrize("options", [WHOLE, PARTS])
def test_readers_see_whole_tables_during_a_replacement_and_write_nothing(spark, workdir, monkeypatch, options):
    path = f"{workdir}/t"
    replace_table(numbered(spark, 0, 12), path, **options)
    rename, seen = tables._rename, []

    def watched(session, source, target):
        before = sorted(os.walk(workdir))
        seen.append(ids(spark, path))
        assert sorted(os.walk(workdir)) == before
        rename(session, source, target)

    monkeypatch.setattr(tables, "_rename", watched)
    replace_table(numbered(spark, 20, 32), path, **options)
    assert seen[0] == list(range(12)) and len(seen) > 2
    assert all(rows == list(range(20, 32)) for rows in [*seen[1:], ids(spark, path)])


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_a_stop_while_rows_are_added_loses_and_repeats_nothing(spark, workdir, monkeypatch, stop_at):
    path = f"{workdir}/t"
    replace_table(numbered(spark, 0, 6), path, **WHOLE, keep_rows=True)
    rename, left = tables._rename, [stop_at]

    def stopping(session, source, target):
        left[0] -= 1
        if not left[0]:
            raise KeyboardInterrupt
        rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "_rename", stopping)
        replace_table(numbered(spark, 6, 12).coalesce(1), path, **WHOLE, keep_rows=True)
    want = list(range(6 if stop_at == 1 else 12))
    assert ids(spark, path) == want
    replace_table(numbered(spark, 20, 22), path, **WHOLE, keep_rows=True)
    assert ids(spark, path) == [*want, 20, 21]


def test_rows_are_written_once(spark, workdir):
    path = f"{workdir}/t"
    written = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            written.add(batch.num_rows)
            yield batch

    replace_table(spark.range(100).mapInArrow(count, "id long"), path)
    files = {r[0].rsplit("/", 1)[1] for r in spark.read.parquet(path).selectExpr("_metadata.file_path").collect()}
    assert written.value == 100 and files <= set(os.listdir(path))


def test_only_a_missing_path_counts_as_no_table(spark, workdir):
    assert tables.table_schema(spark, f"{workdir}/none") is None
    with open(f"{workdir}/broken.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        tables.table_schema(spark, f"{workdir}/broken.parquet")
