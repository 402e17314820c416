"""Versioned table storage: replace, failed writes, checked publish, batches."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from basketlake.operators.quality import KeyRule, TableContract
from basketlake.plans.layers import publish_validated
from basketlake.sources import tables


@pytest.fixture()
def location(spark, tmp_path):
    return str(tmp_path / "table")


def test_replace_changes_schema_and_rows(spark, location):
    tables.write_table(spark.createDataFrame([(1, "a")], "id long, name string"), location)
    tables.write_table(spark.createDataFrame([(2.5,), (2.5,)], "x double"), location)
    back = tables.read_table(spark, location)
    assert back.columns == ["x"] and sorted(r.x for r in back.collect()) == [2.5, 2.5]


def test_failed_write_keeps_previous_version(spark, location):
    tables.write_table(spark.createDataFrame([(1,)], "id long"), location)
    failing = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("x"), "id")
    with pytest.raises(Exception):
        tables.write_table(failing, location)
    assert [r.id for r in tables.read_table(spark, location).collect()] == [1]


def test_checked_publish_keeps_previous_on_failure(spark, location):
    tables.write_table(spark.createDataFrame([(1,)], "id long"), location)
    repeated = spark.createDataFrame([(7,), (7,)], "id long")
    contract = TableContract("ids", ("id",), list, (KeyRule("unique_id", ("id",)),))
    promoted, rows, counts = publish_validated(repeated, location, contract)
    assert (promoted, rows) == (False, 2) and counts[0][1] > 0
    assert [r.id for r in tables.read_table(spark, location).collect()] == [1]
    promoted, _, _ = publish_validated(repeated.distinct(), location, contract)
    assert promoted and [r.id for r in tables.read_table(spark, location).collect()] == [7]


@pytest.fixture()
def no_retention(spark):
    spark.conf.set(tables.RETENTION_CONF, "0")
    yield
    spark.conf.unset(tables.RETENTION_CONF)


def test_replaced_and_rejected_versions_leave_no_files(spark, location, no_retention):
    for value in (1, 2):
        tables.write_table(spark.createDataFrame([(value,)], "id long"), location)
    rejected = tables.write_candidate(spark.createDataFrame([(3,)], "id long"), location)
    tables.conclude(spark, rejected, accepted=False)
    assert len(os.listdir(f"{location}/_versions")) == 1
    assert [r.id for r in tables.read_table(spark, location).collect()] == [2]


def test_readers_keep_the_version_they_started_on(spark, location):
    tables.write_table(spark.createDataFrame([(1,)], "id long"), location)
    reader = tables.read_table(spark, location)
    time.sleep(1.1)
    between = dt.datetime.now(dt.timezone.utc)
    time.sleep(1.1)
    for value in (2, 3):
        tables.write_table(spark.createDataFrame([(value,)], "id long"), location)
    assert [r.id for r in reader.collect()] == [1]
    assert [r.id for r in tables.read_table_as_of(spark, location, between).collect()] == [1]
    assert [r.id for r in tables.read_table(spark, location).collect()] == [3]
    with pytest.raises(LookupError):
        tables.read_table_as_of(spark, location, between - dt.timedelta(days=1))


def test_versions_of_other_applications_are_listed_not_removed(spark, location, no_retention):
    tables.write_table(spark.createDataFrame([(1,)], "id long"), location)
    tables._own_versions.clear()  # as a later application would start
    tables.write_table(spark.createDataFrame([(2,)], "id long"), location)
    first, second = tables.snapshots(spark, location)
    assert tables.expired_versions(spark, location) == [first.folder]
    assert tables.current_version_path(spark, location) == second.folder


def test_batches_commit_once(spark, location):
    df = spark.createDataFrame([(1,), (2,)], "id long")
    assert tables.commit_batch_once(df, location, 5)
    assert not tables.commit_batch_once(df, location, 5)
    assert tables.commit_batch_once(df, location, 6)
    back = tables.read_batches(spark, location, "id long")
    assert sorted(r.id for r in back.collect()) == [1, 1, 2, 2]


def test_folder_published_once(spark, tmp_path):
    target = str(tmp_path / "zone" / "batch=1")
    df = spark.createDataFrame([(1,)], "id long")
    assert tables.publish_folder_once(df, target)
    assert not tables.publish_folder_once(df, target)
    assert spark.read.parquet(target).count() == 1
