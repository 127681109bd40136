"""A job's storage that can't be read stops the job; only a missing folder counts as empty."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotsight.operators.ranking import dense_index, rank_by
from lotsight.plans import dashboard, quality, refresh
from lotsight.session import new_work_dir
from lotsight.sources.tables import read_batches, read_lots, table_path


def _damage(path: str) -> None:
    """Replace a file by text that nothing can read, made up for the test."""
    file = Path(path.removeprefix("file:"))
    file.write_bytes(b"not a record")
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_unreadable_record_of_files_stops_the_ingest(spark, small_root):
    landed, batches = table_path(small_root, "supply_lots"), read_batches(spark, small_root)
    wh = refresh.Warehouse(new_work_dir(spark, "test-damaged"))
    refresh.bronze_lot_ingest(spark, landed, batches, wh)
    assert refresh.read_bronze(spark, wh).count() == read_lots(spark, small_root).count()
    _damage(f"{wh.bronze_path}/_spark_metadata/0")
    with pytest.raises(Exception):
        refresh.read_bronze(spark, wh).count()


def test_missing_storage_is_empty(spark):
    wh = refresh.Warehouse(new_work_dir(spark, "test-missing"))
    assert refresh.read_bronze(spark, wh).count() == 0


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbers_have_no_gaps_whatever_spark_reuses(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        names = spark.range(0, 60_000, 1, 16).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.rand(3).alias("more"))
        ids = dense_index(names, [F.col("name").asc()], out="n")
        assert ids.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 60_000, 60_000)
        ranks = rank_by(names.select(F.substring("name", 1, 3).alias("v")).distinct(), "v", dense=True)
        assert ranks.agg(F.max("rank"), F.countDistinct("rank")).first() == (4096, 4096)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_columns_that_differ_in_case_only(spark):
    cells = spark.createDataFrame([("h", "Icu", 100), ("h", "ICU", 250)], "hospital_name string, ward string, _w long")
    wide = dashboard._wide(cells, "hospital_name", "ward", ["ICU", "Icu"])
    assert wide.columns == ["hospital_name", "ICU", "Icu"]
    assert wide.first()[1] != wide.first()[2]


def test_names_are_stripped_of_all_white_space(spark):
    df = spark.createDataFrame([("Ward A",), ("\tward a \n",), (" Ward A",)], "hospital_name string")
    groups = quality.name_variant_groups(df, columns=("hospital_name",)).collect()
    assert [(r.normalized_name, r.spellings) for r in groups] == [("ward a", 3)]
