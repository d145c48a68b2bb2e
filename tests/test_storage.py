from __future__ import annotations

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadloom import storage
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import current_readings
from loadloom.sources.upserts import DayPartitioning, UpsertTable
from loadloom.stages import load_fitted
from tests.helpers import make_df, hour, collect_sorted_rows


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.write(spark.range(2))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stop")).otherwise(1)
    )
    with pytest.raises(PySparkException):
        table.write(failing_df.toDF("id"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(
        table.write(table.read().selectExpr("id + 5 AS id"))
    ) == [(5,), (6,)]
    assert len(table.unused_folders()) == 2


def test_upserts_compact_small_layers_without_rewriting_large_layer(spark, tmp_path):
    (tmp_path / "table_write=1").mkdir()
    stored_table = StoredTable(spark, str(tmp_path))
    table = UpsertTable(
        stored_table,
        DayPartitioning(7),
        "time_utc",
        current_readings,
        retention=timedelta(0),
    )
    table.upsert(
        make_df(
            spark, "load_readings", [(n, n, hour(0), n, hour(0)) for n in range(5000)]
        )
    )
    large_layer_files = set(table.read().inputFiles())
    for reading_id in range(1, 6):
        correction = (reading_id, 0, hour(0), -reading_id, hour(reading_id % 5))
        table.upsert(make_df(spark, "load_readings", [correction]))

    assert collect_sorted_rows(
        table.read().where("zone_id < 2"), "zone_id", "load_mw"
    ) == [(0, -4), (1, 1)]
    assert [len(layers) for layers in stored_table.layers().values()] == [3]
    assert large_layer_files < set(table.read().inputFiles())
    assert stored_table.unused_folders() == [f"{tmp_path}/table_write=1"]


def test_load_fitted_rejects_external_classes(spark, tmp_path):
    for class_path in ("subprocess.Popen", "loadloom.session.ThreadPoolExecutor"):
        storage.publish_json(
            spark, str(tmp_path), {"dataclass": class_path, "fields": {"items": {}}}
        )
        with pytest.raises(ValueError):
            load_fitted(spark, str(tmp_path))
