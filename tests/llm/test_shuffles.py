from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadloom.llm.shuffles import salted_lookup, with_group_minimum

N_ROWS, N_PARTITIONS = 6000, 16
PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": N_PARTITIONS,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with auto-broadcast and AQE disabled."""
    original_conf = {name: spark.conf.get(name) for name in PLAIN_SHUFFLE_SETTINGS}
    for name, value in PLAIN_SHUFFLE_SETTINGS.items():
        spark.conf.set(name, value)
    yield spark.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id div 3 + 1) AS key")
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def collect_and_assert_balanced(df):
    result_pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result_pdf.id) == list(range(N_ROWS))
    assert result_pdf.task.value_counts().max() < 2 * N_ROWS / N_PARTITIONS
    return result_pdf


def test_salted_lookup_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.selectExpr("key", "-key AS entry").distinct()
    result_pdf = collect_and_assert_balanced(
        salted_lookup(skewed, lookup_df, "key", salt_by="id")
    )
    assert (result_pdf.entry == -result_pdf.key).all()


def test_group_minimum_spreads_hot_key_across_partitions(skewed):
    result_pdf = collect_and_assert_balanced(
        with_group_minimum(skewed, "key", "id", "least")
    )
    assert (result_pdf.least == result_pdf.groupby("key").id.transform("min")).all()
