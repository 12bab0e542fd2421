"""Results do not depend on how many parts the data is shuffled into."""

import os

import pytest

from logweave import queries

from conftest import spark_rows


@pytest.mark.parametrize("name", ["monotonic_time", "message_log_alignment", "time_reversals",
                                  "engine_counter_gaps"])
def test_part_count_changes_nothing(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(spark_rows(getattr(queries, name)(spark, folder))[0])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
