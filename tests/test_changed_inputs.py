"""Jobs that keep tables must notice new deliveries and replaced logs; larger city lists must give the same table."""

import shutil

import pytest
from pyspark.sql import functions as F

from geopulse.operators import extract
from geopulse.operators.joins import join_on_hot_keys
from geopulse.operators.spatial import message_city_distances
from geopulse.plans import marts
from geopulse.sources.readers import InputFolder
from tests.conftest import TABLES, assert_same_rows, folder


@pytest.fixture
def inputs(tmp_path):
    for name in TABLES:
        shutil.copyfile(f"{folder('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_a_second_delivery_of_the_same_name_is_merged(spark, inputs):
    before = marts.enriched_messages_incremental(spark, inputs).collect()
    ids = F.col("event.message_id") + 10**12
    new = spark.read.parquet(f"{inputs}/late_events.parquet").where("event_type = 'message'").limit(50)
    rows = new.withColumn("event", F.col("event").withField("message_id", ids)).collect()
    late = spark.createDataFrame(rows, new.schema).coalesce(1)
    late.write.parquet(f"{inputs}/new")
    shutil.move(f"{inputs}/late_events.parquet", f"{inputs}/old.parquet")
    shutil.copytree(f"{inputs}/new", f"{inputs}/late_events.parquet")
    after = marts.enriched_messages_incremental(spark, inputs).collect()
    added = {r.message_id for r in after} - {r.message_id for r in before}
    assert added and set(before) < set(after) and len(after) == len(before) + len(added)
    assert_same_rows(marts.enriched_messages_incremental(spark, inputs).collect(), after)


def test_distance_table_is_the_same_for_city_lists_beyond_the_inline_bound(spark, inputs):
    source = InputFolder(spark, inputs)
    cities = extract.clean_cities(source.cities())
    messages = spark.createDataFrame(
        [(1, 2, None, -33.0, 151.0), (None, 3, None, -12.0, 130.0)],
        "message_id long, user_id long, event_time timestamp, lat_msg double, lon_msg double",
    )
    whole = message_city_distances(messages, cities).collect()
    assert len(whole) == 2 * cities.count()
    assert_same_rows(message_city_distances(messages, cities, max_inline_cities=4).collect(), whole)


def test_joins_on_hot_keys_keep_all_rows(spark):
    left = spark.range(1000).select(F.when(F.col("id") < 700, 1).otherwise(F.col("id")).alias("k"), "id")
    right = left.groupBy("k").agg(F.count("*").alias("n"))
    assert join_on_hot_keys(left, right, ["k"]).agg(F.sum("n")).first()[0] == 700 * 700 + 300
