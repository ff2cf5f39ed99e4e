"""CSV and JDBC round trips (JDBC through embedded in-memory Derby, no server)."""

from __future__ import annotations

import os
import uuid

from shoplens.functions import exprs
from shoplens.sources import csv, jdbc


def test_csv_round_trip_with_tokens_and_bad_numbers(spark, scratch):
    path = os.path.join(scratch, "items.csv")
    # made-up export rows: a missing-value token, a non-numeric price and a quoted comma
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('order_id,price,note\no1,5.50,"a, b"\no2,NA,x\no3,abc,"say ""hi"""\n')
    df = csv.csv_scan(spark, path, schema=spark.createDataFrame([], "order_id string, price double, note string").schema, null_tokens=("NA",))
    rows = {r["order_id"]: r for r in df.collect()}
    assert rows["o1"]["price"] == 5.5 and rows["o1"]["note"] == "a, b"
    assert rows["o2"]["price"] is None and rows["o3"]["price"] is None
    assert rows["o3"]["note"] == 'say "hi"'
    written = csv.csv_export(df, os.path.join(scratch, "out"), single_file=True)
    assert sorted(csv.csv_scan(spark, written, schema=df.schema).collect()) == sorted(df.collect())


def test_timestamps_and_numeric_coercion(spark):
    raw = spark.createDataFrame([("2023-01-02 03:04:05", "7"), ("2023-02-03 00:00:00", "x")], "ts string, n string")
    typed = exprs.coerce_numeric(exprs.parse_timestamps(raw, ["ts"]), ["n"])
    assert dict(typed.dtypes) == {"ts": "timestamp_ntz", "n": "double"}
    assert [r["n"] for r in typed.collect()] == [7.0, None]
    parts = exprs.date_parts(typed, "ts").collect()[0]
    assert (parts["year"], parts["month"], str(parts["date"])) == (2023, 1, "2023-01-02")


def test_jdbc_overwrite_and_partitioned_read(spark):
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(i, f"c{i}", i * 1.5) for i in range(1, 101)], "id int, name string, v double")
    jdbc.table_overwrite(df, url, "T1", properties=props, batch=7)
    back = jdbc.jdbc_scan(spark, url, "T1", properties=props, partition_column="id", lower=1, upper=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(back.collect()) == sorted(df.collect())
    jdbc.table_overwrite(df.limit(3), url, "T1", properties=props)
    served, count = jdbc.publish_predictions_jdbc(df.where("id > 90"), url, "T2", properties=props)
    assert count == 10 and jdbc.jdbc_scan(spark, url, "T1", properties=props).count() == 3


def test_empty_database_table_is_read_in_one_part(spark):
    url = f"jdbc:derby:memory:db{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.table_overwrite(spark.createDataFrame([], "id int, name string"), url, "NONE_YET", properties=props)
    back = jdbc.jdbc_scan(spark, url, "NONE_YET", properties=props, partition_column="id")
    assert back.columns == ["id", "name"] and back.count() == 0
    jdbc.table_overwrite(spark.createDataFrame([(3, "a"), (9, "b")], "id int, name string"), url, "FEW", properties=props)
    back = jdbc.jdbc_scan(spark, url, "FEW", properties=props, partition_column="id", num_partitions=2)
    assert sorted(r["id"] for r in back.collect()) == [3, 9]


def test_timestamps_are_those_of_the_file_in_any_time_zone(spark, scratch):
    path = os.path.join(scratch, "orders.csv")
    # made-up orders: one in the hour that clocks skip in Berlin, one without a time, one that is no date
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_id,bought,items\na,2023-03-26 02:30:00,1\nb,2023-03-27,2\nc,soon,3\nd,,4\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = csv.csv_scan_timestamps(spark, path, ["bought"])
        got = {r["order_id"]: r["bought"] for r in df.select("order_id", df.bought.cast("string").alias("bought")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert dict(df.dtypes) == {"order_id": "string", "bought": "timestamp_ntz", "items": "int"}
    assert got == {"a": "2023-03-26 02:30:00", "b": "2023-03-27 00:00:00", "c": None, "d": None}


def test_views_give_the_sql_surface(spark, tiny):
    from shoplens.sources.tables import register_views

    views = register_views(spark, tiny, prefix="t_")
    assert "t_order_items" in views
    top = spark.sql("SELECT price FROM t_order_items WHERE price IS NOT NULL ORDER BY price DESC LIMIT 3").collect()
    assert len(top) == 3 and top[0]["price"] >= top[-1]["price"]
