"""Catalog loads: CSV records survive intact, failures are recorded, reruns and resumes are idempotent."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import functions as F

from oracle import assert_same, duck
from shoplens.plans import loads, profiling, rfm
from shoplens.sources import ingest
from shoplens.sources.runs import write_run
from shoplens.sources.keyed import merge_by_key, read_keyed
from shoplens.sources.tables import SCHEMAS


def _ns():
    return f"test_{uuid.uuid4().hex[:8]}"


def test_csv_with_quotes_newlines_and_na_text(spark, scratch):
    path = os.path.join(scratch, "order_reviews.csv")
    # made-up review export with a quoted line break, doubled quotes and the text NA
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n")
        fh.write('r1,o1,5,NA,"Great ""fast"" delivery\nwould buy again",2023-01-02 00:00:00,2023-01-03 10:00:00\n')
        fh.write("r2,o2,4,,plain,2023-01-02 00:00:00,2023-01-03 10:00:00\n")
    src = ingest.Source("order_reviews", path, "csv", SCHEMAS["order_reviews"], ingest.csv_options())
    missing = ingest.Source("sellers", os.path.join(scratch, "sellers.csv"), "csv", SCHEMAS["sellers"], ingest.csv_options())
    ns = _ns()
    audit = {r["table"]: r for r in ingest.bulk_ingest(spark, [src, missing], ns, os.path.join(scratch, "ns")).collect()}
    assert audit["order_reviews"]["status"] == "success" and audit["order_reviews"]["rows"] == 2
    assert audit["sellers"]["status"] == "failed" and audit["sellers"]["rows"] == 0 and audit["sellers"]["error"]
    rows = {r["review_id"]: r for r in spark.table(f"{ns}.order_reviews").collect()}
    assert rows["r1"]["review_comment_message"] == 'Great "fast" delivery\nwould buy again'
    assert rows["r1"]["review_comment_title"] == "NA"
    summary = ingest.ingest_summary(spark.createDataFrame(list(audit.values()))).collect()[0]
    assert (summary["succeeded"], summary["failed"], summary["total_rows"]) == (1, 1, 2)


def test_changed_sources_are_loaded_again(spark, scratch):
    # made-up sellers, orders and lines
    schema = "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
    path, ns = os.path.join(scratch, "sellers.parquet"), _ns()
    src = ingest.Source("sellers", path)

    def load(rows, columns=schema):
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(fresh := os.path.join(scratch, uuid.uuid4().hex))
        part = next(f for f in os.listdir(fresh) if f.endswith(".parquet"))
        shutil.copy(os.path.join(fresh, part), path)
        return ingest.bulk_ingest(spark, [src], ns, os.path.join(scratch, "ns")).first()

    assert load([("a", 1, "x", "AA")])["status"] == "success"
    assert load([("a", 2, "x", "BB")])["rows"] == 1
    assert [r["seller_state"] for r in spark.table(f"{ns}.sellers").collect()] == ["BB"]
    wider = load([("a", 2, "x", "BB", 7)], schema + ", rank int")
    assert (wider["columns"], spark.table(f"{ns}.sellers").first()["rank"]) == (5, 7)
    renamed = load([("a", 2, "x", "CC")], schema.replace("seller_state", "state"))
    assert renamed["status"] == "failed" and "seller_state is missing" in renamed["error"]
    assert [r["seller_state"] for r in spark.table(f"{ns}.sellers").collect()] == ["BB"]
    assert load([])["rows"] == 0 and spark.table(f"{ns}.sellers").count() == 0


def test_csv_missing_numbers_and_unreadable_ones(spark, scratch):
    # made-up sellers; the columns stand in another order than declared
    good, bad = os.path.join(scratch, "good.csv"), os.path.join(scratch, "bad.csv")
    for path, number in ((good, "NA"), (bad, "12x")):
        with open(path, "w", encoding="utf-8") as out:
            out.write(f"seller_zip_code_prefix,seller_id,seller_city,seller_state\n{number},s1,NA,SP\n7,s2,b,RJ\n")
    sources = [ingest.Source("sellers", p, "csv", SCHEMAS["sellers"], ingest.csv_options()) for p in (good, bad)]
    ns = _ns()
    location = ingest.ensure_namespace(spark, ns, os.path.join(scratch, "ns"))
    assert ingest.load_table(spark, sources[0], ns, location)[:4] == ("sellers", "success", 2, 4)
    failed = ingest.load_table(spark, sources[1], ns, location)
    assert failed[1] == "failed" and "seller_zip_code_prefix cannot hold the value 12x" in failed[4]
    rows = {r["seller_id"]: r for r in spark.table(f"{ns}.sellers").collect()}
    assert (rows["s1"]["seller_zip_code_prefix"], rows["s1"]["seller_city"]) == (None, "NA")
    assert rows["s2"]["seller_zip_code_prefix"] == 7


def test_jobs_read_loaded_tables(spark, tiny):
    ns = _ns()
    loads.marketplace_ingest(spark, tiny, ns)
    assert profiling.table_shapes_job(spark, f"catalog:{ns}").collect() == profiling.table_shapes_job(spark, tiny).collect()
    assert rfm.segment_summary_job(spark, f"catalog:{ns}").collect() == rfm.segment_summary_job(spark, tiny).collect()


def test_load_matches_sources_and_rerun_changes_nothing(spark, tiny):
    ns = _ns()
    first = loads.marketplace_ingest(spark, tiny, ns).orderBy("table").collect()
    second = loads.marketplace_ingest(spark, tiny, ns).orderBy("table").collect()
    assert first == second and all(r["status"] == "success" for r in first)
    counts = {r["table_name"]: r["row_count"] for r in ingest.catalog_row_counts(spark, ns).collect()}
    for t in SCHEMAS:
        assert counts[t] == spark.read.parquet(os.path.join(tiny, f"{t}.parquet")).count()


def test_resume_repairs_a_partial_table(spark, tiny):
    ns = _ns()
    location = ingest.ensure_namespace(spark, ns)
    sources = ingest.marketplace_sources(tiny)
    ingest.load_table(spark, sources[0], ns, location)
    half = sources[2]
    df = half.read(spark)
    target, _ = ingest.load_folder(half, df, location)
    partial = write_run(df.randomSplit([0.5, 0.5], seed=3)[0], target)  # written but never marked complete
    ingest.register(spark, ns, half.name, partial)
    once = {r["table"]: r["rows"] for r in ingest.resume_ingest(spark, sources, ns).collect()}
    twice = {r["table"]: r["rows"] for r in ingest.resume_ingest(spark, sources, ns).collect()}
    assert once == twice
    assert once[half.name] == df.count()
    assert spark.table(f"{ns}.{half.name}").exceptAll(df).count() == 0


def test_validated_load_keeps_every_row_once(spark, folder, scratch):
    items = spark.read.schema(SCHEMAS["order_items"]).parquet(os.path.join(folder, "order_items.parquet"))
    clean, quarantine, counts = ingest.validated_load(items, scratch)
    assert clean.count() + quarantine.count() == items.count()
    assert clean.unionByName(quarantine.drop("reason")).exceptAll(items).count() == 0
    assert quarantine.where(~F.col("reason").isin("price", "freight")).count() == 0
    assert_same(counts, duck(folder), loads.ORDER_ITEMS_VALIDATED_LOAD_SQL)


def test_upsert_is_idempotent_and_keeps_unmatched_rows(spark, scratch):
    target = os.path.join(scratch, "t")
    merge_by_key(spark, target, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), ["k"])
    merge_by_key(spark, target, spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int"), ["k"])
    once = sorted(read_keyed(spark, target).collect())
    merge_by_key(spark, target, spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int"), ["k"])
    assert sorted(read_keyed(spark, target).collect()) == once == [("a", 1), ("b", 20), ("c", 30)]


def test_orders_upsert_matches_distinct_orders(spark, folder, scratch):
    target = os.path.join(scratch, "orders")
    loads.orders_upsert(spark, folder, target)
    again = loads.orders_upsert(spark, folder, target)
    assert_same(again, duck(folder), loads.ORDERS_UPSERT_SQL)


def test_catalog_counts_match_sources(spark, folder):
    assert_same(loads.catalog_table_counts(spark, folder, _ns()), duck(folder), loads.CATALOG_TABLE_COUNTS_SQL)
