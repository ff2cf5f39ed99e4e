"""Exploratory analysis: data profile, quality checks and business KPIs.

These are the first-look figures for a marketplace export: table shapes,
missing values, key uniqueness and value rules, then order, customer,
product, review and payment statistics and the nine-row KPI summary.  Each
function reads only the columns it needs, so the Parquet scans prune the rest.

Repeated export rows are counted as delivered unless a report says
otherwise; "delivered" means the exact status text ``delivered``.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.exprs import elapsed_days, line_value, money, pct, safe_ratio
from shoplens.operators.facts import distinct_orders, item_totals
from shoplens.operators.ranking import exact_median
from shoplens.session import scratch_path
from shoplens.sources.runs import write_run
from shoplens.sources.tables import TABLE_NAMES, Tables, source_table

PROFILED_TABLES = ("customers", "customer_orders", "order_items", "products", "order_reviews")
DELIVERED = "delivered"


def _is_delivered() -> Column:
    return F.col("order_status") == F.lit(DELIVERED)


def _not_nan(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


# ---------------------------------------------------------------- profile and quality


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def missing_values(df: DataFrame, name: str) -> DataFrame:
    """NULL count and percent for each column of one table that has NULLs (one scan)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("null_count").cast("bigint"),
        pct(F.col("null_count"), F.col("_rows")).alias("null_pct"),
    )


def missing_value_profile_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [missing_values(tables[n], n) for n in PROFILED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def duplicate_keys(df: DataFrame, key: str, check_name: str | None = None) -> DataFrame:
    """Rows beyond the first per key value (all NULL keys count as one value)."""
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct(key).alias("_keys"),
        F.max(F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0))).alias("_null_key"),
    )
    dups = F.col("_rows") - F.col("_keys") - F.coalesce(F.col("_null_key"), F.lit(0))
    return row.select(F.lit(check_name or key).alias("check_name"), dups.alias("duplicates"), (dups == 0).alias("passed"))


def domain_checks(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows breaking price > 0, freight >= 0 and score in [1, 5]; a missing value is a violation."""
    item_row = items.agg(
        F.count_if(~F.coalesce(_not_nan("price") > 0, F.lit(False))).alias("price_positive"),
        F.count_if(~F.coalesce(_not_nan("freight_value") >= 0, F.lit(False))).alias("freight_non_negative"),
    )
    review_row = reviews.agg(
        F.count_if(~F.coalesce(F.col("review_score").between(1, 5), F.lit(False))).alias("score_in_range")
    )
    long = item_row.crossJoin(review_row).unpivot(
        [], ["price_positive", "freight_non_negative", "score_in_range"], "check_name", "violations"
    )
    return long.select("check_name", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


# ---------------------------------------------------------------- order, customer and product figures


def order_status_metrics_of(orders: DataFrame) -> DataFrame:
    """All, delivered and canceled order rows with their shares."""
    row = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_is_delivered()).alias("delivered_orders"),
        F.count_if(F.col("order_status") == F.lit("canceled")).alias("canceled_orders"),
    )
    return row.select(
        "total_orders",
        "delivered_orders",
        "canceled_orders",
        pct(F.col("delivered_orders"), F.col("total_orders")).alias("delivered_pct"),
        pct(F.col("canceled_orders"), F.col("total_orders")).alias("canceled_pct"),
    )


def items_per_order_of(items: DataFrame, orders: DataFrame) -> DataFrame:
    """All line rows divided by all order rows (orders without lines included)."""
    a = items.agg(F.count(F.lit(1)).alias("item_rows"))
    b = orders.agg(F.count(F.lit(1)).alias("order_rows"))
    return a.crossJoin(b).select(
        "item_rows", "order_rows", safe_ratio(F.col("item_rows"), F.col("order_rows")).alias("items_per_order")
    )


def customer_cardinalities_of(customers: DataFrame) -> DataFrame:
    """Distinct accounts, states and city spellings."""
    return customers.agg(
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.countDistinct("customer_state").alias("distinct_states"),
        F.countDistinct("customer_city").alias("distinct_cities"),
    )


def repeat_purchase_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with more than one order row, and order rows per account, over customer rows."""
    per = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    repeat = per.agg(F.count_if(F.col("n") > 1).alias("repeat_customers"), F.sum("n").alias("_orders"))
    cust = customers.agg(F.count(F.lit(1)).alias("customer_rows"))
    return repeat.crossJoin(cust).select(
        "repeat_customers",
        "customer_rows",
        pct(F.col("repeat_customers"), F.col("customer_rows")).alias("repeat_pct"),
        safe_ratio(F.coalesce(F.col("_orders"), F.lit(0)), F.col("customer_rows")).alias("orders_per_customer"),
    )


def purchase_date_range_of(orders: DataFrame) -> DataFrame:
    """First and last purchase and the whole days between them."""
    row = orders.agg(
        F.min("order_purchase_timestamp").alias("first_purchase"), F.max("order_purchase_timestamp").alias("last_purchase")
    )
    return row.select("first_purchase", "last_purchase", elapsed_days("first_purchase", "last_purchase").alias("days"))


def product_cardinalities_of(products: DataFrame) -> DataFrame:
    return products.agg(
        F.countDistinct("product_id").alias("distinct_products"),
        F.countDistinct("product_category_name").alias("distinct_categories"),
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """All review rows, and mean, median and sample deviation of the non-NULL scores."""
    return reviews.agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.avg("review_score").alias("mean_score"),
        F.median("review_score").cast("double").alias("median_score"),
        F.stddev_samp("review_score").alias("std_score"),
    )


def _share_counts(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per non-NULL key with their share of all rows (NULL keys stay in the denominator)."""
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(key).isNotNull())
    return per.crossJoin(F.broadcast(total)).select(
        key, F.col(count_name).cast("bigint"), pct(F.col(count_name), F.col("_all")).alias("pct")
    )


def rating_distribution_of(reviews: DataFrame) -> DataFrame:
    return _share_counts(reviews.select("review_score"), "review_score", "review_count").orderBy("review_score")


def payment_mix(payments: DataFrame) -> DataFrame:
    shares = _share_counts(payments.select("payment_type"), "payment_type", "payment_count")
    return shares.select(
        "payment_type", F.upper("payment_type").alias("method"), "payment_count", "pct"
    ).orderBy(F.col("payment_count").desc(), "payment_type")


def _top(df: DataFrame, measure: str, label: str, k: int, rank_name: str) -> DataFrame:
    """Top k rows by measure (ties by label) with a 1-based rank; df is already grouped and small per key."""
    top = df.orderBy(F.col(measure).desc(), F.col(label).asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col(label).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), *df.columns)


def top_states(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k states with most account rows and their shares of all rows."""
    shares = _share_counts(customers.select("customer_state"), "customer_state", "customer_count")
    return _top(shares, "customer_count", "customer_state", k, "state_rank")


def top_categories(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest summed line price, all statuses.

    Lines are summed per product first (a partial aggregate absorbs a product
    that holds a large share of all lines), then joined to the catalog.
    """
    per_product = items.groupBy("product_id").agg(F.sum(money("price")).alias("_price"), F.count(F.lit(1)).alias("_n"))
    cats = products.select("product_id", "product_category_name").where(F.col("product_category_name").isNotNull())
    per_cat = (
        per_product.join(cats, "product_id", "inner")
        .groupBy("product_category_name")
        .agg(F.coalesce(F.sum("_price"), F.lit(0)).cast("double").alias("revenue"))
    )
    return _top(per_cat, "revenue", "product_category_name", k, "category_rank")


def top_installments(payments: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest positive installment counts and their share of positive rows."""
    positive = payments.select("payment_installments").where(F.col("payment_installments") > 0)
    shares = _share_counts(positive, "payment_installments", "payment_count")
    ranked = _top(shares, "payment_count", "payment_installments", k, "installment_rank")
    return ranked.select("installment_rank", F.col("payment_installments").cast("int"), "payment_count", "pct")


def top_items(items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-priced order lines, as the documented ad-hoc SQL query over a view of the lines.

    The view gets a private name so a view the caller registered is left alone.
    """
    view = f"order_items_{uuid.uuid4().hex[:8]}"
    items.createOrReplaceTempView(view)
    spark = items.sparkSession
    top = spark.sql(
        f"""
        SELECT * FROM {view} WHERE price IS NOT NULL AND NOT isnan(price)
        ORDER BY price DESC, order_id, order_item_id, product_id LIMIT {int(k)}
        """
    )
    spark.catalog.dropTempView(view)  # the query is already analysed; the view it made is no longer needed
    w = Window.orderBy(F.col("price").desc(), "order_id", "order_item_id", "product_id")
    return top.select(F.row_number().over(w).cast("int").alias("line_rank"), *items.columns)


# ---------------------------------------------------------------- revenue figures


def delivered_lines(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered line values as a histogram (value, weight) of the orders x lines x accounts join.

    ``weight`` is how many joined rows carry that value: repeated order rows
    and repeated account rows multiply a line, and orders of unknown accounts
    drop out.  Lines are counted per (order, value) and then per (account,
    value) before the account lookup, so neither a huge order nor an account
    holding a large share of all orders ever joins line by line.
    """
    o = distinct_orders(orders.where(_is_delivered()).select("order_id", "customer_id"), ("customer_id",))
    # Lines are first counted per (order, value): an order with a huge number of lines joins as
    # one row per distinct value.
    line_counts = items.groupBy("order_id", line_value().alias("value")).agg(F.count(F.lit(1)).alias("_lines"))
    per_account = (
        line_counts.join(o, "order_id", "inner")
        .groupBy("customer_id", "value")
        .agg(F.sum(F.col("_lines") * F.col("copies")).alias("_n"))
    )
    accounts = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_acct_rows"))
    return per_account.join(accounts, "customer_id", "inner").select(
        "value", (F.col("_n") * F.col("_acct_rows")).cast("bigint").alias("weight")
    )


def line_value_stats(lines: DataFrame) -> DataFrame:
    """Total, mean, median, min and max of non-NULL line values, each line counted ``weight`` times."""
    valued = lines.where(F.col("value").isNotNull())
    row = valued.agg(
        F.sum(F.col("value").cast("decimal(28,2)") * F.col("weight")).alias("_sum"),
        F.sum("weight").alias("_n"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
    )
    return row.crossJoin(exact_median(valued, "value", weight="weight")).select(
        F.coalesce(F.col("_sum"), F.lit(0)).cast("double").alias("total_value"),
        safe_ratio(F.col("_sum"), F.col("_n")).alias("mean_value"),
        F.col("median").alias("median_value"),
        "min_value",
        "max_value",
    )


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per distinct delivered order with at least one line: the value of its distinct lines (NULL lines skipped)."""
    o = orders.where(_is_delivered()).select("order_id").dropDuplicates(["order_id"])
    lines = items.dropDuplicates(["order_id", "order_item_id"])
    per = item_totals(lines)
    return o.join(per, "order_id", "inner").select(
        "order_id", F.coalesce(F.col("item_value"), F.lit(0).cast("decimal(28,2)")).alias("order_value")
    )


def order_value_stats_of(orders: DataFrame, items: DataFrame) -> DataFrame:
    values = order_values(orders, items)
    row = values.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_value"), F.lit(0)).alias("_sum"),
        F.min("order_value").cast("double").alias("min_value"),
        F.max("order_value").cast("double").alias("max_value"),
    )
    return row.crossJoin(exact_median(values, "order_value")).select(
        "orders",
        F.col("_sum").cast("double").alias("total_value"),
        safe_ratio(F.col("_sum"), F.col("orders")).alias("mean_value"),
        F.col("median").alias("median_value"),
        "min_value",
        "max_value",
    )


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month of delivered orders: orders, buyers, joined line rows and revenue."""
    o = distinct_orders(
        orders.where(_is_delivered()).select("order_id", "customer_id", "order_purchase_timestamp"),
        ("customer_id", "order_purchase_timestamp"),
    )
    fact = o.join(item_totals(items), "order_id", "left").select(
        F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"),
        "customer_id",
        (F.col("copies") * F.coalesce(F.col("item_rows"), F.lit(0))).alias("_lines"),
        (F.col("item_value").cast("decimal(28,2)") * F.col("copies")).alias("_value"),
    )
    return (
        fact.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("_lines").cast("bigint").alias("line_rows"),
            F.coalesce(F.sum("_value"), F.lit(0)).cast("double").alias("revenue"),
        )
        .orderBy("month")
    )


# ---------------------------------------------------------------- KPI summary

KPI_METRICS = (
    "Total Revenue (R$)",
    "Total Orders",
    "Total Customers",
    "Total Products",
    "Total Reviews",
    "Average Order Value (R$)",
    "Repeat Purchase Rate (%)",
    "Delivery Success Rate (%)",
    "Average Review Score",
)


def kpi_summary(t: Tables) -> DataFrame:
    """The nine business figures as (Metric, Value) rows, unrounded."""
    lines = delivered_lines(t.customer_orders, t.order_items, t.customers).where(F.col("value").isNotNull())
    revenue = lines.agg(
        F.coalesce(F.sum(F.col("value").cast("decimal(28,2)") * F.col("weight")), F.lit(0)).alias("_rev"),
        F.sum("weight").alias("_lines"),
    )
    orders = t.customer_orders.agg(F.count(F.lit(1)).alias("_orders"), F.count_if(_is_delivered()).alias("_delivered"))
    per_account = t.customer_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    repeat = per_account.agg(F.count_if(F.col("n") > 1).alias("_repeat"))
    customers = t.customers.agg(F.count(F.lit(1)).alias("_customers"))
    products = t.products.agg(F.countDistinct("product_id").alias("_products"))
    reviews = t.order_reviews.agg(F.count(F.lit(1)).alias("_reviews"), F.avg("review_score").alias("_score"))
    row = revenue.crossJoin(orders).crossJoin(repeat).crossJoin(customers).crossJoin(products).crossJoin(reviews)
    values = [
        F.col("_rev").cast("double"),
        F.col("_orders").cast("double"),
        F.col("_customers").cast("double"),
        F.col("_products").cast("double"),
        F.col("_reviews").cast("double"),
        safe_ratio(F.col("_rev"), F.col("_lines")),
        pct(F.col("_repeat"), F.col("_customers")),
        pct(F.col("_delivered"), F.col("_orders")),
        F.col("_score"),
    ]
    wide = row.select(*[v.alias(f"m{i}") for i, v in enumerate(values)])
    long = wide.unpivot([], [f"m{i}" for i in range(len(values))], "_m", "Value")
    names = F.create_map(*[x for i, m in enumerate(KPI_METRICS) for x in (F.lit(f"m{i}"), F.lit(m))])
    return long.select(names[F.col("_m")].alias("Metric"), F.col("Value").cast("double").alias("Value"))


def _fmt(value: Column, digits: int, grouped: bool) -> Column:
    text = F.format_number(value, digits)
    if not grouped:
        text = F.regexp_replace(text, ",", "")
    return F.when(value.isNull(), F.lit("nan")).otherwise(text)


def kpi_summary_text(kpis: DataFrame) -> DataFrame:
    """The KPI rows with Value as display text: money with separators and 2 places, counts grouped, rates 2 places."""
    m, v = F.col("Metric"), F.col("Value")
    text = (
        F.when(m.isin("Total Revenue (R$)", "Average Order Value (R$)"), _fmt(v, 2, True))
        .when(m.isin("Total Orders", "Total Customers", "Total Products", "Total Reviews"), _fmt(v, 0, True))
        .otherwise(_fmt(v, 2, False))
    )
    return kpis.select("Metric", text.alias("Value"))


# ---------------------------------------------------------------- jobs over a table folder


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def table_shapes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the eight marketplace tables, with the columns that their files have."""
    return table_shapes({n: source_table(spark, folder, n) for n in TABLE_NAMES})


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return missing_value_profile_of({n: t.get(n) for n in PROFILED_TABLES})


def duplicate_key_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return duplicate_keys(t.customers, "customer_id").unionAll(duplicate_keys(t.customer_orders, "order_id"))


def domain_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return domain_checks(t.order_items, t.order_reviews)


def order_status_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_metrics_of(_tables(spark, folder).customer_orders)


def items_per_order(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return items_per_order_of(t.order_items, t.customer_orders)


def customer_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cardinalities_of(_tables(spark, folder).customers)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return repeat_purchase_of(t.customer_orders, t.customers)


def purchase_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_date_range_of(_tables(spark, folder).customer_orders)


def product_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    return product_cardinalities_of(_tables(spark, folder).products)


def review_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    return review_stats(_tables(spark, folder).order_reviews)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return rating_distribution_of(_tables(spark, folder).order_reviews)


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return payment_mix(_tables(spark, folder).order_payments)


def top_customer_states(spark: SparkSession, folder: str) -> DataFrame:
    return top_states(_tables(spark, folder).customers)


def top_categories_by_price(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return top_categories(t.order_items, t.products)


def top_installment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return top_installments(_tables(spark, folder).order_payments)


def top_items_by_price(spark: SparkSession, folder: str) -> DataFrame:
    return top_items(_tables(spark, folder).order_items)


def delivered_line_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return line_value_stats(delivered_lines(t.customer_orders, t.order_items, t.customers))


def order_value_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return order_value_stats_of(t.customer_orders, t.order_items)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return monthly_sales(t.customer_orders, t.order_items)


def kpi_summary_formatted(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_summary_text(kpi_summary(_tables(spark, folder)))


def exploratory_kpi_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The exploratory run: write every profile and figure report, return the nine-row KPI summary."""
    out_dir = out_dir or scratch_path(spark, "exploratory")
    t = _tables(spark, folder)
    reports = {
        "table_shapes": table_shapes({n: t.get(n) for n in TABLE_NAMES}),
        "missing_values": missing_value_profile_of({n: t.get(n) for n in PROFILED_TABLES}),
        "duplicate_keys": duplicate_keys(t.customers, "customer_id").unionAll(duplicate_keys(t.customer_orders, "order_id")),
        "domain_checks": domain_checks(t.order_items, t.order_reviews),
        "order_status": order_status_metrics_of(t.customer_orders),
        "items_per_order": items_per_order_of(t.order_items, t.customer_orders),
        "customer_cardinalities": customer_cardinalities_of(t.customers),
        "repeat_purchase": repeat_purchase_of(t.customer_orders, t.customers),
        "date_range": purchase_date_range_of(t.customer_orders),
        "product_cardinalities": product_cardinalities_of(t.products),
        "review_stats": review_stats(t.order_reviews),
        "rating_distribution": rating_distribution_of(t.order_reviews),
        "payment_mix": payment_mix(t.order_payments),
        "top_states": top_states(t.customers),
        "top_categories": top_categories(t.order_items, t.products),
        "top_installments": top_installments(t.order_payments),
    }
    reports["kpi_summary"] = kpi_summary(t)

    def write(item):
        name, df = item
        return name, write_run(df.coalesce(1), os.path.join(out_dir, name))

    # The reports are independent small jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=8) as pool:
        written = dict(pool.map(write, reports.items()))
    return spark.read.parquet(written["kpi_summary"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in TABLE_NAMES
)

DUPLICATE_KEY_CHECK_SQL = """
SELECT 'customer_id' AS check_name, count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS duplicates,
       count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) = 0 AS passed FROM customers
UNION ALL
SELECT 'order_id', count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) = 0 FROM customer_orders
"""

DOMAIN_RULE_CHECK_SQL = """
WITH v AS (
  SELECT 'price_positive' AS check_name, count(*) FILTER (WHERE NOT coalesce(price > 0, false)) AS violations FROM order_items
  UNION ALL SELECT 'freight_non_negative', count(*) FILTER (WHERE NOT coalesce(freight_value >= 0, false)) FROM order_items
  UNION ALL SELECT 'score_in_range', count(*) FILTER (WHERE NOT coalesce(review_score BETWEEN 1 AND 5, false)) FROM order_reviews
)
SELECT check_name, violations, violations = 0 AS passed FROM v
"""

ORDER_STATUS_METRICS_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (WHERE order_status = 'delivered') * 100.0 / nullif(count(*), 0) AS delivered_pct,
       count(*) FILTER (WHERE order_status = 'canceled') * 100.0 / nullif(count(*), 0) AS canceled_pct
FROM customer_orders
"""

ITEMS_PER_ORDER_SQL = """
SELECT (SELECT count(*) FROM order_items) AS item_rows, (SELECT count(*) FROM customer_orders) AS order_rows,
       (SELECT count(*) FROM order_items) / nullif((SELECT count(*) FROM customer_orders), 0) AS items_per_order
"""

CUSTOMER_CARDINALITIES_SQL = """
SELECT count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT customer_state) AS distinct_states,
       count(DISTINCT customer_city) AS distinct_cities FROM customers
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH per AS (SELECT customer_id, count(*) AS n FROM customer_orders GROUP BY customer_id),
c AS (SELECT count(*) AS customer_rows FROM customers)
SELECT (SELECT count(*) FROM per WHERE n > 1) AS repeat_customers, customer_rows,
       (SELECT count(*) FROM per WHERE n > 1) * 100.0 / nullif(customer_rows, 0) AS repeat_pct,
       (SELECT count(*) FROM customer_orders) / nullif(customer_rows, 0) AS orders_per_customer
FROM c
"""

PURCHASE_DATE_RANGE_SQL = """
SELECT min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS days
FROM customer_orders
"""

PRODUCT_CARDINALITIES_SQL = """
SELECT count(DISTINCT product_id) AS distinct_products, count(DISTINCT product_category_name) AS distinct_categories FROM products
"""

REVIEW_SCORE_STATS_SQL = """
SELECT count(*) AS review_rows, avg(review_score) AS mean_score, median(CAST(review_score AS DOUBLE)) AS median_score,
       stddev_samp(review_score) AS std_score FROM order_reviews
"""

RATING_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS review_count, count(*) * 100.0 / (SELECT count(*) FROM order_reviews) AS pct
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score
"""

PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, upper(payment_type) AS method, count(*) AS payment_count,
       count(*) * 100.0 / (SELECT count(*) FROM order_payments) AS pct
FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
"""

TOP_CUSTOMER_STATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_count DESC, customer_state) AS INTEGER) AS state_rank, * FROM (
  SELECT customer_state, count(*) AS customer_count, count(*) * 100.0 / (SELECT count(*) FROM customers) AS pct
  FROM customers WHERE customer_state IS NOT NULL GROUP BY customer_state
) QUALIFY state_rank <= 10
"""

TOP_CATEGORIES_BY_PRICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_category_name) AS INTEGER) AS category_rank, * FROM (
  SELECT p.product_category_name, CAST(coalesce(sum(CAST(i.price AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL GROUP BY p.product_category_name
) QUALIFY category_rank <= 10
"""

TOP_INSTALLMENT_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_count DESC, payment_installments) AS INTEGER) AS installment_rank, * FROM (
  SELECT payment_installments, count(*) AS payment_count,
         count(*) * 100.0 / (SELECT count(*) FROM order_payments WHERE payment_installments > 0) AS pct
  FROM order_payments WHERE payment_installments > 0 GROUP BY payment_installments
) QUALIFY installment_rank <= 5
"""

TOP_ITEMS_BY_PRICE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price DESC, order_id, order_item_id, product_id) AS INTEGER) AS line_rank, *
FROM order_items WHERE price IS NOT NULL
QUALIFY line_rank <= 10
"""

DELIVERED_LINES_SQL = """
WITH lines AS (
  SELECT CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS v
  FROM customer_orders o JOIN order_items i ON i.order_id = o.order_id JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
)
"""

DELIVERED_LINE_VALUE_STATS_SQL = DELIVERED_LINES_SQL + """
SELECT CAST(coalesce(sum(v), 0) AS DOUBLE) AS total_value, CAST(sum(v) AS DOUBLE) / count(v) AS mean_value,
       median(CAST(v AS DOUBLE)) AS median_value, CAST(min(v) AS DOUBLE) AS min_value, CAST(max(v) AS DOUBLE) AS max_value
FROM lines WHERE v IS NOT NULL
"""

ORDER_VALUE_STATS_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM customer_orders WHERE order_status = 'delivered'),
i AS (SELECT DISTINCT * FROM order_items),
ov AS (
  SELECT o.order_id, coalesce(sum(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))), 0) AS v
  FROM o JOIN i ON i.order_id = o.order_id GROUP BY o.order_id
)
SELECT count(*) AS orders, CAST(coalesce(sum(v), 0) AS DOUBLE) AS total_value, CAST(sum(v) AS DOUBLE) / nullif(count(*), 0) AS mean_value,
       median(CAST(v AS DOUBLE)) AS median_value, CAST(min(v) AS DOUBLE) AS min_value, CAST(max(v) AS DOUBLE) AS max_value
FROM ov
"""

MONTHLY_SALES_TREND_SQL = """
WITH o AS (SELECT * FROM customer_orders WHERE order_status = 'delivered')
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS customers,
       count(i.order_id) AS line_rows,
       CAST(coalesce(sum(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM o LEFT JOIN order_items i ON i.order_id = o.order_id
GROUP BY 1
"""

EXPLORATORY_KPI_REPORT_SQL = DELIVERED_LINES_SQL + """
, per AS (SELECT customer_id, count(*) AS n FROM customer_orders GROUP BY customer_id)
SELECT * FROM (VALUES
  ('Total Revenue (R$)', (SELECT CAST(coalesce(sum(v), 0) AS DOUBLE) FROM lines)),
  ('Total Orders', (SELECT CAST(count(*) AS DOUBLE) FROM customer_orders)),
  ('Total Customers', (SELECT CAST(count(*) AS DOUBLE) FROM customers)),
  ('Total Products', (SELECT CAST(count(DISTINCT product_id) AS DOUBLE) FROM products)),
  ('Total Reviews', (SELECT CAST(count(*) AS DOUBLE) FROM order_reviews)),
  ('Average Order Value (R$)', (SELECT CAST(sum(v) AS DOUBLE) / count(v) FROM lines)),
  ('Repeat Purchase Rate (%)', (SELECT count(*) FILTER (WHERE n > 1) * 100.0 / (SELECT nullif(count(*), 0) FROM customers) FROM per)),
  ('Delivery Success Rate (%)', (SELECT count(*) FILTER (WHERE order_status = 'delivered') * 100.0 / nullif(count(*), 0) FROM customer_orders)),
  ('Average Review Score', (SELECT avg(review_score) FROM order_reviews))
) AS t(Metric, Value)
"""
