"""Product categories to offer to lapsed accounts, learned from what other accounts bought together.

Many accounts have bought exactly the same categories.  Every account is
reduced to its set of categories first and equal sets are counted, so the
pairs of categories come from the different sets alone, and a category that
most accounts bought adds no more work than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_categories(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, categories): the sorted, distinct categories an account has bought in orders of any status."""
    named = products.where("product_category_name is not null").select("product_id", "product_category_name")
    per_order = items.select("order_id", "product_id").join(named, "product_id").groupBy("order_id")
    lines = per_order.agg(F.collect_set("product_category_name").alias("found"))
    accounts = orders.select("order_id", "customer_id").distinct().join(lines, "order_id")
    # A set never has more values than there are categories, also for the busiest account.
    found = accounts.select("customer_id", F.explode("found").alias("category")).groupBy("customer_id")
    return found.agg(F.array_sort(F.collect_set("category")).alias("categories"))


def bought_together(bought: DataFrame) -> DataFrame:
    """(a, b, accounts): how many accounts bought both of two different categories."""
    sets = bought.groupBy("categories").agg(F.count("*").alias("n"))
    pairs = sets.select("n", "categories", F.explode("categories").alias("a")).select("n", "a", F.explode("categories").alias("b"))
    return pairs.where("a <> b").groupBy("a", "b").agg(F.sum("n").alias("accounts"))


def category_offers(audience: DataFrame, bought: DataFrame, most: int = 3) -> DataFrame:
    """Up to ``most`` categories for each account of ``audience`` that it has not bought yet.

    A category's score is the number of accounts that bought it together with
    a category of this account, summed over these; ties go by name.  Accounts
    without a purchase in a named category, or without any score, have no row.
    """
    accounts = audience.select("customer_id").distinct().join(bought, "customer_id")
    sets = accounts.select("categories").distinct()
    scores = (
        sets.select("categories", F.explode("categories").alias("a"))
        .join(bought_together(bought), "a")
        .where(~F.array_contains("categories", F.col("b")))
        .groupBy("categories", "b")
        .agg(F.sum("accounts").alias("score"))
    )
    best = Window.partitionBy("categories").orderBy(F.desc("score"), "b")
    offers = scores.withColumn("offer_rank", F.row_number().over(best)).where(F.col("offer_rank") <= most)
    return accounts.join(offers, "categories").select(
        "customer_id", "offer_rank", F.col("b").alias("product_category_name"), "score"
    )
