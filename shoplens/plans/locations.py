"""Where customers and sellers are: a point for each postal prefix, and delivery distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.exprs import safe_ratio
from shoplens.operators.ranking import number_rows
from shoplens.plans.cleaning import distinct_rows
from shoplens.plans.customers import account_state, delivered_with_dates
from shoplens.session import shared_dir
from shoplens.sources.tables import Tables

EARTH_RADIUS_KM = 6371.0


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median): the exact median of the non-NULL values in every group.

    Values are counted and put in order across all groups, so a group with
    most of the rows is spread over many tasks.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("n"))
    ordered = number_rows(counted, [group, value], running=[("n", "upto")]).df
    sizes = ordered.groupBy(group).agg(F.sum("n").alias("rows"), F.min(F.col("upto") - F.col("n")).alias("before"))
    place = ordered.join(sizes, group).withColumn("upto", F.col("upto") - F.col("before"))
    lower, upper = F.expr("(rows + 1) div 2"), F.expr("(rows + 2) div 2")

    def at(wanted: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") < wanted) & (wanted <= F.col("upto")), F.col(value)))

    return place.groupBy(group).agg(((at(lower) + at(upper)) / 2).alias("median"))


def prefix_points(geolocation: DataFrame) -> DataFrame:
    """Per postal prefix: its distinct points, their median latitude and longitude, and its most common city name."""
    prefix, lat, lng = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    shared_dir(geolocation.sparkSession)
    points = geolocation.select(prefix, lat, lng).distinct().checkpoint()
    cities = distinct_rows("geolocation", geolocation).groupBy(prefix, "geolocation_city").agg(F.count("*").alias("n"))
    city = F.min(F.struct(-F.col("n"), "geolocation_city"))["geolocation_city"].alias("city")
    return (
        points.groupBy(prefix)
        .agg(F.count("*").alias("points"))
        .join(group_medians(points, prefix, lat).withColumnRenamed("median", "lat"), prefix)
        .join(group_medians(points, prefix, lng).withColumnRenamed("median", "lng"), prefix)
        .join(cities.groupBy(prefix).agg(city), prefix)
    )


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two columns of (lat, lng) in degrees."""
    lat_a, lng_a, lat_b, lng_b = [F.radians(f"{point}.{part}") for point in (a, b) for part in ("lat", "lng")]
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lng_b - lng_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def distance_by_state(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame, points: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, those with a known distance, the mean distance and mean delivery days.

    An order's distance is the mean over its sellers whose place is known.
    """
    point = points.select("geolocation_zip_code_prefix", F.struct("lat", "lng").alias("point"))
    prefix = customers.groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("geolocation_zip_code_prefix"))
    home = prefix.join(point, "geolocation_zip_code_prefix").select("customer_id", F.col("point").alias("home"))
    shops = sellers.join(point, F.col("seller_zip_code_prefix") == F.col("geolocation_zip_code_prefix"))
    shops = shops.select("seller_id", F.col("point").alias("shop"))
    # Lines are reduced to the sellers of an order before any lookup.
    sold = items.groupBy("order_id", "seller_id").agg(F.count("*").alias("lines")).join(shops, "seller_id")
    places = sold.groupBy("order_id").agg(F.collect_list("shop").alias("shops"))
    delivered = delivered_with_dates(orders).join(places, "order_id", "left").join(home, "customer_id", "left")
    each = delivered.select("order_id", "customer_id", "delivery_days", "home", F.explode_outer("shops").alias("shop"))
    per_order = each.groupBy("order_id", "customer_id", "delivery_days").agg(F.avg(distance_km("home", "shop")).alias("km"))
    per_account = per_order.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.count("km").alias("located"), F.sum("km").alias("km"), F.sum("delivery_days").alias("days")
    )
    states = per_account.join(account_state(customers), "customer_id", "left").groupBy("customer_state")
    return states.agg(
        F.sum("orders").alias("orders"),
        F.sum("located").alias("located_orders"),
        safe_ratio(F.sum("km"), F.sum("located")).alias("mean_distance_km"),
        safe_ratio(F.sum("days"), F.sum("orders")).alias("mean_delivery_days"),
    ).orderBy(F.asc_nulls_last("customer_state"))


def postal_prefix_points(spark: SparkSession, folder: str) -> DataFrame:
    return prefix_points(Tables(spark, folder).geolocation)


def delivery_distance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    points = prefix_points(t.geolocation).checkpoint()
    return distance_by_state(t.customer_orders, t.customers, t.order_items, t.sellers, points)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

POSTAL_PREFIX_POINTS_SQL = r"""
WITH points AS (SELECT DISTINCT geolocation_zip_code_prefix AS p, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation),
cleaned AS (SELECT DISTINCT * REPLACE (trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) AS geolocation_city)
            FROM geolocation),
cities AS (SELECT geolocation_zip_code_prefix AS p, geolocation_city AS city, count(*) AS n FROM cleaned GROUP BY 1, 2),
first_city AS (SELECT p, city FROM cities QUALIFY row_number() OVER (PARTITION BY p ORDER BY n DESC, city) = 1)
SELECT p AS geolocation_zip_code_prefix, count(*) AS points, median(lat) AS lat, median(lng) AS lng, any_value(city) AS city
FROM points JOIN first_city USING (p) GROUP BY p
"""

DELIVERY_DISTANCE_BY_STATE_SQL = f"""
WITH points AS ({POSTAL_PREFIX_POINTS_SQL}),
delivered AS (SELECT DISTINCT * FROM customer_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
homes AS (SELECT customer_id, min(customer_zip_code_prefix) AS p, min(customer_state) AS customer_state FROM customers GROUP BY 1),
sold AS (SELECT DISTINCT order_id, seller_id FROM order_items),
distances AS (
  SELECT order_id, avg(2 * 6371 * asin(sqrt(sin(radians(s.lat - h.lat) / 2) ** 2
      + cos(radians(h.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - h.lng) / 2) ** 2))) AS km
  FROM delivered JOIN homes USING (customer_id) JOIN points h ON h.geolocation_zip_code_prefix = p
  JOIN sold USING (order_id) JOIN sellers USING (seller_id) JOIN points s ON s.geolocation_zip_code_prefix = seller_zip_code_prefix
  GROUP BY 1
)
SELECT customer_state, count(*) AS orders, count(km) AS located_orders, avg(km) AS mean_distance_km,
  avg(floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6)) AS mean_delivery_days
FROM delivered LEFT JOIN homes USING (customer_id) LEFT JOIN distances USING (order_id) GROUP BY 1
"""
