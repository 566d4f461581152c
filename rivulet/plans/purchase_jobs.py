"""Purchase reports and key-value joins of purchases with people by customer name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.aggregates import group_list, mean_by_key
from rivulet.operators.joins import pair_cogroup, pair_join, pair_subtract_by_key
from rivulet.operators.ranks import rank_by
from rivulet.sources.tables import read_table


def customer_spend_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total spend and purchase count per customer name, biggest spenders first."""
    purchases = read_table(spark, base_dir, "purchases")
    totals = purchases.groupBy("customer_name").agg(
        F.sum("price").cast("bigint").alias("total_spent"), F.count(F.lit(1)).alias("purchases")
    )
    return totals.orderBy(F.col("total_spent").desc_nulls_last(), F.col("customer_name").asc_nulls_last())


CUSTOMER_SPEND_RANKING_SQL = """
SELECT customer_name, sum(price)::BIGINT AS total_spent, count(*)::BIGINT AS purchases
FROM purchases GROUP BY customer_name
"""


def mean_price_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per product from (sum, count) pairs that merge across tasks."""
    purchases = read_table(spark, base_dir, "purchases").where(F.col("product_id").isNotNull())
    return mean_by_key(purchases, "product_id", "price")


MEAN_PRICE_BY_PRODUCT_SQL = """
SELECT product_id, sum(price)::BIGINT AS price_sum, count(price)::BIGINT AS price_count,
       (sum(price)::DOUBLE / count(price)::DOUBLE) AS mean_price
FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
"""


def customer_product_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product id bought under each customer name, repeats kept, ascending."""
    purchases = read_table(spark, base_dir, "purchases")
    return group_list(purchases, "customer_name", "product_id", "product_ids")


CUSTOMER_PRODUCT_LISTS_SQL = """
SELECT customer_name, list(product_id ORDER BY product_id) AS product_ids FROM purchases GROUP BY customer_name
"""


def purchases_sorted_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """All purchases in a global order: name (NULL first), product, then price (NULL first)."""
    purchases = read_table(spark, base_dir, "purchases")
    return purchases.orderBy(
        F.col("customer_name").asc_nulls_first(), F.col("product_id").asc_nulls_first(), F.col("price").asc_nulls_first()
    )


PURCHASES_SORTED_BY_CUSTOMER_SQL = "SELECT customer_name, product_id, price FROM purchases"


def purchase_buyer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase prices paired with people countries by name, NULL names pairing with each other."""
    purchases = read_table(spark, base_dir, "purchases").select("customer_name", "price")
    people = read_table(spark, base_dir, "people").select("name", "country")
    joined = pair_join(purchases, people, "customer_name", "name")
    return joined.select(F.col("customer_name").alias("name"), "price", "country")


PURCHASE_BUYER_PAIRS_SQL = """
SELECT p.customer_name AS name, p.price, q.country
FROM purchases p JOIN people q ON p.customer_name IS NOT DISTINCT FROM q.name
"""


def purchase_buyer_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per name (NULL included), all purchase prices and all people countries, each sorted."""
    purchases = read_table(spark, base_dir, "purchases")
    people = read_table(spark, base_dir, "people")
    return pair_cogroup(purchases, people, "customer_name", "price", "name", "country", "name", "prices", "countries")


PURCHASE_BUYER_COGROUP_SQL = """
WITH l AS (SELECT customer_name AS k, list(price ORDER BY price NULLS FIRST) AS prices FROM purchases GROUP BY 1),
     r AS (SELECT name AS k, list(country ORDER BY country NULLS FIRST) AS countries FROM people GROUP BY 1)
SELECT CASE WHEN l.prices IS NOT NULL THEN l.k ELSE r.k END AS name,
       coalesce(l.prices, []::INTEGER[]) AS prices, coalesce(r.countries, []::VARCHAR[]) AS countries
FROM l FULL OUTER JOIN r ON l.k IS NOT DISTINCT FROM r.k
"""


def purchases_without_buyer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase (name, price) pairs whose name matches no people name (NULL matches NULL)."""
    purchases = read_table(spark, base_dir, "purchases").select("customer_name", "price")
    people = read_table(spark, base_dir, "people")
    return pair_subtract_by_key(purchases, people, "customer_name", "name")


PURCHASES_WITHOUT_BUYER_SQL = """
SELECT customer_name, price FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM people q WHERE q.name IS NOT DISTINCT FROM p.customer_name)
"""


def _name_countries(people: DataFrame) -> DataFrame:
    """The country of each name in ``people``; NULL where people of several countries share the name."""
    homes = people.groupBy("name").agg(F.min("country").alias("first_country"), F.max("country").alias("last_country"))
    country = F.when(F.col("first_country") == F.col("last_country"), F.col("first_country"))
    return homes.select("name", country.alias("country"))


def revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per country of the buyer. A name that no person has, or that people of several
    countries share, counts under country NULL, so no purchase is lost.

    Both tables are reduced to one row per name before they meet.
    """
    spend = read_table(spark, base_dir, "purchases").groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")
    )
    buyers = pair_join(spend, _name_countries(read_table(spark, base_dir, "people")), "customer_name", "name", how="left")
    return buyers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )


REVENUE_BY_COUNTRY_SQL = """
WITH homes AS (
  SELECT name, CASE WHEN count(DISTINCT country) = 1 THEN min(country) END AS country FROM people GROUP BY name)
SELECT h.country, count(DISTINCT p.customer_name) + max((p.customer_name IS NULL)::INT) AS customers,
       count(*)::BIGINT AS purchases, sum(p.price)::BIGINT AS revenue
FROM purchases p LEFT JOIN homes h ON p.customer_name IS NOT DISTINCT FROM h.name GROUP BY h.country
"""


def revenue_report_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by country and product with the subtotals of each and the grand total, from one pass.

    ``all_countries`` and ``all_products`` tell a subtotal from a group whose country is NULL.
    """
    spend = read_table(spark, base_dir, "purchases").groupBy("customer_name", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("revenue")
    )
    buyers = pair_join(spend, _name_countries(read_table(spark, base_dir, "people")), "customer_name", "name", how="left")
    report = buyers.cube("country", "product_id").agg(
        F.grouping("country").cast("boolean").alias("all_countries"), F.grouping("product_id").cast("boolean").alias("all_products"),
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"),
    )
    return report.where("purchases > 0")  # the grand total of no purchases


REVENUE_REPORT_SUBTOTALS_SQL = """
WITH homes AS (
  SELECT name, CASE WHEN count(DISTINCT country) = 1 THEN min(country) END AS country FROM people GROUP BY name)
SELECT h.country, p.product_id, grouping(h.country) = 1 AS all_countries, grouping(p.product_id) = 1 AS all_products,
       count(*)::BIGINT AS purchases, sum(p.price)::BIGINT AS revenue
FROM purchases p LEFT JOIN homes h ON p.customer_name IS NOT DISTINCT FROM h.name GROUP BY CUBE (h.country, p.product_id)
"""


def customer_spend_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rank and percentile of every customer by total spend; equal totals share both."""
    totals = read_table(spark, base_dir, "purchases").groupBy("customer_name").agg(F.sum("price").alias("total_spent"))
    return rank_by(totals, "total_spent").select("customer_name", "total_spent", F.col("rank").alias("spend_rank"), "percentile")


CUSTOMER_SPEND_PERCENTILES_SQL = """
WITH totals AS (SELECT customer_name, sum(price)::BIGINT AS total_spent FROM purchases GROUP BY customer_name)
SELECT customer_name, total_spent, rank() OVER (ORDER BY total_spent DESC) AS spend_rank,
       100 * cume_dist() OVER (ORDER BY total_spent) AS percentile FROM totals WHERE total_spent IS NOT NULL
UNION ALL SELECT customer_name, NULL, NULL, NULL FROM totals WHERE total_spent IS NULL
"""


def people_spend_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with the purchases made under their name; people who bought nothing stay, and
    people who share a name each show its full total."""
    spend = read_table(spark, base_dir, "purchases").groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("total_spent")
    )
    people = read_table(spark, base_dir, "people").select("person_id", "name", "country")
    joined = pair_join(spend, people, "customer_name", "name", how="right")
    return joined.select(
        "person_id", "name", "country", F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"), "total_spent"
    )


PEOPLE_SPEND_TOTALS_SQL = """
SELECT p.person_id, p.name, p.country, coalesce(s.purchases, 0)::BIGINT AS purchases, s.total_spent
FROM people p LEFT JOIN (
  SELECT customer_name, count(*) AS purchases, sum(price)::BIGINT AS total_spent FROM purchases GROUP BY customer_name) s
ON p.name IS NOT DISTINCT FROM s.customer_name
"""


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products with at least one customer in common, and the share of their customers
    that bought both.

    The work follows the pairs that customers really bought; a customer with very many products is
    split over tasks by adaptive execution.
    """
    named = read_table(spark, base_dir, "purchases").where(F.col("customer_name").isNotNull())
    bought = named.select("customer_name", "product_id").distinct()
    a = bought.withColumnRenamed("product_id", "product_a")
    b = bought.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "customer_name").where(F.col("product_a") < F.col("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    # The hint lets adaptive execution see the size of the finished counts; before it, each product has a row
    # from every task. While the counts fit a broadcast, the many pairs are not shuffled for the joins.
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).hint("rebalance")
    buyers_a = buyers.select(F.col("product_id").alias("product_a"), F.col("buyers").alias("buyers_a"))
    buyers_b = buyers.select(F.col("product_id").alias("product_b"), F.col("buyers").alias("buyers_b"))
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("customers")
    return both.join(buyers_a, "product_a").join(buyers_b, "product_b").select(
        "product_a", "product_b", "customers", (F.col("customers") / either).alias("overlap")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_name, product_id FROM purchases WHERE customer_name IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
both_bought AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS customers
  FROM bought a JOIN bought b ON a.customer_name = b.customer_name AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, customers, customers::DOUBLE / (x.n + y.n - customers) AS overlap
FROM both_bought JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
"""
