"""User and order statistics over the typed user and deal tables.

Users and deals join on the exact ``userId`` text.  A few users own a large
share of all orders, so wherever only counts or sums are needed, deals are
first aggregated per user (partial aggregation on the map side) and the join
runs on one row per user: no hot key reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.text import parse_bigint, ymd_year
from webtally.operators.common import top_n

ATTRS = ["gender", "age", "registerDate", "role", "region"]


def _per_user_deals(deals: DataFrame, *extra) -> DataFrame:
    return deals.groupBy("userId", *extra).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("bigint").alias("spend"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"))


def _user_multiplicity(users: DataFrame) -> DataFrame:
    return users.groupBy("userId").agg(F.count(F.lit(1)).alias("copies"))


def year_order_buyers(users: DataFrame, deals: DataFrame, year: str = "2015") -> DataFrame:
    """Order rows of one year that join a user, and the distinct users."""
    per_user = deals.filter(F.col("orderDate").contains(year)) \
        .groupBy("userId").agg(F.count(F.lit(1)).alias("orders"))
    joined = per_user.join(_user_multiplicity(users), "userId")
    return joined.agg(
        F.coalesce(F.sum(F.col("orders") * F.col("copies")), F.lit(0)).cast("bigint")
        .alias("order_rows"),
        F.count(F.lit(1)).alias("distinct_users"))


def count_year_orders(deals: DataFrame, year: str = "2014") -> DataFrame:
    return deals.filter(F.col("orderDate").startswith(year)).agg(F.count(F.lit(1)).alias("n"))


def users_with_number(users: DataFrame, user: int) -> DataFrame:
    """Users whose id, read as an integer, equals ``user`` ('01' matches 1)."""
    return users.filter(parse_bigint(F.col("userId")) == F.lit(user))


def user_orders(users: DataFrame, deals: DataFrame, user: int = 1) -> DataFrame:
    """All orders of one user.  Orders of other ids go before the join."""
    chosen = users_with_number(users, user).select("userId")
    own = deals.filter(parse_bigint(F.col("userId")) == F.lit(user))
    return own.join(chosen, "userId").select("orderId", "productId", "price", "userId")


def user_price_stats(users: DataFrame, deals: DataFrame, user: int = 10) -> DataFrame:
    rows = user_orders(users, deals, user)
    return rows.groupBy("userId").agg(
        F.max("price").alias("max_price"), F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"))


def user_spend_summary(users: DataFrame, deals: DataFrame) -> DataFrame:
    """Order count and price statistics of every known user."""
    per_user = _per_user_deals(deals.select("userId", "price"))
    known = per_user.join(users.select("userId").distinct(), "userId", "left_semi")
    return known.select("userId", "orders", "spend", "max_price", "min_price",
                        (F.col("spend") / F.col("orders")).alias("avg_price"))


def top_spenders(summary: DataFrame, n: int = 50) -> DataFrame:
    ranked = top_n(summary, n, [F.col("spend").desc(), F.col("userId").asc()])
    return ranked.select("rank", "userId", "spend", "orders")


def orders_per_year(deals: DataFrame) -> DataFrame:
    return deals.groupBy(ymd_year(F.col("orderDate")).alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("bigint").alias("revenue"))


def current_users(users: DataFrame) -> DataFrame:
    """One current row per userId: the line with the greatest line_id wins.

    ``versions`` counts the accepted lines of the id and ``changed`` tells
    whether they disagree on any attribute.
    """
    attrs = F.struct(*[F.col(c) for c in ATTRS])
    latest = F.max_by(F.struct(*[F.col(c) for c in ATTRS], F.col("line_id")), F.col("line_id"))
    agg = users.groupBy("userId").agg(
        latest.alias("__cur"), F.count(F.lit(1)).alias("versions"),
        F.count_distinct(attrs).alias("__variants"))
    return agg.select("userId", *[F.col(f"__cur.{c}").alias(c) for c in ATTRS],
                      F.col("__cur.line_id").alias("line_id"), "versions",
                      (F.col("__variants") > 1).alias("changed"))


def merge_users(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newly landed user lines into the current user table.

    Lines whose line_id is not greater than the stored one for the id were
    merged before and are ignored, so re-running a batch changes nothing.
    Merging batches in line_id order gives the same table as one load.
    """
    fresh = batch.join(current.select("userId", F.col("line_id").alias("__seen")), "userId",
                       "left") \
        .filter(F.col("__seen").isNull() | (F.col("line_id") > F.col("__seen"))).drop("__seen")
    summary = current_users(fresh).withColumnRenamed("versions", "__new_versions") \
        .withColumnRenamed("changed", "__new_changed")
    old = current.select("userId", *[F.col(c).alias(f"__old_{c}") for c in ATTRS],
                         F.col("line_id").alias("__old_line"),
                         F.col("versions").alias("__old_versions"),
                         F.col("changed").alias("__old_changed"))
    merged = summary.join(old, "userId", "full")
    has_new = F.col("__new_versions").isNotNull()
    has_old = F.col("__old_versions").isNotNull()
    # The stored row never disagreed with its earlier lines unless it is
    # already marked changed, so comparing it with the fresh current row is
    # enough to tell whether the id now has two variants.
    differs = ~F.struct(*[F.col(c) for c in ATTRS]).eqNullSafe(
        F.struct(*[F.col(f"__old_{c}").alias(c) for c in ATTRS]))
    pick = [F.when(has_new, F.col(c)).otherwise(F.col(f"__old_{c}")).alias(c) for c in ATTRS]
    versions = (F.coalesce(F.col("__old_versions"), F.lit(0))
                + F.coalesce(F.col("__new_versions"), F.lit(0)))
    changed = (F.coalesce(F.col("__old_changed"), F.lit(False))
               | F.coalesce(F.col("__new_changed"), F.lit(False))
               | (has_new & has_old & differs))
    line_id = F.when(has_new, F.col("line_id")).otherwise(F.col("__old_line"))
    return merged.select("userId", *pick, line_id.cast("bigint").alias("line_id"),
                         versions.cast("bigint").alias("versions"), changed.alias("changed"))


def user_documents(users: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per user with their current details and all their orders, oldest line first.

    Orders of unknown users are dropped before any are gathered.  A user's document is
    one row, so one user's whole history has to fit into a task.
    """
    order = F.struct("line_id", "orderId", "orderDate", "productId", "price")
    histories = deals.join(users.select("userId").distinct(), "userId", "left_semi").groupBy("userId").agg(
        F.count("*").alias("order_count"), F.sum("price").alias("spend"), F.sort_array(F.collect_list(order)).alias("orders"))
    found = current_users(users).join(histories, "userId", "left")
    none = F.array().cast(histories.schema["orders"].dataType)
    return found.select("userId", *ATTRS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("order_count", "spend")],
                        F.coalesce("orders", none).alias("orders"))


def conflicting_user_records(users: DataFrame) -> DataFrame:
    attrs = F.struct(*[F.col(c) for c in ATTRS])
    agg = users.groupBy("userId").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(attrs).alias("variants"),
        F.sort_array(F.collect_set("region")).alias("regions"))
    return agg.filter(F.col("variants") >= 2)


def orphan_deals(users: DataFrame, deals: DataFrame) -> DataFrame:
    known = users.select("userId").distinct()
    return deals.join(known, "userId", "left_anti").select("line_id", "orderId", "userId",
                                                           "price")


def orders_by_region_role(users: DataFrame, deals: DataFrame) -> DataFrame:
    """Orders and revenue by region and role with CUBE subtotals."""
    per_user = _per_user_deals(deals.select("userId", "price"))
    joined = per_user.join(current_users(users).select("userId", "region", "role"), "userId")
    return joined.cube("region", "role").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("spend").cast("bigint").alias("revenue"))


def registration_cohort_orders(users: DataFrame, deals: DataFrame) -> DataFrame:
    per_user_year = deals.select("userId", ymd_year(F.col("orderDate")).alias("order_year")) \
        .filter(F.col("order_year").isNotNull()) \
        .groupBy("userId", "order_year").agg(F.count(F.lit(1)).alias("orders"))
    cur = current_users(users).select("userId", ymd_year(F.col("registerDate"))
                                      .alias("reg_year")).filter(F.col("reg_year").isNotNull())
    joined = per_user_year.join(cur, "userId")
    return joined.groupBy("reg_year", "order_year").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("buyers"))


def approx_price_quantiles(deals: DataFrame, qs=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    agg = deals.groupBy("productId").agg(
        F.percentile_approx("price", list(qs), accuracy).alias("__q"),
        F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("__q").alias("price"))
    return agg.select("productId", F.inline(pairs), "n").select("productId", "q", "price", "n")


def user_deal_statistics(users: DataFrame, deals: DataFrame, buyers_year: str = "2015",
                         count_year: str = "2014", user: int = 10) -> DataFrame:
    """The user and order job's four answers in one pass over both tables.

    Deals are summarised per userId, users counted per userId, and the two
    joined once; every answer is then a sum or extreme over that join.
    """
    d = deals.groupBy("userId").agg(
        F.count(F.when(F.col("orderDate").contains(buyers_year), 1)).alias("n_buy"),
        F.count(F.when(F.col("orderDate").startswith(count_year), 1)).alias("n_count"),
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"),
        F.max("price").alias("mx"), F.min("price").alias("mn"))
    u = users.groupBy("userId").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((parse_bigint(F.col("userId")) == F.lit(user)).cast("int")).alias("is_user"))
    j = d.join(u, "userId", "left")
    joined = F.col("copies").isNotNull()
    chosen = joined & (F.col("is_user") == 1)
    return j.agg(
        F.coalesce(F.sum(F.when(joined, F.col("n_buy") * F.col("copies"))), F.lit(0))
        .cast("bigint").alias("order_rows_2015"),
        F.count(F.when(joined & (F.col("n_buy") > 0), 1)).alias("buyers_2015"),
        F.coalesce(F.sum("n_count"), F.lit(0)).cast("bigint").alias("orders_2014"),
        F.max(F.when(chosen, F.col("mx"))).alias("user10_max"),
        F.min(F.when(chosen, F.col("mn"))).alias("user10_min"),
        (F.sum(F.when(chosen, F.col("s") * F.col("copies")))
         / F.sum(F.when(chosen, F.col("n") * F.col("copies")))).alias("user10_avg"))


def price_stats_lines(stats: DataFrame) -> DataFrame:
    """The job's printed lines for one user's price statistics."""
    return stats.select(F.format_string(
        "userId: %s, maxPrice: %s, minPrice: %s, averPrice: %s", F.col("userId"),
        F.col("max_price"), F.col("min_price"), F.col("avg_price")).alias("line"))
