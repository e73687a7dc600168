"""What shop users buy together, and how many go from a click to an order and a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.values import digits_to_long
from logweave.session import materialize, scratch_tables


def product_ids(listed: Column) -> Column:
    """The distinct product ids of a comma-separated list, in ascending order; other pieces are ignored."""
    ids = F.transform(F.split(listed, ",", -1), digits_to_long)
    return F.array_sort(F.array_distinct(F.array_compact(ids)))


def bought_together(actions: DataFrame, listed: str = "pay_product_ids") -> DataFrame:
    """Support, confidence and lift of every pair of products that share a basket.

    A basket is a row whose list ``listed`` names a product.  Equal baskets are counted before their pairs
    are formed, and pairs are counted before they meet the counts of their products.  The result is stored.
    """
    with scratch_tables(actions.sparkSession):
        baskets = (actions.select(product_ids(F.col(listed)).alias("ids")).where(F.size("ids") > 0)
                   .groupBy("ids").agg(F.count("*").alias("times")))
        baskets = materialize(baskets, "baskets")
        total = baskets.agg(F.sum("times")).first()[0] or 0
        each = baskets.select(F.explode("ids").alias("product"), "times").groupBy("product").agg(F.sum("times").alias("times"))
        later = F.slice("ids", F.col("place") + 2, F.size("ids"))
        pairs = (baskets.select("ids", "times", F.posexplode("ids").alias("place", "product_a"))
                 .select("product_a", F.explode(later).alias("product_b"), "times")
                 .groupBy("product_a", "product_b").agg(F.sum("times").alias("baskets")))
        of = lambda name: each.select(F.col("product").alias(f"product_{name}"), F.col("times").alias(f"with_{name}"))
        share = lambda part, whole: F.col(part) / F.col(whole)
        found = (pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
            "product_a", "product_b", "baskets", (F.col("baskets") / F.lit(total)).alias("support"),
            share("baskets", "with_a").alias("confidence_ab"), share("baskets", "with_b").alias("confidence_ba"),
            (share("baskets", "with_a") / (F.col("with_b") / F.lit(total))).alias("lift")))
        return materialize(found, "bought-together", keep=True)


def product_conversion(actions: DataFrame) -> DataFrame:
    """Per clicked product: users who clicked it, of them those who later ordered it, and of those who then paid.

    Each step counts from the user's first click, then from the first order after it.  Every step is reduced
    to one time per user and product, so all joins are on that fine-grained key.
    """
    key = ["user_id", "product_id"]

    def first_after(listed: str, previous: DataFrame, name: str) -> DataFrame:
        times = actions.select("user_id", "action_time", F.explode(product_ids(F.col(listed))).alias("product_id"))
        return (times.join(previous, key).where(F.col("action_time") >= F.col("since"))
                .groupBy(*key).agg(F.min("action_time").alias(name)))

    clicked = (actions.where(F.col("click_product_id").isNotNull())
               .groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(F.min("action_time").alias("since")))
    ordered = first_after("order_product_ids", clicked, "ordered")
    paid = first_after("pay_product_ids", ordered.withColumnRenamed("ordered", "since"), "paid")
    steps = clicked.join(ordered, key, "left").join(paid, key, "left")
    return (steps.groupBy("product_id").agg(F.count("*").alias("clicked"), F.count("ordered").alias("ordered"),
                                            F.count("paid").alias("paid"))
            .select("*", (F.col("ordered") / F.col("clicked")).alias("order_rate"),
                    F.try_divide(F.col("paid").cast("double"), F.col("ordered")).alias("pay_rate")))
