"""Which product to offer a customer next, for relationship managers."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shape import conform
from ledgerlens.sources.bank import Bank

# Products by the column that names them.
PRODUCTS = {
    "account_type": ["savings", "current", "salary", "fixed_deposit"],
    "card_type": ["debit", "credit"],
    "loan_type": ["home", "auto", "personal", "education", "gold", "business"],
}


def held_products(bank: Bank) -> DataFrame:
    """Every customer with the distinct ``products`` they hold actively, an empty list if none."""

    def active(rows: DataFrame, kind: str) -> DataFrame:
        return (rows.where((F.col("status") == "active") & F.col(kind).isin(PRODUCTS[kind]))
                .select("account_id", F.col(kind).alias("product")))

    owners = bank.accounts.select("account_id", "customer_id")
    linked = active(bank.cards, "card_type").unionByName(active(bank.loans, "loan_type")).distinct().join(owners, "account_id")
    own = bank.accounts.where("status = 'active'").where(F.col("account_type").isin(PRODUCTS["account_type"]))
    held = (linked.select("customer_id", "product")
            .unionByName(own.select("customer_id", F.col("account_type").alias("product")))
            .where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.collect_set("product").alias("products")))
    return (bank.customers.select("customer_id").join(held, "customer_id", "left")
            .select("customer_id", F.coalesce("products", F.array().cast("array<string>")).alias("products")))


def offer_scores(held: DataFrame) -> list[tuple[str | None, str, float, Decimal]]:
    """How often holders of one product have another: (held, other, percent, percent to 2 decimals).

    For customers without any, ``held`` is null and the percentage is of all customers.  There are
    at most 12 products, so the counts are a small table at any number of customers.
    """
    with_all = held.select(F.concat(F.array(F.lit(None).cast("string")), "products").alias("products"))
    pairs = (with_all.select(F.explode("products").alias("held"), "products")
             .select("held", F.explode("products").alias("other")).groupBy("held", "other").agg(F.count(F.lit(1)).alias("n")))
    counts = {(r["held"], r["other"]): r["n"] for r in pairs.collect()}
    scores = []
    for (have, other), n in counts.items():
        if other is not None and have != other:
            cents = Fraction(10000 * n, counts[have, have])
            rounded = Decimal(int(cents + Fraction(1, 2))).scaleb(-2).quantize(Decimal("0.01"), ROUND_HALF_UP)
            scores.append((have, other, float(cents), rounded))
    return scores


def next_best_product(bank: Bank, n: int = 3) -> DataFrame:
    """For each customer, up to ``n`` products they lack that holders of their products most often have."""
    held = held_products(bank)
    scores = held.sparkSession.createDataFrame(offer_scores(held), "held string, product string, score double, pct decimal(5,2)")
    had = held.select("customer_id", "products", F.explode_outer("products").alias("held"))
    best = (had.join(F.broadcast(scores), had["held"].eqNullSafe(scores["held"]))  # at most 144 rows
            .where(~F.array_contains("products", F.col("product")))
            .groupBy("customer_id", "product").agg(F.max("score").alias("score"), F.max("pct").alias("score_pct")))
    ranks = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product")
    return conform(best.withColumn("offer_rank", F.row_number().over(ranks)).where(F.col("offer_rank") <= n),
                   "customer_id bigint, offer_rank int, product string, score_pct decimal(5,2)")
