"""Linking customer records that belong to the same party.

Two customers are linked when their e-mail addresses match after trimming
and lower-casing, or when the last ten digits of their phone numbers match.
Clusters are the connected groups of these links.

The links are built as stars, not as all pairs: every member of a group that
shares an address or number is linked to the group's smallest customer id,
so a group of a million records yields a million links rather than a
trillion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.graph import connected_components
from ledgerlens.functions.shape import conform
from ledgerlens.sources.bank import Bank


def email_key(col: str = "email") -> Column:
    return F.lower(F.trim(F.col(col)))


def phone_key(col: str = "phone") -> Column:
    """The last 10 digits of the phone's digits; null when it has fewer than 10."""
    digits = F.regexp_replace(F.col(col), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def star_links(people: DataFrame, id_col: str, keys: list[Column]) -> DataFrame:
    """Undirected links (src, dst) joining each member of a key group to its smallest id."""
    links = None
    for i, key in enumerate(keys):
        keyed = people.select(F.col(id_col).alias("id"), key.alias("k")).where(F.col("k").isNotNull())
        anchors = keyed.groupBy("k").agg(F.min("id").alias("anchor"))
        star = keyed.join(anchors, "k").where(F.col("id") != F.col("anchor")).select(
            F.col("id").alias("src"), F.col("anchor").alias("dst"))
        links = star if links is None else links.unionByName(star)
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def customer_duplicate_clusters(bank: Bank) -> DataFrame:
    """Customers linked by e-mail or phone, with their cluster's smallest id and size."""
    links = star_links(bank.customers, "customer_id", [email_key(), phone_key()])
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes, "label").select(F.col("node").alias("customer_id"),
                                             F.col("label").alias("cluster_id"), "cluster_size")
    return conform(out, "customer_id bigint, cluster_id bigint, cluster_size bigint")
