"""Connected groups of linked records.

Each pass hooks every node to the smallest node within two links, follows those
pointers to their roots by doubling, and contracts the links to the roots.  In a
group of two or more nodes at most half can be smaller than all their neighbours,
so the number of passes grows with the logarithm of the node count whatever the
shape of the graph: a chain of a million records needs no more than a star.  A
group whose members all link with one of them is done in one pass.

Joins are by shuffle, so no table passes through the driver, whose memory stays
the same however many passes there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def _roots(links: DataFrame) -> DataFrame:
    """(node, root): pointers to the smallest node within two links, followed to their end."""
    lows = links.groupBy("src").agg(F.min("dst").alias("low")).select(
        F.col("src").alias("dst"), F.least("src", "low").alias("low"))
    pointers = (links.join(lows.hint("merge"), "dst").groupBy("src").agg(F.min("low").alias("root"))
                .select(F.col("src").alias("node"), "root").checkpoint())
    while True:
        ahead = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = (pointers.join(ahead.hint("merge"), "root")
                  .select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved"))
                  .checkpoint())
        pointers = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return pointers


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node id of the node's component.

    ``links`` holds ``src`` and ``dst`` of one type; direction, repeats, loops
    and null ends do not matter.  Nodes without a link to another are absent.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("src", "dst").where("src != dst")
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = links.checkpoint()
    labels = None
    while labels is None or not links.isEmpty():
        roots = _roots(links)
        if labels is None:
            labels = roots.select("node", F.col("root").alias("label"))
        else:
            moved = roots.select(F.col("node").alias("label"), "root")
            labels = (labels.join(moved.hint("merge"), "label", "left")
                      .select("node", F.coalesce("root", "label").alias("label")).checkpoint())
        links = (links.join(roots.select(F.col("node").alias("src"), F.col("root").alias("a")).hint("merge"), "src")
                 .join(roots.select(F.col("node").alias("dst"), F.col("root").alias("b")).hint("merge"), "dst")
                 .where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst"))
                 .distinct().checkpoint())
    return labels
