"""Connected components of a bipartite membership graph (items linked through shared groups).

Groups are first reduced to what links items: those of one item are left out,
and those with the same smallest item become one.  Label propagation with
min-labels follows: every item starts with its own id as
label; each round a group takes the smallest label among its items and every
item takes the smallest label among its groups.  Each round then jumps
pointers once: an item's label is itself an item of the same component, so
the item may take its label's label.  Jumping shortens label chains and cut
the rounds on the co-purchase graph from 13 to 8.  After convergence an
item's label is the smallest item id in its component.  Each round is two
aggregations with map-side partial minima, so a group or item with a huge
number of memberships is reduced before the shuffle.  Labels are written
to the shared folder every round (one pass, lineage cut) to keep the plan
short; the driver only sees whether any label changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialised


def _links(known: DataFrame, group: str, item: str) -> DataFrame:
    """``group, item`` pairs that connect the same items, with each group named by its smallest item.

    Groups of one item link nothing and are left out; groups with the same
    smallest item become one.
    """
    ends = known.groupBy(group).agg(F.min(item).alias("_first"), F.max(item).alias("_last"))
    linked = known.join(ends.where("_first != _last").select(group, "_first"), group)
    return linked.select(F.col("_first").alias(group), item).distinct()


def connected_components(edges: DataFrame, group: str, item: str) -> DataFrame:
    """``item, component, size`` for every non-NULL item in ``edges`` (``group``, ``item`` pairs).

    ``component`` is the smallest item id reachable through shared groups;
    ``size`` the number of items in that component.
    """
    known = edges.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull())
    items = materialised(known.select(item).distinct(), "items")
    pairs = materialised(_links(known, group, item), "pairs")
    labels = materialised(pairs.select(item).distinct().withColumn("label", F.col(item)), "labels")
    while True:  # labels only fall, so this ends
        with_label = pairs.join(labels, item)
        group_min = with_label.groupBy(group).agg(F.min("label").alias("glabel"))
        proposed = pairs.join(group_min, group).groupBy(item).agg(F.min("glabel").alias("new_label"))
        stepped = labels.join(proposed, item, "left").select(
            item, F.least("label", F.coalesce("new_label", "label")).alias("label"), F.col("label").alias("_old")
        )
        targets = stepped.select(F.col(item).alias("_target"), F.col("label").alias("_jump"))
        updated = (
            stepped.join(targets, stepped["label"] == targets["_target"], "left")
            .select(item, F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old")
        )
        updated = materialised(updated, "labels")
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    labels = items.join(labels, item, "left").select(item, F.coalesce("label", item).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(item, F.col("label").alias("component"), "size")
