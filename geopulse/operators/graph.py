"""Connected components and influence in user graphs, as iterated DataFrame joins.

For components, each node starts labelled with its own id. A round sets every label to the
smallest label among the node and its neighbours, then jumps once more
through the previous labelling of that label (pointer jumping), which
shortens long chains.
Labels only decrease, so the loop ends; it runs until no label changes, with
no cap. The label table is checkpointed to the shared folder every round to
cut lineage, so a lost executor costs at most one round.

The smallest id of a component (in text order) ends up as every member's
label, which is the component id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.columns import id_text
from geopulse.operators.extract import MESSAGE, of_type
from geopulse.sources.workspace import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes``: column ``node``; ``edges``: columns ``a``, ``b`` (undirected,
    self-loops ignored). Returns ``node``, ``label``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.where(F.col("a") != F.col("b"))
    both = (
        links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src", "inner").select(
            F.col("dst").alias("node"), "label"
        )
        merged = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        jump = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        hop = merged.join(jump, merged["label"] == jump["via"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("far"), F.col("label"))).alias("label")
        )
        nxt = hop.checkpoint()
        settled = (
            nxt.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .isEmpty()
        )
        labels = nxt
        if settled:
            return labels


def components_with_size(labels: DataFrame) -> DataFrame:
    """``user_id``, ``component_id``, ``component_size`` from a node labelling."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )


def contact_components(contacts: DataFrame) -> DataFrame:
    """Communities of users linked by chains of messages (direction ignored)."""
    nodes = contacts.select(F.col("user_left").alias("node")).unionByName(
        contacts.select(F.col("user_right").alias("node"))
    )
    edges = contacts.select(F.col("user_left").alias("a"), F.col("user_right").alias("b"))
    return components_with_size(connected_components(nodes, edges))


def co_subscription_components(edges: DataFrame) -> DataFrame:
    """Clusters of users joined through shared channels, transitively.

    Instead of the quadratic user-user projection, every subscriber is linked
    to the smallest subscriber of the same channel: a star per channel with as
    many edges as subscriptions, and the same connectivity.
    """
    hub = edges.groupBy("channel_id").agg(F.min("user_id").alias("hub"))
    links = edges.join(hub, "channel_id").select(F.col("user_id").alias("a"), F.col("hub").alias("b"))
    nodes = edges.select(F.col("user_id").alias("node"))
    return components_with_size(connected_components(nodes, links))


def user_influence(events: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """Users ranked by the attention that reaches them through messages (PageRank; the values sum to 1).

    Everyone who sent or got a message is a node, and each sender has one edge to each other user they
    wrote to. A round adds up what the senders pass on. What users pass who write to nobody would go
    to all alike, so it only scales the values and is left to the division by their sum at the end.
    Every five rounds are one job with a checkpoint; the loop ends once such a job raises no value by
    more than ``tolerance`` of itself, which is about what all later rounds would still add.
    """
    ensure_checkpoint_dir(events.sparkSession)
    pairs = of_type(events, MESSAGE).select(
        id_text("event.message_from").alias("sender"), id_text("event.message_to").alias("user_id")
    ).where("sender IS NOT NULL AND user_id IS NOT NULL").distinct().checkpoint()
    other = (F.col("sender") != F.col("user_id")).cast("bigint")
    none = F.lit(0).cast("bigint")
    ends = pairs.select("user_id", other.alias("senders"), none.alias("recipients")).unionByName(
        pairs.select(F.col("sender").alias("user_id"), none.alias("senders"), other.alias("recipients"))
    )
    users = ends.groupBy("user_id").agg(F.sum("senders").alias("senders"), F.sum("recipients").alias("recipients")).checkpoint()
    shares = users.where("recipients > 0").select(F.col("user_id").alias("sender"), (damping / F.col("recipients")).alias("share"))
    # a link of each user to themselves passes nothing but keeps them in the table
    links = pairs.where("sender != user_id").join(shares, "sender").unionByName(
        users.select(F.col("user_id").alias("sender"), "user_id", F.lit(0.0).alias("share"))
    ).checkpoint()
    ranks, change = users.select("user_id", F.lit(1.0).alias("value")), 1.0
    while change > tolerance:
        ranks = ranks.withColumn("before", F.col("value"))
        for _ in range(5):
            own = F.when(F.col("sender") == F.col("user_id"), F.col("before"))
            ranks = links.join(ranks.withColumnRenamed("user_id", "sender"), "sender").groupBy("user_id").agg(
                (1 + F.sum(F.col("share") * F.col("value"))).alias("value"), F.max(own).alias("before")
            )
        ranks = ranks.checkpoint()
        change = ranks.agg(F.max(F.col("value") / F.col("before") - 1)).first()[0] or 0.0
        ranks = ranks.drop("before")
    total = ranks.agg(F.sum("value")).first()[0] or 1.0
    return users.join(ranks, "user_id").select("user_id", (F.col("value") / total).alias("influence"), "senders", "recipients")
