"""Identity resolution: connected components over shared identifiers.

Records are linked when they share a token (a normalised e-mail, a phone
digit string, ...).  Components are found by min-label propagation on the
record-token graph: each round, every token takes the least label of its
records and every record the least label of its tokens, then labels jump to
their label's label (pointer jumping), which roughly halves long chains per
round.  Every round is a few aggregations and joins, and the label table is
checkpointed to the shared folder to cut lineage.  A hot token (one phone on
a third of all records) is combined map-side before its shuffle.  The inputs of
the joins on a token or a label are checkpointed too: both sides then have a
shuffle of their own, which lets adaptive execution split a hot one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.session import shared_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its component.

    ``nodes``: one column ``node`` (unique, non-NULL).  ``edges``: ``node``,
    ``token``; nodes sharing a token are linked.  Returns ``node``, ``label``."""
    shared_dir(nodes.sparkSession)
    links = edges.select("node", "token").filter(F.col("token").isNotNull()).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        by_token = links.join(labels, "node").groupBy("token").agg(F.min("label").alias("tl")).checkpoint()
        offer = links.join(by_token, "token").groupBy("node").agg(F.min("tl").alias("offer"))
        hooked = labels.join(offer, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        ).checkpoint()
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = hooked.join(parent, hooked["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def cluster_sizes(labels: DataFrame, id_col: str = "node") -> DataFrame:
    """Append ``cluster_size``: the number of nodes sharing each label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(id_col, "label", "cluster_size")
