"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node of ``nodes(node, label)`` with the least label that ``links(a, b)`` reach.

    Each round takes the least label among the neighbours and then that label's own label,
    which shortens long chains; rounds end when no label changes. Labels must be distinct,
    not null and belong to one node each. Every round is written to shared storage and read
    back, so a lost executor costs one round at most.
    """
    spark = nodes.sparkSession
    root = new_run_dir(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both = materialize_stage(both, f"{root}/links")
    linked = nodes.join(both.select(F.col("a").alias("node")).distinct(), "node", "left_semi")
    labels = materialize_stage(linked.select("node", "label", F.col("label").alias("own")), f"{root}/round-0")
    step, changed = 0, not labels.isEmpty()
    while changed:
        step += 1
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        nearer = labels.join(near, "node").select(
            "node", "own", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("own").alias("label"), F.col("label").alias("further"))
        following = nearer.join(jump, "label").select(
            "node", "own", "before", F.least("label", "further").alias("label"))
        following = materialize_stage(following, f"{root}/round-{step}")
        changed = not following.where("label != before").isEmpty()
        labels = following.select("node", "label", "own")
    return (nodes.join(labels.select("node", F.col("label").alias("reached")), "node", "left")
            .select("node", F.coalesce("reached", "label").alias("label")))
