"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the lowest-hashed node among itself and its neighbours. This removes
a constant fraction of the nodes, so even a long chain converges in O(log n) iterations. Each iteration uses
aggregations and equi-joins, so no neighbourhood or component has to be collected into a single task.

As in a partial aggregation, each task first finds the components of its local edges and treats all nodes in
a component as neighbours. The fewer edges remain, the more iterations this saves.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.workspace import ScratchSpace, checkpoint, checkpoint_to_parquet

# Number of Arrow batches of edges that a task processes at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 100


def cluster_by_shared_tokens(node_tokens_df: DataFrame) -> DataFrame:
    """Cluster nodes that are directly or transitively connected by shared tokens.

    `node_tokens_df` has the columns `node` and `token`; null tokens create no edges. The result has one row per
    node with its `cluster`, identified by the lowest node in it, and the `cluster_size`.
    """
    non_null_df = node_tokens_df.select("node", "token").filter("token IS NOT NULL")
    # Linking each node to the lowest node with the same token connects them all with one edge each.
    bounds_df = non_null_df.groupBy("token").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    edges_df = join_aggregate(
        non_null_df, bounds_df.filter("other != last"), ["token"]
    ).select("node", "other")
    nodes_df = node_tokens_df.select("node").distinct()
    labelled_df = checkpoint(
        relabel(
            nodes_df.withColumn("label", F.col("node")),
            "label",
            label_connected_components(edges_df),
        )
    )
    clusters_df = labelled_df.groupBy("label").agg(
        F.min("node").alias("cluster"), count("*").alias("cluster_size")
    )
    return join_aggregate(labelled_df, clusters_df, ["label"]).drop("label")


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in `edges_df` (`node`, `other`) with a representative of its component, ignoring self-loops."""
    with ScratchSpace(edges_df.sparkSession) as scratch:
        edges_df = scratch.table(edges_df.filter("node != other"))
        contractions = []
        while not edges_df.isEmpty():
            contractions.append(
                scratch.table(_find_min_neighbours(edges_df, seed=len(contractions)))
            )
            merged_df = relabel(
                relabel(edges_df, "node", contractions[-1]), "other", contractions[-1]
            ).filter("node != other")
            merged_df = merged_df.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            )
            edges_df = scratch.table(merged_df.distinct())

        # Compose the mappings in reverse order so each join is only as large as its own iteration.
        labels_df = (
            contractions.pop() if contractions else edges_df.toDF("node", "label")
        )
        for contraction_df in reversed(contractions):
            labels_df = relabel(contraction_df, "label", labels_df)
        return checkpoint_to_parquet(labels_df)


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `label` it merges into: the lowest-hashed node among itself and its neighbours."""

    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            edges = pa.Table.from_batches(chunk)
            endpoints = [
                edges.select([col, f"{col}_hash"]).rename_columns(["node", "hash"])
                for col in ("node", "other")
            ]
            nodes = pa.concat_tables(endpoints).sort_by("hash")["node"].unique()
            src, dst = (
                pc.index_in(endpoint["node"], nodes).to_numpy()
                for endpoint in endpoints
            )
            labels = np.arange(len(nodes))
            while (labels[src] != labels[dst]).any():
                lower, higher = np.sort([labels[src], labels[dst]], axis=0)
                np.minimum.at(labels, higher, lower)
                while (labels != labels[labels]).any():
                    labels = labels[labels]
            yield pa.record_batch({"node": nodes, "label": nodes.take(labels)})

    hashed_df = edges_df.selectExpr(
        "*", *(f"xxhash64({seed}, {col}) AS {col}_hash" for col in edges_df.columns)
    )
    candidates_df = hashed_df.mapInArrow(
        label_local_components, edges_df.toDF("node", "label").schema
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    )


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label from `labels_df` (`node`, `label`), if it has one."""
    joined_df = df.join(labels_df.toDF(column, "_label"), column, "left")
    return joined_df.selectExpr(
        *(
            f"nvl(_label, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
