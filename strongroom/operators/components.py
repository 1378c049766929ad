"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the lowest-hash node among itself and its neighbours. Nodes
with the same label are merged, and fully contracted components drop out. An iteration removes a
constant fraction of the nodes regardless of graph shape, so even a long chain needs only
O(log n) iterations.

Each iteration is materialized in the shared directory to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom import settings
from strongroom.operators.skew import HotKeys, find_hot_keys, salted_join
from strongroom.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with bigint columns ``a`` and ``b``.

    A component's id is the id of one of its nodes.
    """
    max_remaining_edges = settings.REMAINING_EDGES.get(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("a", "b"))
    mappings: list[DataFrame] = []
    while not mappings or edges_df.count() > max_remaining_edges:
        mappings.append(materialize(_min_neighbours(edges_df, seed=len(mappings))))
        edges_df = materialize(_contract(edges_df, mappings[-1]))

    labels_df = _label_remainder(edges_df)
    for mapping_df in reversed(mappings):
        labels_df = materialize(
            _relabel_nodes(
                mapping_df,
                "component",
                labels_df,
                find_hot_keys(mapping_df, "component"),
            )
        )
    return labels_df


def _min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS candidate"
    )
    min_candidate = F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate"))
    return candidates_df.groupBy("node").agg(min_candidate.alias("component"))


def _contract(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    hot = find_hot_keys(edges_df.selectExpr("explode(array(a, b)) AS node"), "node")
    relabelled_df = _relabel_nodes(
        _relabel_nodes(edges_df, "a", labels_df, hot), "b", labels_df, hot
    )
    return (
        relabelled_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, hot: HotKeys
) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.selectExpr(f"node AS {column}", "component AS _name")
    joined_df = salted_join(df, lookup_df, column, "left", hot)
    return joined_df.withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def _label_remainder(edges_df: DataFrame) -> DataFrame:
    """Label the small remaining graph in one task, which is cheaper than further iterations."""

    # Nested so that it is serialized by value and executors do not need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges_df.coalesce(1).mapInArrow(
        label_partition, "node bigint, component bigint"
    )
