"""Connected components by iterative graph contraction.

Each task contracts its partition's edges into stars. A node that appears in several partitions
connects their centres, producing a much smaller graph for the next iteration. Centres are chosen
at random, so the graph shrinks by a constant factor in expectation, and long chains converge in a
logarithmic number of iterations. Once the remaining edges are small enough to broadcast, a single
task contracts them in a final step.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    size,
)

from reelpulse.operators.sizing import can_broadcast
from reelpulse.operators.skew import skew_join
from reelpulse.session import checkpointed

# Per-row overhead of a broadcast table, excluding the values.
_ROW_BYTES = 32


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative of all nodes connected by the ``(a, b)`` edges."""
    steps = list(
        _iter_contractions(edges, nodes.schema[node_col].dataType.simpleString())
    )
    levels = [
        nodes.withColumn("component", col(node_col)),
        *(mapping for mapping, _ in steps),
    ]
    # Propagate labels from the smallest graph to the largest, so each level is joined only once.
    labelled = levels.pop()
    for _, size_bytes in reversed(steps):
        labelled = _relabel_components(levels.pop(), labelled, size_bytes)
    return labelled


def union_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply edges to union-find ``roots``, returning the lowest index in each node's component."""
    roots, endpoints = roots.copy(), roots[edges]
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _iter_contractions(
    edges: DataFrame, node_type: str
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each step's ``node`` to ``component`` mapping and an upper bound on its byte size."""
    row_bytes = 2 * F.max(octet_length(col("node").cast("string"))) + _ROW_BYTES
    schema = f"component {node_type}, centre {node_type}"
    for step in count():
        edges = checkpointed(edges)
        # Range partitioning colocates neighbours and splits high-degree nodes across tasks.
        symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
        partitioned = symmetric_edges.repartitionByRange("a", "b")
        stars = partitioned.mapInPandas(partial(_contract_partition, seed=step), schema)
        # A node gets at most one centre from each task.
        centres = stars.groupBy(col("component").alias("node")).agg(
            collect_set("centre").alias("centres")
        )
        mapping = checkpointed(centres).withColumn("component", array_min("centres"))
        remaining_endpoints = 2 * F.sum(size("centres") - 1)
        size_bytes, remaining_bytes = mapping.agg(
            F.count("*") * row_bytes, remaining_endpoints * row_bytes
        ).first()
        yield mapping.drop("centres"), size_bytes or 0
        if not remaining_bytes:
            return
        edges = mapping.select(
            explode("centres").alias("a"), col("component").alias("b")
        )
        edges = edges.where("a != b")
        if can_broadcast(edges.sparkSession, remaining_bytes):
            stars = edges.repartition(1).mapInPandas(
                partial(_contract_partition, seed=step + 1), schema
            )
            yield checkpointed(stars.toDF("node", "component")), remaining_bytes
            return
        edges = edges.distinct()


def _relabel_components(
    df: DataFrame, mapping: DataFrame, size_bytes: int
) -> DataFrame:
    """Remap each ``component`` without shuffling a large component into a single task."""
    lookup = mapping.select(
        col("node").alias("component"), col("component").alias("_onward")
    )
    if can_broadcast(df.sparkSession, size_bytes):
        joined = df.join(broadcast(lookup), "component", "left")
    else:
        joined = skew_join(df, checkpointed(lookup), "component", "left")
    return joined.withColumn("component", coalesce("_onward", "component")).select(
        *df.columns
    )


def _contract_partition(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Map each node to the centre of its connected component within this partition."""
    contracted = [_contract_edges(edges, seed) for edges in batches]
    if contracted:
        yield _contract_edges(pd.concat(contracted), seed)


def _contract_edges(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    endpoints, nodes = pd.factorize(edges.to_numpy().ravel())
    # All tasks rank the nodes in the same order, so they tend to pick the same centres.
    priority_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[priority_order]
    endpoints = np.argsort(priority_order)[endpoints].reshape(-1, 2)
    roots = union_roots(np.arange(len(nodes)), endpoints)
    return pd.DataFrame({"component": nodes, "centre": nodes[roots]})
