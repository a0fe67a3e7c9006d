"""Distributed connected components using iterative, per-partition graph contraction."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from moodtide.llm.hashing import mix64
from moodtide.llm.staging import store
from moodtide.llm.tasks import batched_by, prepare_session
from moodtide.support.skew import salted_lookup, with_group_totals

EDGES_PER_TASK = 1 << 19


def _find_local_roots(edges: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in ``edges`` and their roots. A component's root is its node with the smallest seeded hash."""
    _, first, ranks = np.unique(
        mix64(edges.view(np.uint64) + np.uint64(seed)),
        return_index=True,
        return_inverse=True,
    )
    nodes = edges.ravel()[first]
    parent = np.arange(len(first))
    src, dst = ranks.reshape(edges.shape)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]


def _contract_edges(
    limit: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched_by(batches, len, limit):
        edges = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        yield pa.record_batch(list(_find_local_roots(edges, seed)), ["node", "root"])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges`` (64-bit node IDs ``a`` and ``b``).

    A component is identified by one of its nodes. Each task computes local roots for a bounded subset of the edges.
    When tasks assign different roots to a node, new edges connect those roots, and the next iteration contracts that
    smaller graph. Root selection is reseeded in each iteration, so even a long chain shrinks by a constant factor.
    Every iteration is materialized to shared storage.
    """
    prepare_session(edges.sparkSession)
    edges = store(edges.select("a", "b"))
    mappings = []
    while num_edges := edges.count():
        partitioned_edges = edges.repartitionByRange(
            math.ceil(num_edges / edges_per_task), "a", "b"
        )
        contract = partial(_contract_edges, 2 * edges_per_task, len(mappings))
        roots = store(
            partitioned_edges.mapInArrow(contract, "node BIGINT, root BIGINT")
        )
        mappings.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        root_edges = with_group_totals(
            roots, "node", "root", F.min("root").alias("b")
        ).withColumnRenamed("root", "a")
        edges = store(root_edges.filter("a != b").select("a", "b").distinct())

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = salted_lookup(
            mapping, components.toDF("component", "final"), "component", "node"
        )
        components = store(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return components
