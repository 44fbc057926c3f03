"""Connected components of nodes linked by shared values."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from cyclemart.functions.columns import alias_columns
from cyclemart.operators.joins import lookup_join
from cyclemart.storage.scratch import materialize

# Pickle _union_find_leaders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _with_leader(memberships: DataFrame, seed: int, keys_like: DataFrame) -> DataFrame:
    """Keep rows whose ``tie`` links multiple nodes, adding its lowest-hash node (``leader``) and seeded hash (``place``)."""
    hashed_node = struct(
        *alias_columns(place=xxhash64("node", lit(seed)), leader=col("node"))
    )
    leaders = (
        memberships.groupBy("tie")
        .agg(
            *alias_columns(
                first=F.min(hashed_node), is_shared=F.min("node") != F.max("node")
            )
        )
        .filter("is_shared")
    )
    return (
        lookup_join(memberships, leaders, "tie", keys_like=keys_like)
        .filter("is_shared")
        .select("node", "tie", "first.*")
    )


def _union_find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch, assigning ``tie`` groups that share a node their lowest-hash leader."""
    for batch in batches:
        leaders = list(zip(batch["place"].to_pylist(), batch["leader"].to_pylist()))
        parents, first_leader_by_node = {leader: leader for leader in leaders}, {}
        for node, leader in zip(batch["node"].to_pylist(), leaders):
            min_root, max_root = sorted(
                (
                    _root(parents, leader),
                    _root(parents, first_leader_by_node.setdefault(node, leader)),
                )
            )
            parents[max_root] = min_root
        roots = [_root(parents, leader) for leader in leaders]
        root_cols = [
            [leader_hash for leader_hash, _ in roots],
            [leader for _, leader in roots],
        ]
        yield pa.record_batch(
            [batch["node"], batch["tie"], *root_cols], schema=batch.schema
        )


def _root(parents: dict, node: tuple) -> tuple:
    while parents[node] != node:
        parents[node] = parents[parents[node]]
        node = parents[node]
    return node


def connected_components(memberships: DataFrame) -> DataFrame:
    """Compute connected components from ``memberships``, where ``node`` values with the same ``tie`` are linked.

    Returns ``node`` and ``component`` (a representative node) for every node that shares a ``tie``
    with another. No pairwise edges are generated, so a ``tie`` group can be arbitrarily large.

    Each iteration contracts every node into its lowest-hash neighbour under a new seed and drops
    single-node groups. Any graph, including a long chain, is expected to shrink by a constant
    fraction per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020), so the iteration count is logarithmic and the first does most of the work. Chains that
    fall within one Arrow batch are merged in a single step, avoiding a long tail of small iterations.
    """
    contractions, linked = [], memberships
    for seed in count():
        with_leaders = _with_leader(memberships, seed, keys_like=linked)
        if contractions:
            # Spark coalesces these shuffle partitions, so a small remaining graph ends up colocated.
            with_leaders = with_leaders.repartition(*with_leaders.columns).mapInArrow(
                _union_find_leaders, with_leaders.schema
            )
        linked = materialize(with_leaders)
        node_mapping = linked.groupBy("node").agg(
            F.min(struct("place", "leader"))["leader"].alias("component")
        )
        if linked.isEmpty():
            break
        contractions.append(node_mapping)
        memberships = (
            lookup_join(linked, node_mapping, "node")
            .select(col("component").alias("node"), "tie")
            .distinct()
        )

    labels = contractions.pop() if contractions else node_mapping
    for node_mapping in reversed(contractions):
        resolved = lookup_join(
            node_mapping, labels.toDF("component", "final"), "component"
        )
        labels = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
