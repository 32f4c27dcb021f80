"""Connected components and root finding, in a number of passes logarithmic in the path length.

Each pass is materialized to shared storage to truncate lineage and limit recomputation after an executor is lost.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, min_by

from wardlake.operators.lookup import LookupTable
from wardlake.sources.scratch import MaterializedResult, materialize_measured

EDGES_PER_CHUNK = 1_000_000
"""Maximum number of edges that a task holds in memory at once."""

HOPS_PER_PASS = 3

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_chunks(
    batches: Iterable[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= chunk_size:
            yield pd.concat(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pd.concat(buffer)


def _find_chunk_leaders(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in a chunk to the lowest-ranked node reachable through that chunk's edges."""
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks, kind="stable")
    endpoints = np.empty_like(rank_order)
    endpoints[rank_order], nodes = pd.factorize(
        np.concatenate([edges["a"], edges["b"]])[rank_order]
    )
    node_ranks = np.empty(len(nodes), dtype=np.int64)
    node_ranks[endpoints] = ranks

    a, b = np.split(endpoints, 2)
    leader = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(leader, np.maximum(a, b), np.minimum(a, b))
        while (leader != leader[leader]).any():
            leader = leader[leader]
        a, b = leader[a], leader[b]
    return pd.DataFrame(
        {"node": nodes, "leader": nodes[leader], "rank": node_ranks[leader]}
    )


def _elect_leaders(edges: DataFrame, seed: int) -> MaterializedResult:
    """Map every node to a leader in its component.

    Ranks are rehashed in each pass, so a constant fraction of the nodes is expected to merge regardless of how ids
    and edges are distributed. No task needs all edges of a node, so high-degree nodes need no skew handling.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    chunk_size = EDGES_PER_CHUNK
    candidates = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
    ).mapInPandas(
        lambda batches: map(_find_chunk_leaders, _iter_chunks(batches, chunk_size)),
        f"node {node_type}, leader {node_type}, rank bigint",
    )
    return materialize_measured(
        candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))
    )


def _follow(
    df: DataFrame, column: str, leaders: LookupTable, stored: bool = True
) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined_df = leaders.join(df.withColumnRenamed(column, "node"), stored=stored)
    return joined_df.withColumn(column, coalesce("leader", "node")).drop(
        "node", "leader"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node that an edge (`a`, `b`) connects to another node.

    The component id is an arbitrary node in the component. Each pass contracts nodes into their
    leaders and keeps only the edges between different leaders, until no edges remain.
    """
    remaining = materialize_measured(edges.where("a <> b").select("a", "b"))
    if not remaining.rows:
        return remaining.frame.toDF("node", "component")
    leaders_by_pass: list[LookupTable] = []
    while remaining.rows:
        leaders = LookupTable(
            _elect_leaders(remaining.frame, seed=len(leaders_by_pass)), ["node"]
        )
        leaders_by_pass.append(leaders)
        contracted = _follow(
            _follow(remaining.frame, "a", leaders), "b", leaders, stored=False
        ).where("a <> b")
        remaining = materialize_measured(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    resolved = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        members = _follow(
            leaders.rows.toDF("member", "component"), "component", resolved
        )
        resolved = LookupTable(members.toDF("node", "leader"), ["node"])
    return resolved.rows.toDF("node", "component")


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve (`node`, `parent`) links, one per node, to their root: the ancestor that has no link of its own.

    Returns `node`, `root` and `depth`; the last two are null for nodes in a cycle or leading into one.
    Uses pointer jumping: each hop moves to the ancestor's furthest known ancestor. Every pass resolves at least one
    path while any is resolvable, so a pass without progress means the remaining paths never reach a root.
    """
    paths = parent_links.selectExpr(
        "node", "parent AS ancestor", "1L AS steps", "false AS ended"
    )
    materialized = materialize_measured(paths)
    unresolved_count = materialized.rows
    previous_count = None
    while unresolved_count not in (0, previous_count):
        ancestor_lookup = LookupTable(materialized, ["node"])
        paths = materialized.frame
        for _ in range(HOPS_PER_PASS):
            probes = paths.selectExpr(
                "node AS start",
                "ancestor AS reached",
                "steps AS taken",
                "IF(ended, NULL, ancestor) AS node",
            )
            paths = ancestor_lookup.join(probes).selectExpr(
                "start AS node",
                "coalesce(ancestor, reached) AS ancestor",
                "taken + coalesce(steps, 0) AS steps",
                "coalesce(ended, true) AS ended",
            )
        materialized = materialize_measured(
            paths, unfinished=expr("count_if(NOT ended)")
        )
        unresolved_count, previous_count = (
            materialized.measures["unfinished"],
            unresolved_count,
        )
    return materialized.frame.selectExpr(
        "node",
        "IF(ended, ancestor, NULL) AS root",
        "int(IF(ended, steps, NULL)) AS depth",
    )
