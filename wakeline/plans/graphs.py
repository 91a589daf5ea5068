"""Graph algorithms that run in a logarithmic number of iterations, each materialized before the next begins."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import materialize

EDGES_PER_TASK = 500_000
HOPS_PER_PASS = 3


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node that the undirected edges ``(a, b)`` connect to another node.

    A component is labeled with an arbitrary one of its nodes. The algorithm is randomised contraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020): each iteration assigns new random ranks and
    merges every node into the lowest-ranked node it is known to reach. Each edge is sent to a partition for each
    endpoint, with salting to spread a high-degree node's edges over as many tasks as the whole graph would fill.
    Each task then finds the components of its own edges. The same steps run for any graph size, and repeat until
    no edges remain.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while num_salts := math.ceil(2 * edges.count() / edges_per_task):
        # Scale task and file counts to the remaining graph rather than the original input.
        num_tasks = max(parallelism, num_salts)
        seed = len(mappings)
        bidirectional = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        salted = bidirectional.repartition(
            num_tasks, "a", pmod(xxhash64("b"), num_salts)
        )
        agg = f"min_by(component, xxhash64(component, {seed})) AS component"
        mappings.append(
            materialize(
                aggregate(_find_local_components(salted, seed), ["node"], agg).coalesce(
                    num_tasks
                )
            )
        )
        for endpoint in ("a", "b"):
            labeled = lookup_join(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = labeled.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges).coalesce(num_tasks))

    components = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(mapping, final_labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node in a partition to the lowest-ranked node reachable through that partition's edges."""

    def union_find(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [table["rank_a"].to_numpy(), table["rank_b"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)

        parent = np.arange(len(ranks))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]

        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch([nodes, nodes.take(parent)], names=["node", "component"])

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    return ranked.mapInArrow(union_find, f"node {node_type}, component {node_type}")


def walk_to_roots(nodes: DataFrame) -> DataFrame:
    """Resolve the ancestry of unique ``(node, parent)`` rows to any depth, returning ``(node, status, path)``.

    ``status`` is ``rooted`` if the path ends at a node without a parent, ``orphaned`` if it ends at a missing
    parent, and ``cyclic`` if it never ends. ``path`` lists a rooted node's ancestry, starting from its root.

    Each iteration extends every open path with the paths of its ancestors (pointer jumping), multiplying its
    length. If any open path can terminate, the one closest to its end does so in the next iteration. Once an
    iteration resolves no paths, the rest must therefore be cyclic.
    """
    paths = materialize(
        nodes.selectExpr(
            "node",
            "parent",
            "IF(parent IS NULL, 'rooted', 'open') AS status",
            "array(node) AS path",
        )
    )
    resolved = []
    prev_open_count = None
    while (open_count := paths.filter("status = 'open'").count()) not in (
        0,
        prev_open_count,
    ):
        prev_open_count = open_count
        ancestors = reduce(DataFrame.unionByName, resolved, paths).selectExpr(
            "node AS parent", "struct(parent, status, path) AS above"
        )
        resolved.append(paths.filter("status != 'open'"))
        paths = paths.filter("status = 'open'")
        for _ in range(HOPS_PER_PASS):
            paths = lookup_join(paths, ancestors, ["parent"]).selectExpr(
                "node",
                "above.parent",
                "IF(status = 'open', coalesce(above.status, 'orphaned'), status) AS status",
                "IF(status = 'open', concat(above.path, path), path) AS path",
            )
        # A repeated node indicates a cycle. Keep the path only for nodes that are rooted or may still reach a root.
        paths = paths.withColumn(
            "status", expr("IF(array_distinct(path) != path, 'cyclic', status)")
        )
        paths = materialize(
            paths.withColumn(
                "path", expr("IF(status IN ('open', 'rooted'), path, NULL)")
            )
        )
    return reduce(DataFrame.unionByName, resolved, paths).selectExpr(
        "node",
        "IF(status = 'open', 'cyclic', status) AS status",
        "CASE WHEN status = 'rooted' THEN path END AS path",
    )
