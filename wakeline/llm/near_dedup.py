"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning, and exact verification of candidate pairs.

Texts with identical word sequences are first collapsed into one *node*. Nodes whose signatures match on a band share a
*bucket*. All pairs within a bucket are covered in two passes, without materializing them as rows:

1. Compare each member with its bucket's *hub*, the member with the largest total size across its buckets. Among
   variants of one text the hub is the most typical, so this pass alone connects most of a large near-duplicate cluster.
2. In buckets that still span multiple components, compare the members outside the largest component with all others.

Both passes split each bucket into bounded-size chunks and process pairs of chunks (*tiles*), which spreads a skewed
bucket across many tasks. A pair is verified only in its first shared band, and only if not yet known to be connected.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from wakeline.llm.arrays import offsets_to_segment_ids, slice_by_size, concat_ranges
from wakeline.llm.minhash import HASHES_PER_BAND, SIGNATURE_TYPE, SimilarityConfig
from wakeline.llm.selection import select_one_row_per_identity
from wakeline.llm.tasks import map_small_groups, sanitize_text, with_computed_columns
from wakeline.llm.texts import flatten_bytes
from wakeline.plans.graphs import connected_components
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import materialize, staged

# Target shingles per chunk. Each node counts as at least 1 / CHUNK_NODES of a chunk.
CHUNK_SHINGLES = 2**18
CHUNK_NODES = 512
PAIR_BATCH_SIZE = 2**16

_TILE_KEYS = ("bucket", "band", "low_chunk", "high_chunk")
# Row key that handles null and duplicate ids. The row with the smallest key in each component is kept.
_IDENTITY = "struct(doc_id IS NULL AS nameless, doc_id, xxhash64(text) AS text_hash)"


def find_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig | None = None,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the component (nulls last), and ``kept`` is true when the two match.
    Null texts and texts without words have no shingles and match nothing. Each row is compared using its own text,
    even if its id is duplicated.
    """
    return _with_representatives(
        docs, resemblance or SimilarityConfig(), chunk_shingles
    ).selectExpr(
        "identity.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "identity.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig | None = None,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` component, choosing the smallest id."""
    representatives = _with_representatives(
        docs, resemblance or SimilarityConfig(), chunk_shingles
    ).filter("identity = keeper")
    return select_one_row_per_identity(
        docs, expr(_IDENTITY), representatives.select("keeper")
    )


def _with_representatives(
    docs: DataFrame, resemblance: SimilarityConfig, chunk_shingles: int
) -> DataFrame:
    """Return each row's ``identity``, ``n_shingles`` and ``keeper`` (the smallest identity in its component)."""
    texts = docs.select(
        expr(_IDENTITY).alias("identity"), sanitize_text().alias("text")
    )
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        schema_ddl = "n_shingles bigint, digest binary, signature binary"
        sketches = stage(
            with_computed_columns(
                texts, resemblance.sketch, schema_ddl, col("text")
            ).drop("text")
        )
        agg_exprs = (
            "min(identity) AS identity",
            "any_value(n_shingles) AS n_shingles",
            "any_value(signature) AS signature",
        )
        nodes = aggregate(sketches.filter("n_shingles > 0"), ["digest"], *agg_exprs)
        nodes = stage(nodes.withColumn("node", monotonically_increasing_id()))

        members = stage(_bucket_members(nodes, resemblance.bands, chunk_shingles))
        candidate_nodes = nodes.join(members, "node", "left_semi").select(
            "identity", "node", "signature"
        )
        candidates = stage(
            texts.join(candidate_nodes, "identity")
            .dropDuplicates(["identity"])
            .drop("identity")
        )
        hubs = aggregate(
            members,
            ["bucket"],
            "max(struct(company, node)).node AS hub",
            "sum(load) AS bucket_load",
        )
        members = stage(lookup_join(members, hubs, ["bucket"]))

        def find_edges(chunked_members: DataFrame) -> DataFrame:
            return _find_verified_edges(
                _assign_tiles(chunked_members), candidates, resemblance
            )

        hub_components = stage(
            connected_components(find_edges(_with_hub_leaders(members)))
        )
        merged_components = connected_components(
            find_edges(_with_minority_leaders(_with_component(members, hub_components)))
        )
        contracted = _with_component(nodes, hub_components).selectExpr(
            "digest", "identity", "component AS node"
        )
        labeled = _with_component(contracted, merged_components)
        representatives = lookup_join(
            labeled,
            aggregate(labeled, ["component"], "min(identity) AS keeper"),
            ["component"],
        )
        result = lookup_join(
            sketches, representatives.select("digest", "keeper"), ["digest"]
        )
        return materialize(
            result.selectExpr(
                "identity", "n_shingles", "coalesce(keeper, identity) AS keeper"
            )
        )


def _bucket_members(nodes: DataFrame, num_bands: int, chunk_shingles: int) -> DataFrame:
    """Return the members of buckets with more than one node. ``load`` is the fraction of a chunk a member occupies."""
    band_bytes = HASHES_PER_BAND * SIGNATURE_TYPE.itemsize
    banded = nodes.selectExpr(
        "node",
        f"greatest(n_shingles / {chunk_shingles}, 1 / {CHUNK_NODES}) AS load",
        "signature",
        f"explode(sequence(0, {num_bands - 1})) AS band",
    ).selectExpr(
        "node",
        "load",
        "band",
        f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    shared_buckets = aggregate(banded, ["bucket"], "count(*) AS size").filter(
        "size > 1"
    )
    total_size_expr = "sum(size) OVER (PARTITION BY node) AS company"
    return lookup_join(banded, shared_buckets, ["bucket"], "inner").selectExpr(
        "* EXCEPT (size)", total_size_expr
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _with_hub_leaders(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*",
        "node AS component",
        "node = hub AS leads",
        "1L AS lead_chunks",
        "ceil(bucket_load) AS other_chunks",
    )


def _with_minority_leaders(members: DataFrame) -> DataFrame:
    """Keep buckets whose non-hub members span multiple components, marking those outside the largest as leaders."""
    members = members.filter("node != hub")
    component_loads = aggregate(members, ["bucket", "component"], "sum(load) AS load")
    largest_expr = "max(struct(load, component)) AS largest"
    buckets = aggregate(
        component_loads,
        ["bucket"],
        "count(*) AS parts",
        "sum(load) AS total",
        largest_expr,
    ).filter("parts > 1")
    return lookup_join(members, buckets, ["bucket"], "inner").selectExpr(
        "*",
        "component != largest.component AS leads",
        "ceil(total - largest.load) AS lead_chunks",
        "ceil(largest.load) AS other_chunks",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its chunk, so each pair that includes a leader appears in one tile."""
    chunk_expr = "IF(leads, pmod(xxhash64(node), lead_chunks), lead_chunks + pmod(xxhash64(node), other_chunks)) AS chunk"
    paired_chunk_expr = (
        "explode(sequence(0, lead_chunks - 1 + IF(leads, other_chunks, 0))) AS facing"
    )
    return members.selectExpr(
        "bucket", "band", "node", "component", chunk_expr, paired_chunk_expr
    ).selectExpr(
        "* EXCEPT (facing)",
        "least(chunk, facing) AS low_chunk",
        "greatest(chunk, facing) AS high_chunk",
    )


def _find_verified_edges(
    tiles: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between components.

    A text is shuffled only to the tiles where at least one of its pairs passed pruning.
    """
    with_signatures = lookup_join(
        tiles, candidates.select("node", "signature"), ["node"]
    )
    schema_ddl = f"{', '.join(f'{name} bigint' for name in _TILE_KEYS)}, node bigint, component bigint, partners array<bigint>"
    pruned = map_small_groups(
        with_signatures,
        _TILE_KEYS,
        ["chunk", "node"],
        partial(_prune_candidate_pairs, resemblance),
        schema_ddl,
    )
    with_texts = lookup_join(
        pruned, candidates.selectExpr("node", "binary(text) AS text"), ["node"]
    )
    return map_small_groups(
        with_texts,
        _TILE_KEYS,
        ["node"],
        partial(_verify_candidate_pairs, resemblance),
        "a bigint, b bigint",
    )


def _prune_candidate_pairs(
    resemblance: SimilarityConfig, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[list]:
    """Yield the members of pairs that pass pruning. Each pair's left node lists the right node in ``partners``."""
    bands, components, chunks, low_chunks, high_chunks = (
        tiles[name].to_numpy()
        for name in ("band", "component", "chunk", "low_chunk", "high_chunk")
    )
    signatures = (
        flatten_bytes(tiles["signature"])[0]
        .view(SIGNATURE_TYPE)
        .reshape(len(tiles), -1)
    )

    # Pair each low-chunk row with the high-chunk rows that follow it. The low and high chunks may be the same.
    row_indices = np.arange(len(tiles))
    tile_ids = offsets_to_segment_ids(offsets)
    ends = offsets[1:][tile_ids]
    high_sizes = np.add.reduceat(chunks == high_chunks, offsets[:-1], dtype=np.int64)
    starts = np.maximum(ends - high_sizes[tile_ids], row_indices + 1)
    counts = np.where(chunks == low_chunks, ends - starts, 0)

    retained_pairs = []
    for batch in slice_by_size(counts, PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[batch], counts[batch])
        right = concat_ranges(starts[batch], counts[batch])
        is_cross_component = components[left] != components[right]
        left, right = resemblance.plausible(
            signatures, left[is_cross_component], right[is_cross_component]
        )
        is_first_band = (
            resemblance.first_shared_band(signatures, left, right) == bands[left]
        )
        retained_pairs.append((left[is_first_band], right[is_first_band]))

    left, right = map(np.concatenate, zip(*retained_pairs, strict=True))
    paired_rows = np.union1d(left, right)
    partner_offsets = np.append(np.searchsorted(left, paired_rows), len(left))
    partners = pa.ListArray.from_arrays(partner_offsets, tiles["node"].take(right))
    yield [
        *tiles.select([*_TILE_KEYS, "node", "component"]).take(paired_rows).columns,
        partners,
    ]


def _verify_candidate_pairs(
    resemblance: SimilarityConfig, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    rows = tiles.select(["node", "component", "partners", "text"]).to_pylist()
    edges = [
        edge
        for start, end in pairwise(offsets)
        for edge in _find_spanning_edges(resemblance, rows[start:end])
    ]
    yield np.array(edges, np.int64).reshape(-1, 2).T


def _find_spanning_edges(
    resemblance: SimilarityConfig, tile: list[dict]
) -> Iterator[tuple[int, int]]:
    """Verify a tile's pairs on their full shingle sets, using union-find to skip pairs that are already connected."""
    members = {member["node"]: member for member in tile}
    get_shingles = cache(lambda node: resemblance.shingles(members[node]["text"]))
    parents = {member["component"]: member["component"] for member in tile}

    def find_root(node: int) -> int:
        component = members[node]["component"]
        while parents[component] != component:
            parents[component] = component = parents[parents[component]]
        return component

    for node, member in members.items():
        for partner in member["partners"]:
            node_root = find_root(node)
            partner_root = find_root(partner)
            if node_root != partner_root and resemblance.holds_for(
                get_shingles(node), get_shingles(partner)
            ):
                parents[partner_root] = node_root
                yield node_root, partner_root
