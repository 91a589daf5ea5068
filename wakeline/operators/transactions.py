"""Reconstruct source transactions from their changes."""

from pyspark.sql import DataFrame

from wakeline.operators.envelopes import (
    ENVELOPE,
    SOURCE_ROW_KEYS,
    edits,
    filter_keyed_changes,
)
from wakeline.plans.graphs import connected_components
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import materialize

_TRANSACTION_ID = f"{ENVELOPE.string('transaction', 'id')} AS transaction_id"


def summarize_transactions(changes: DataFrame) -> DataFrame:
    """Return one row per transaction. ``missing_count`` counts the sequence numbers missing from its changes."""
    numbered = changes.selectExpr(
        "*",
        _TRANSACTION_ID,
        f"{ENVELOPE.integer('transaction', 'total_order')} AS step",
    )
    txn_edits = edits(numbered, "transaction_id", "step", "commit_ms").filter(
        "transaction_id IS NOT NULL"
    )
    valid_step = "IF(step >= 1, step, NULL)"
    return aggregate(
        txn_edits,
        ["transaction_id"],
        "count_if(op = 'c') AS insert_count",
        "count_if(op = 'u') AS update_count",
        "count_if(op = 'd') AS delete_count",
        "array_join(sort_array(collect_set(concat(db_name, '.', table_name))), ',') AS table_names",
        "min(commit_ms) AS commit_ms",
        f"coalesce(max({valid_step}), 0) - count(DISTINCT {valid_step}) AS missing_count",
    )


def replay_groups(changes: DataFrame) -> DataFrame:
    """Split the edits into groups that share no source row or transaction and can be replayed independently.

    Source rows are the graph's nodes. Each transaction links its rows to its minimum node, the anchor, so the graph
    has one edge per row of a transaction rather than one per pair, and none for the many single-row transactions.
    """
    row_edits = edits(
        filter_keyed_changes(changes).selectExpr("*", _TRANSACTION_ID), "transaction_id"
    )
    node_expr = f"to_json(array({', '.join(SOURCE_ROW_KEYS)})) AS node"
    node_edits = materialize(
        row_edits.selectExpr(node_expr, "transaction_id", "record_no")
    )
    txn_edits = node_edits.filter("transaction_id IS NOT NULL")
    anchors = materialize(
        aggregate(
            txn_edits,
            ["transaction_id"],
            "min(node) AS anchor",
            "min(node) != max(node) AS links_rows",
        )
    )
    edges = lookup_join(
        txn_edits, anchors.filter("links_rows"), ["transaction_id"], "inner"
    )
    components = connected_components(edges.selectExpr("node AS a", "anchor AS b"))

    # Count each transaction once by adding a row with a null record_no at its anchor node.
    entries = node_edits.select("node", "record_no").unionByName(
        anchors.selectExpr("anchor AS node"), allowMissingColumns=True
    )
    node_stats = aggregate(
        entries,
        ["node"],
        "min(record_no) AS record_no",
        "count(record_no) AS edit_count",
        "count_if(record_no IS NULL) AS transaction_count",
    )
    return aggregate(
        lookup_join(node_stats, components, ["node"]),
        ["coalesce(component, node) AS component"],
        "min(record_no) AS group_no",
        "sum(edit_count) AS edit_count",
        "count(*) AS row_count",
        "sum(transaction_count) AS transaction_count",
    ).drop("component")
