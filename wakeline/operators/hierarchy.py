"""Parent-child hierarchies in replicated tables."""

from pyspark.sql import DataFrame

from wakeline.functions.quoting import sql_literal
from wakeline.operators.replay import get_current_rows
from wakeline.plans.graphs import walk_to_roots


def flatten_hierarchy(changes: DataFrame, parent_field: str) -> DataFrame:
    """Compute the root, depth and path of each current row in one table.

    Rows with a missing ancestor are marked ``orphaned``. Rows in a cycle and their descendants are marked ``cyclic``.
    """
    nodes = get_current_rows(changes, f"after[{sql_literal(parent_field)}] AS parent")
    return walk_to_roots(nodes.selectExpr("key_text AS node", "parent")).selectExpr(
        "node AS key_text",
        "status",
        "path[0] AS root_key",
        "array_size(path) - 1 AS depth",
        "array_join(path, '/') AS key_path",
    )
