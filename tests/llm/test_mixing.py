import math
from collections import Counter

import pytest

from tests.brute_force.data import group_by
from tests.helpers import create_df, get_query_plan, collect_rows
from wakeline.llm.mixing import MixtureConfig, mix_sources, plan_mix, weights_by_name

WEIGHTS = weights_by_name({"hot": 3, "small": 50, None: 2, "unwanted": -1})


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id % 20 = 0 THEN 'small' WHEN id % 20 = 1 THEN 'unwanted' WHEN id % 20 > 5 THEN 'hot' END"
    return spark.range(4000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id * id % 97)) AS text",
        f"{source_expr} AS source",
    )


@pytest.fixture(scope="module")
def plan(docs):
    return sorted(
        collect_rows(plan_mix(docs, MixtureConfig(WEIGHTS, total=0.9, max_epochs=3)))
    )


def test_each_source_is_within_one_document_of_target(plan):
    rows_by_source = group_by(plan, lambda row: row[1])
    for rows in rows_by_source.values():
        size, target = rows[0][3:5]
        assert abs(sum(row[2] * row[5] for row in rows) - target) < max(
            row[2] for row in rows
        )
        assert abs(sum(row[5] for row in rows) - len(rows) * target / size) < 1
        assert {row[5] for row in rows} <= {
            math.floor(target / size),
            math.ceil(target / size),
        }
    targets = {source: rows[0][4] for source, rows in rows_by_source.items()}
    assert sum(targets.values()) == pytest.approx(0.9 * sum(row[2] for row in plan))
    assert (targets["small"], targets["unwanted"]) == (
        3 * rows_by_source["small"][0][3],
        0,
    )
    assert targets["hot"] / targets[None] == pytest.approx(3 / 2)


def test_sampling_depends_on_seed_but_not_partitioning(docs, plan, sql_settings):
    sql_settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    same_seed_df, other_seed_df = (
        plan_mix(docs.repartition(3), MixtureConfig(WEIGHTS, 0.9, 3, seed))
        for seed in (0, 1)
    )
    assert (
        sorted(collect_rows(same_seed_df))
        == plan
        != sorted(collect_rows(other_seed_df))
    )


def test_repeats_rows_unchanged_without_python_udfs_when_all_sources_reach_max_epochs(
    spark,
):
    rows = [
        (1, "a b", "s", 9),
        (1, "a b", "s", 9),
        (None, "c", None, 9),
        (2, None, "s", None),
    ]
    docs = create_df(
        spark,
        [*rows, (3, "", "wordless", 9)],
        "doc_id bigint, text string, source string, copies int",
    )
    mixed_df = mix_sources(
        docs, MixtureConfig(weights_by_name({}, others=1), total=5, max_epochs=2)
    )
    assert Counter(collect_rows(mixed_df)) == Counter(rows * 2)
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )
