"""Edge-case and stress tests for the shared DataFrame operators."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fondsmith.functions.json_values import JSON_OBJECT_TYPE
from fondsmith.operators import narrowing
from fondsmith.operators.components import connected_components
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.operators.skew import skew_join
from fondsmith.operators.trees import resolve_ancestry, aggregate_descendants
from fondsmith.session import using
from tests.support.tables import assert_rows, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Synthetic malformed inputs that at least one of Spark's JSON parsers accepts.
MALFORMED_JSON_OBJECTS = [
    *(
        '{"a":1},null],"end_reached":true} junk',
        '{"a":1},null],"seal":0} junk',
        "{1e999:1}",
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},"b":2',
    ),
    *(
        '{"a":1},null]}',
        '{"a":1}],"b":[{}',
        "{'a':1}",
        '{"b":NaN}',
        '{"a":01}',
        '{"b":"\t"}',
    ),
    *(
        '{"a":1,}',
        '{"a":1',
        '{"a":x,"b":1}',
        '{"b":"\\q"}',
        '[{"a":1}]',
        '""',
        "null",
        "7",
        "",
        None,
    ),
]


@pytest.mark.parametrize("schema", [JSON_OBJECT_TYPE, "struct<a: int>"])
def test_only_well_formed_json_objects_are_parsed(spark, schema):
    valid_objects = ["{}", ' {"a" : 1}\r\n', '{"b":"]}","error":1,"end_reached":false}']
    df = spark.createDataFrame(
        zip([*valid_objects, *MALFORMED_JSON_OBJECTS]), "text string"
    )
    parsed_df = with_parsed_json(df, "text", "parsed", schema)
    assert_rows(
        parsed_df.filter("parsed IS NOT NULL").select("text"), zip(valid_objects)
    )


def test_row_number_across_partitions_matches_window_function(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 37) AS `group`",
        "nullif(pmod(hash(id), 9), 0) AS rank",
    )
    expected = F.row_number().over(Window.partitionBy("group").orderBy("rank", "id"))
    with using(spark, NO_COALESCE_CONF):
        result = with_row_number(df, "number", within=["group"], order=["rank", "id"])
    assert_rows(result, collect_tuples(df.withColumn("number", expected)))


def test_skew_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "string(id div 8000) AS key")
    lookup_df = spark.range(3).selectExpr("string(id) AS key", "id + 10 AS value")
    joined_df = skew_join(skewed_df, lookup_df, "key", ["id"]).filter("value = 10")
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4000


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_key_filters_are_exact_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(narrowing, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(20_000).selectExpr("string(id) AS uri", "id")
    keys = spark.range(-5, 1000).selectExpr("nullif(string(id), '-1') AS uri")

    assert_rows(narrowing.filter_by_keys(df, keys).select("id"), zip(range(1000)))
    assert_rows(narrowing.exclude_keys(df, keys).select("id"), zip(range(1000, 20_000)))


@pytest.mark.parametrize("length", [4, 5, 6, 16, 17, 18, 1100])
def test_ancestry_distinguishes_broken_chains_from_cycles_at_any_length(spark, length):
    chain = spark.range(length).selectExpr("id", "id - 1 AS parent_id")
    cycle = spark.range(3000).selectExpr("id + 5000", "(id + 1) % 3000 + 5000")
    status_counts = resolve_ancestry(chain.union(cycle)).groupBy("status").count()
    assert_rows(status_counts, [("broken", length), ("cyclic", 3000)])


def test_resolves_ancestry_and_aggregates_descendants_in_deep_hierarchy(spark):
    chain = spark.range(300).selectExpr(
        "id", "nullif(id - 1, -1) AS parent_id", "1L AS below"
    )
    assert_rows(
        resolve_ancestry(chain).select("id", "top_id", "depth"),
        ((n, 0, n) for n in range(300)),
    )
    assert_rows(
        aggregate_descendants(chain, {"below": F.sum}),
        ((n, 299 - n, 299 - n) for n in range(299)),
    )


def test_plan_size_estimates_stay_bounded_across_iterations(spark, capsys):
    chain = spark.range(20_000).selectExpr("id", "nullif(id - 1, -1) AS parent_id")
    resolve_ancestry(chain).explain("cost")
    exponents = re.findall(r"sizeInBytes=[0-9.]+E\+([0-9]+)", capsys.readouterr().out)
    assert max(map(int, exponents), default=0) < 10_000


def test_connected_components_across_partitions(spark):
    vertices = [str(n) for n in random.Random(3).sample(range(10**6), 1500)]
    chain, star = vertices[:1000], vertices[1000:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], vertex) for vertex in star),
        ("a", "a"),
    ]
    with using(spark, NO_COALESCE_CONF):
        labels = dict(
            collect_tuples(
                connected_components(spark.createDataFrame(edges, ["left", "right"]))
            )
        )
    assert labels.keys() == set(vertices)
    for component in (chain, star):
        (label,) = {labels[vertex] for vertex in component}
        assert label in component
