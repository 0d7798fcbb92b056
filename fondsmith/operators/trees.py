"""Traverse parent chains of any depth by pointer jumping.

Each iteration extends every unfinished walk several times with the walk of the ancestor it has
reached, so the number of iterations is logarithmic in the depth. Only internal nodes are iterated
over; leaves, which make up most of a catalogue, are attached with a single join. The transitive
closure is never materialised.

A walk's state consists of ``end_id`` (the highest node reached), ``steps`` (the distance to it),
``next_id`` (the next node to visit, null once finished) and ``is_broken`` (it ended at a missing
parent). A walk that never finishes is on or below a cycle.
"""

from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.staging import stage_frame, stage_iteration

_HOPS_PER_ITERATION = 3
_INITIAL_WALK_EXPRS = (
    "parent_id AS next_id",
    "id AS end_id",
    "0L AS steps",
    "false AS is_broken",
)
_WALK_COLUMNS = ("next_id", "end_id", "steps", "is_broken")


def _extend_walks(walks: DataFrame, ancestor_walks: DataFrame) -> DataFrame:
    """Extend each unfinished walk with the ancestor walk that starts at its ``next_id``."""
    fields = [
        name for name in (*_WALK_COLUMNS, "trail") if name in ancestor_walks.columns
    ]
    lookup_df = ancestor_walks.selectExpr(
        "id AS ahead_id", f"struct({', '.join(fields)}) AS ahead"
    )
    # Finished walks use their own id as the join key to avoid skew on null.
    join_condition = F.expr("coalesce(next_id, id) = ahead_id AND next_id IS NOT NULL")
    update_exprs = {
        "next_id": "ahead.next_id",
        "end_id": "coalesce(ahead.end_id, end_id)",
        "steps": "steps + coalesce(ahead.steps + 1, 0)",
        "is_broken": "coalesce(ahead.is_broken, is_broken OR next_id IS NOT NULL)",
        "trail": "coalesce(concat(ahead.trail, trail), trail)",
    }
    return walks.join(lookup_df, join_condition, "left").selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in walks.columns)
    )


def _run_iteration(walks: DataFrame) -> DataFrame:
    """Run one iteration. ``landing_0``, ``landing_1``, ... are the ancestors where each hop began."""
    active_walks = walks.filter("next_id IS NOT NULL")
    for hop in range(_HOPS_PER_ITERATION):
        active_walks = _extend_walks(
            active_walks.selectExpr("*", f"next_id AS landing_{hop}"), walks
        )
    return active_walks.unionByName(
        walks.filter("next_id IS NULL"), allowMissingColumns=True
    )


def _walk_until_converged(
    walks: DataFrame, postprocess: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Iterate until only cycles remain; ``postprocess`` gets each iteration's result and hop length.

    Depths along a chain are consecutive. If no walk has ended near the current hop length, none
    will end beyond it, so a cycle is detected without traversing its full length.
    """
    walks, hop_length = stage_frame(walks), 1
    for iteration in count(1):
        walks, metrics = stage_iteration(
            iteration,
            postprocess(_run_iteration(walks), hop_length),
            unfinished=F.count("next_id"),
            longest=F.expr("coalesce(max(if(next_id IS NULL, steps, NULL)), -1)"),
        )
        hop_length *= _HOPS_PER_ITERATION + 1
        if not metrics["unfinished"] or metrics["longest"] < hop_length - 2:
            break
    return walks


def resolve_ancestry(nodes: DataFrame, trail: str | None = None) -> DataFrame:
    """Follow ``parent_id`` from every node towards its root.

    Adds ``status`` ('rooted', 'broken' or 'cyclic') and, for rooted nodes, ``top_id`` and
    ``depth``. If ``trail`` names a column, its values along the root-to-node path are added as the
    array ``trail``. To stop at the nearest node of some kind, set those nodes' ``parent_id`` to null.
    """
    initial_exprs = (
        [*_INITIAL_WALK_EXPRS, f"array({trail}) AS trail"]
        if trail
        else _INITIAL_WALK_EXPRS
    )
    parent_ids = nodes.selectExpr("parent_id AS id").distinct()
    internal_nodes = nodes.join(parent_ids, "id", "left_semi").selectExpr(
        "id", *initial_exprs
    )
    walks = _walk_until_converged(
        internal_nodes, lambda df, _: df.select(internal_nodes.columns)
    )
    is_rooted = "next_id IS NULL AND NOT is_broken"
    return _extend_walks(nodes.selectExpr("*", *initial_exprs), walks).selectExpr(
        *nodes.columns,
        f"if({is_rooted}, 'rooted', if(is_broken, 'broken', 'cyclic')) AS status",
        f"if({is_rooted}, end_id, NULL) AS top_id",
        f"if({is_rooted}, int(steps), NULL) AS depth",
        *([f"if({is_rooted}, trail, NULL) AS trail"] if trail else []),
    )


def aggregate_descendants(
    nodes: DataFrame, measures: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Aggregate columns over the descendants of each rooted internal node.

    ``measures`` maps a column to an aggregate that can be reapplied to its partial results, such as
    sum, min or max. The result has ``id``, the measures and ``height``, the longest path to a leaf.

    Invariant: a node's measures cover its descendants down to the current hop length. Propagating
    them to ancestors at integer multiples of that length covers each deeper level exactly once.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    child_aggs = nodes.groupBy(F.col("parent_id").alias("id")).agg(*agg_exprs)
    internal_nodes = nodes.selectExpr("id", *_INITIAL_WALK_EXPRS, "1L AS height").join(
        child_aggs, "id"
    )
    target_ids = ", ".join(
        ["id", *(f"landing_{hop}" for hop in range(_HOPS_PER_ITERATION))]
    )

    def propagate_to_ancestors(walks: DataFrame, hop_length: int) -> DataFrame:
        walk_state = (
            F.expr(f"max({name}) FILTER (WHERE hops = 0) AS {name}")
            for name in _WALK_COLUMNS
        )
        return (
            walks.selectExpr(
                "*", f"posexplode(array({target_ids})) AS (hops, receiver)"
            )
            .filter("receiver IS NOT NULL")
            .groupBy(F.col("receiver").alias("id"))
            .agg(
                *walk_state,
                F.expr(f"max(height + hops * {hop_length}L) AS height"),
                *agg_exprs,
            )
            .filter("end_id IS NOT NULL")
        )

    rooted_nodes = _walk_until_converged(internal_nodes, propagate_to_ancestors).filter(
        "next_id IS NULL AND NOT is_broken"
    )
    return rooted_nodes.selectExpr("id", *measures, "int(height) AS height")
