"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected within its edge partition, an aggregation
picks one representative per node, and the edges between representatives form the next, smaller
graph. Representatives are ranked by a reseeded hash each time, so the graph shrinks by a constant
factor for any topology, including long chains. No component is ever collected in one place.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.staging import stage_frame, stage_iteration

# Maximum number of Arrow batches of edges a task holds in memory at once.
_BATCHES_PER_CHUNK = 50


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Find the minimum-rank ``label`` reachable from each ``node`` within any single task."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            edges_pdf = pd.concat(chunk)
            endpoint_codes, nodes = pd.factorize(
                np.concatenate([edges_pdf["left"], edges_pdf["right"]])
            )
            ranks = np.empty(len(nodes), np.int64)
            ranks[endpoint_codes] = np.concatenate(
                [edges_pdf["left_rank"], edges_pdf["right_rank"]]
            )
            rank_order = np.argsort(ranks)
            left, right = np.split(np.argsort(rank_order)[endpoint_codes], 2)
            root = np.arange(len(nodes))
            while ((left_root := root[left]) != (right_root := root[right])).any():
                np.minimum.at(
                    root,
                    np.maximum(left_root, right_root),
                    np.minimum(left_root, right_root),
                )
                while (root[root] != root).any():
                    root = root[root]
            root_codes = rank_order[root]
            yield pd.DataFrame(
                {
                    "node": nodes[rank_order],
                    "rank": ranks[root_codes],
                    "label": nodes[root_codes],
                }
            )

    return (
        edges.withColumns(
            {f"{side}_rank": F.xxhash64(F.lit(seed), side) for side in edges.columns}
        )
        .mapInPandas(merge_locally, "node string, rank bigint, label string")
        .groupBy("node")
        .agg(F.expr("min(struct(rank, label)).label AS label"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_mapping = labels.toDF(column, "new_label")
    joined = df.join(label_mapping, column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("`left` != `right`")
        .selectExpr(
            "least(`left`, `right`) AS `left`", "greatest(`left`, `right`) AS `right`"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's representative node as ``label``.

    ``edges`` has the string columns ``left`` and ``right``.
    """
    contractions = []
    for iteration in count(1):
        edges, metrics = stage_iteration(
            iteration, _normalize_edges(edges), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        labels = stage_frame(_find_local_representatives(edges, seed=iteration))
        contractions.append(labels)
        edges = _relabel_nodes(_relabel_nodes(edges, "left", labels), "right", labels)

    # Propagate labels back from the smallest graph so that only the last join is large.
    final_labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for labels in reversed(contractions):
        final_labels = _relabel_nodes(labels, "label", final_labels)
    return final_labels
