"""Connected components by graph contraction (based on Bögeholz, Brand and Todor, 2020).

Each iteration maps every vertex to the minimum-rank vertex among itself and its neighbours, then rewrites
the edges between those representatives. A fully contracted component has no edges left and drops out.
High-degree vertices do not cause skew, since the minimum is pre-aggregated before the shuffle.

Ranking by id contracts stars and dense clusters, which are typical of duplicates, in one or two iterations.
Remaining chains are ranked by hash, which shrinks any graph by a constant factor per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.joins import Lookup, join_lookup
from reelworks.scratch import materialize_and_count

PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges (``a``, ``b``) with a ``component``.

    The label is one of the component's vertices. Vertices are 64-bit integers; self-loops are ignored.
    """
    contractions = []
    edges, edge_count = materialize_and_count(_deduplicate_edges(edges))
    while edge_count:
        representatives = _stored(_choose_representatives(edges, len(contractions)))
        contractions.append(representatives)
        edges, edge_count = materialize_and_count(
            _deduplicate_edges(
                _relabel(_relabel(edges, "a", representatives), "b", representatives)
            )
        )
    if not contractions:
        return edges.toDF("vertex", "component")
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = _stored(_relabel(representatives.rows, "component", labels))
    return labels.rows


def _stored(labels: DataFrame) -> Lookup:
    return Lookup.counted(*materialize_and_count(labels))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(vertex_col: str) -> Column:
        # Periodically rank by id again to contract the stars left by hash-ranked iterations.
        rank_by_id = iteration < PASSES_BY_ID or iteration % 3 == 2
        return (
            F.col(vertex_col)
            if rank_by_id
            else F.xxhash64(F.lit(iteration), vertex_col)
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("vertex"),
        F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(rank("a"), rank("b")).alias("rank"),
    )
    return candidates.groupBy("vertex").agg(
        F.min_by("offer", "rank").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: Lookup) -> DataFrame:
    joined = join_lookup(
        df,
        Lookup(labels.rows.toDF(column, "_label"), labels.is_small),
        [column],
        "left",
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
