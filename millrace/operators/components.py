"""Connected components by iterative graph contraction, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.plans.joins import lookup_join
from millrace.storage import Stored, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` (columns `a` and `b`) with a `label`, its component's representative node.

    Nodes can be of any orderable type. Self-loops and edges with a null endpoint are ignored. Each iteration
    merges every node into the minimum of itself and its neighbours under some ordering. A new random ordering
    shrinks the graph by a constant factor regardless of diameter, so the number of iterations is logarithmic
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each ordering is used twice,
    which fully contracts a star graph of any size. The first is the nodes' natural ordering.
    """
    remaining_edges = _normalize_edges(edges)
    contractions: list[Stored] = []
    while remaining_edges.count:
        contractions.append(
            materialize_with_metrics(
                _choose_neighbours(remaining_edges.rows, seed=len(contractions) // 2)
            )
        )
        remaining_edges = _normalize_edges(
            relabel(
                relabel(remaining_edges.rows, "a", contractions[-1]),
                "b",
                contractions[-1],
            )
        )
    labels = (
        contractions.pop()
        if contractions
        else remaining_edges.rows.toDF("node", "label")
    )
    for contraction in reversed(contractions):
        labels = relabel(contraction.rows, "label", labels).select("node", "label")
    return labels.rows if isinstance(labels, Stored) else labels


def relabel(df: DataFrame, column: str, labels: DataFrame | Stored) -> DataFrame:
    """Replace the nodes in `column` with their labels. Nodes missing from `labels` are left unchanged."""
    stored_labels = (
        labels if isinstance(labels, Stored) else materialize_with_metrics(labels)
    )
    label_lookup = stored_labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _normalize_edges(edges: DataFrame) -> Stored:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metrics(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct()
    )


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("label")
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("label", sort_key("label")).alias("label")
    )
