"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from ridecast.llm.frames import MaterializedTable, attach, materialize_with_stats


class ConnectedComponents:
    """Incremental connected components over integer node ids, each labelled with its smallest id.

    In each iteration, every node hooks onto its smallest neighbour, the resulting trees are flattened by pointer
    doubling, and each tree is contracted to its root. The number of nodes with edges at least halves every
    two iterations. To avoid skew, a high-degree node's edges only go through aggregations and salted joins, so they
    are never concentrated in one task.
    """

    def __init__(self) -> None:
        self._labels: MaterializedTable | None = None

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the component id of each row's node."""
        return (
            _relabel_with_roots(df, node_col, output_col, self._labels)
            if self._labels
            else df.withColumn(output_col, col(node_col))
        )

    def connect(self, edges: DataFrame) -> None:
        """Add edges, given as two columns of node ids."""
        active_edges = _contract_edges(edges.toDF("low", "high"), None)
        if self._labels and active_edges.count:
            active_edges = _contract_edges(active_edges.rows, self._labels)
        while active_edges.count:
            roots = _compress_paths(
                active_edges.rows.groupBy(col("high").alias("node")).agg(
                    F.min("low").alias("root")
                )
            )
            if self._labels:
                self._labels = materialize_with_stats(
                    _relabel_with_roots(
                        self._labels.rows, "root", "root", roots
                    ).unionByName(roots.rows)
                )
            else:
                self._labels = roots
            active_edges = _contract_edges(active_edges.rows, roots)


def _relabel_with_roots(
    df: DataFrame,
    node_col: str,
    output_col: str,
    roots: MaterializedTable,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        attach(df, lookup, [node_col], sample_from=sample_from)
        .withColumn(output_col, coalesce("_root", node_col))
        .drop("_root")
    )


def _contract_edges(
    edges: DataFrame, roots: MaterializedTable | None
) -> MaterializedTable:
    """Replace edge endpoints with their roots, then drop self-loops and duplicate edges."""
    relabelled_edges = edges
    for endpoint in ("low", "high") if roots else ():
        relabelled_edges = _relabel_with_roots(
            relabelled_edges, endpoint, endpoint, roots, edges
        )
    canonical_edges = relabelled_edges.selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    return materialize_with_stats(canonical_edges.filter("low < high").distinct())


def _compress_paths(parents: DataFrame) -> MaterializedTable:
    """Resolve every non-root node in a forest to its root by pointer doubling."""
    pointers = materialize_with_stats(parents)
    while True:
        next_pointers = _relabel_with_roots(
            pointers.rows, "root", "next_root", pointers
        )
        pointers = materialize_with_stats(
            next_pointers, moved=count_if(col("next_root") != col("root"))
        )
        pointers = pointers.select("node", col("next_root").alias("root"))
        if not pointers.totals["moved"]:
            return pointers
