"""Distributed connected components of an edge list, using hooking and contraction without collecting the graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from hearthmark.operators.skew import broadcast_if_small
from hearthmark.session import materialize


@dataclass(frozen=True)
class Components:
    """``roots`` maps each non-root ``node`` to its ``root``, the smallest node in its connected component."""

    roots: DataFrame

    @classmethod
    def of_no_links(cls, spark: SparkSession) -> "Components":
        return cls(spark.sql("SELECT 0L AS node, 0L AS root WHERE false"))

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the component root of the node in ``node_col``."""
        roots = self.roots.selectExpr("node AS _node", "root AS _root")
        joined = df.join(roots, col(node_col) == col("_node"), "left")
        return joined.withColumn(output_col, coalesce("_root", node_col)).drop(
            "_node", "_root"
        )

    def with_links(self, edges: DataFrame) -> "Components":
        """Merge the components connected by ``edges``, which has columns ``first`` and ``second``.

        In each round every component hooks onto its smallest neighbour and the edges are contracted. This at least
        halves the number of components every two rounds.
        """
        merged = self
        while True:
            crossing = merged.label(
                merged.label(edges, "first", "first"), "second", "second"
            ).where("first != second")
            edges = materialize(
                crossing.selectExpr(
                    "least(first, second) AS first", "greatest(first, second) AS second"
                )
            )
            if not edges.count():
                return merged
            hooks = _compress_paths(
                edges.groupBy(col("second").alias("node")).agg(
                    F.min("first").alias("root")
                )
            )
            roots = (
                hooks.label(merged.roots, "root", "root")
                .unionByName(hooks.roots)
                .repartition("node")
            )
            merged = Components(broadcast_if_small(materialize(roots)))


def _compress_paths(forest: DataFrame) -> Components:
    """Point every node at its tree's root using pointer jumping, which doubles the distance covered each iteration."""
    pointers = materialize(forest)
    while True:
        current = Components(broadcast_if_small(pointers))
        with_grandparents = current.label(pointers, "root", "above")
        if not with_grandparents.where("above != root").count():
            return current
        pointers = materialize(with_grandparents.selectExpr("node", "above AS root"))
