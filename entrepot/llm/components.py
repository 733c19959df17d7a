"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.scaling.keyed import MaterializedTable
from entrepot.storage.workspace import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its component's representative ``root``.

    Each iteration draws a new random ordering and merges every node into the minimum of itself and
    its neighbours. This removes a constant fraction of the nodes, so even a path graph converges in
    O(log n) iterations. Joins are salted for high-degree nodes.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        # Typical inputs are star graphs centred on their smallest node; these contract in one pass.
        sort_key = (
            F.struct(F.xxhash64("other", F.lit(len(mappings))), "other")
            if mappings
            else "other"
        )
        roots = neighbours.groupBy("node").agg(
            F.min_by("other", sort_key).alias("root")
        )
        mappings.append(MaterializedTable(roots))
        contracted = _relabel_with_roots(
            _relabel_with_roots(edges, "a", mappings[-1]), "b", mappings[-1]
        ).filter("a != b")
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = materialize_to_parquet(contracted.select(*endpoints).distinct())
    final_roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = _relabel_with_roots(
            mapping.rows.toDF("start", "end"), "end", final_roots
        )
        final_roots = MaterializedTable(resolved.toDF("node", "root"))
    return final_roots.rows


def _relabel_with_roots(
    df: DataFrame, column: str, roots: MaterializedTable
) -> DataFrame:
    joined = roots.join_to(df.withColumn("node", F.col(column)), ["node"], "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)
