"""Clique detection for large groups of near-duplicate sets, without pairwise comparison.

A hot cell's *core* consists of the tokens present in most of its sets. If two sets overlap a core
of weight c by weights a and b, their intersection weighs at least a + b - c. So if 2a - c meets the
similarity threshold for two sets of the first one's size, and likewise for b, the two are linked.
Such sets form a clique: its links are counted arithmetically, and the prefix trees only need to
handle pairs involving a set outside the clique.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrepot.scaling.keyed import MaterializedTable
from entrepot.storage.workspace import materialize_to_parquet


def find_cliques(
    profiles: DataFrame, hot_cells: MaterializedTable, threshold: Fraction
) -> DataFrame:
    """Return ``profile``, ``clique`` and ``documents`` for each profile that belongs to a clique.

    ``hot_cells`` gives each hot ``cell``'s ``load``. A profile is tested in its highest-load cell.
    """
    profile_cells = profiles.select(
        "profile", F.explode(F.array_distinct("cells")).alias("cell")
    )
    hottest_cell = F.max(F.struct("load", "cell"))["cell"].alias("clique")
    assignments = materialize_to_parquet(
        hot_cells.join_to(profile_cells, ["cell"]).groupBy("profile").agg(hottest_cell)
    )
    member_columns = ["profile", "clique", "documents", "size"]
    profile_tokens = profiles.join(assignments, "profile").select(
        *member_columns,
        F.inline(F.arrays_zip("tokens", "weights")).alias("token", "weight")
    )
    token_counts = profile_tokens.groupBy("clique", "token", "weight").agg(
        F.count("*").alias("holders")
    )
    core = MaterializedTable(
        MaterializedTable(assignments.groupBy("clique").count())
        .join_to(token_counts, ["clique"])
        .filter("2 * holders > count")
        .select("clique", "token", "weight")
    )
    core_weights = MaterializedTable(
        core.rows.groupBy("clique").agg(F.sum("weight").alias("core"))
    )
    tokens_in_core = core.join_to(profile_tokens, core.rows.columns)
    core_overlaps = tokens_in_core.groupBy(member_columns).agg(
        F.sum("weight").alias("held")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    meets_threshold = (2 * F.col("held") - F.col("core")) * (
        numerator + denominator
    ) >= 2 * numerator * F.col("size")
    members = core_weights.join_to(core_overlaps, ["clique"]).filter(meets_threshold)
    return materialize_to_parquet(members.select("profile", "clique", "documents"))


def links_within(cliques: DataFrame) -> DataFrame:
    """Return each profile's link count and root.

    ``links`` counts the documents of the clique's other profiles; ``root`` is its minimum profile.
    """
    clique_stats = cliques.groupBy("clique").agg(F.sum("documents"), F.min("profile"))
    return (
        MaterializedTable(clique_stats.toDF("clique", "total", "root"))
        .join_to(cliques, ["clique"])
        .selectExpr(
            "profile", "total - documents AS links", "true AS links_itself", "root"
        )
    )
