"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

Words are ASCII-lowercased, and each document is represented by its set of distinct shingles. A
document shorter than the shingle width has a single shingle containing all its words. A document
with no words has an empty set and never matches another document.

1. :mod:`~entrepot.llm.shingles` applies a global ordering to the sets and assigns each to the cells
   (blocking keys) where it may find a match. Sets that differ only in shingles unique to them share
   a *profile* and are processed as one record.
2. The profiles in each cell are joined using a :class:`~entrepot.llm.prefix_tree.PrefixTree`, with
   skewed cells split into several tiles. A pair is counted only in the cell of its first common
   token. Two kinds of group skip internal comparisons: :mod:`~entrepot.llm.cliques`, and sets that
   can only be the larger side of a pair in that cell, such as pages that share only a template.
3. Each tile returns link counts and a spanning forest instead of pairs, and the forests are merged.

Shingles and sets are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.llm.cliques import find_cliques, links_within
from entrepot.llm.components import connected_components
from entrepot.llm.exchange import SHARD_TEXT_BYTES
from entrepot.llm.prefix_tree import PrefixTree, WeightedSets
from entrepot.llm.shingles import build_ordered_sets, with_set_keys
from entrepot.llm.spans import counts_to_offsets, positions_in_groups
from entrepot.llm.tiles import replicate_to_tiles
from entrepot.scaling.keyed import MaterializedTable
from entrepot.storage.workspace import releasing_shuffles, materialize_to_parquet

# Fixed cost that each profile adds to a tile on top of its token count, measured in tokens.
PROFILE_OVERHEAD = 250

NO_CLIQUE = 0
TILE_LINKS_SCHEMA = "profile long, links long, links_itself boolean, root long"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    The other settings control partitioning and never affect the result: the text bytes per shard,
    the set count at which a shingle's postings are salted, and the tokens per slice of a cell.
    """

    width: int = 5
    threshold: float = 0.75
    shard_text_bytes: int = SHARD_TEXT_BYTES
    hot_sets: int = 200_000
    slice_tokens: int = 400_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest non-null id in the row's connected component, including
        its own. ``n_links`` counts the other rows that meet the threshold, including duplicates.
        """
        classified_df = self._classified(docs)
        return classified_df.select(
            "doc_id", "n_shingles", "first.doc_id", "n_links"
        ).toDF("doc_id", "n_shingles", "component_id", "n_links")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id (nulls last) from each component, unchanged.

        All rows without words are retained. Ids need not be unique.
        """
        key_columns = ["doc_id", "text_hash"]
        is_first = F.struct(*key_columns).eqNullSafe(
            F.col("first").dropFields("unnamed")
        )
        duplicate_keys = MaterializedTable(
            self._classified(docs)
            .filter("n_links > 0")
            .groupBy(*key_columns, is_first.alias("is_first"))
            .count()
            .filter("NOT is_first OR count > 1")
        )
        keyed_df = docs.select(F.struct("*"), "doc_id", F.xxhash64("text")).toDF(
            "row", *key_columns
        )
        deduplicated_df = duplicate_keys.join_to(keyed_df, key_columns, "left_anti")
        repeated_first_keys = MaterializedTable(duplicate_keys.rows.filter("is_first"))
        if not repeated_first_keys.is_empty:
            repeated_first_df = repeated_first_keys.join_to(
                keyed_df, key_columns, "left_semi"
            )
            deduplicated_df = deduplicated_df.union(
                repeated_first_df.dropDuplicates(key_columns)
            )
        return deduplicated_df.select("row.*")

    def _classified(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``n_links`` and the id and text hash of its component's ``first`` row."""
        keyed_df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        keyed_df = materialize_to_parquet(
            with_set_keys(keyed_df, self.width).drop("text")
        )
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        sets_df = materialize_to_parquet(
            keyed_df.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.count("*").alias("copies"), F.min(sort_key).alias("first"))
        )
        linked_df = materialize_to_parquet(
            sets_df.join(self._links_between(docs, sets_df), "set_key", "left")
            .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
            .filter("n_links > 0")
            .select(
                "set_key",
                "n_links",
                "first",
                F.coalesce("root", "set_key").alias("root"),
            )
        )
        representatives = MaterializedTable(
            linked_df.groupBy("root").agg(F.min("first").alias("first"))
        )
        return (
            MaterializedTable(
                representatives.join_to(linked_df.drop("first"), ["root"])
            )
            .join_to(keyed_df, ["set_key"], "left")
            .withColumn("first", F.coalesce("first", sort_key))
            .fillna(0, "n_links")
        )

    def _links_between(self, docs: DataFrame, sets_df: DataFrame) -> DataFrame:
        """For each set that matches other sets, return their document count and the component root."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        ordered_df = build_ordered_sets(
            docs, self.width, threshold, self.shard_text_bytes, self.hot_sets
        )
        with releasing_shuffles(docs.sparkSession):
            candidates_df = materialize_to_parquet(
                ordered_df.join(
                    sets_df.select("set_key", "copies"), "set_key"
                ).withColumn("profile", F.xxhash64("size", "tokens"))
            )
        first_value_aggs = [
            F.first(name).alias(name) for name in ordered_df.drop("set_key").columns
        ]
        profiles_df = materialize_to_parquet(
            candidates_df.groupBy("profile").agg(
                F.sum("copies").alias("documents"), *first_value_aggs
            )
        )
        links_df = materialize_to_parquet(self._join_cells(profiles_df, threshold))
        roots_df = connected_components(
            links_df.filter("profile != root").select("profile", "root").toDF("a", "b")
        )
        totals_df = (
            links_df.groupBy("profile")
            .agg(
                F.sum("links").alias("links"),
                F.bool_or("links_itself").alias("links_itself"),
            )
            .join(profiles_df.select("profile", "documents"), "profile")
            .join(roots_df.toDF("profile", "root"), "profile", "left")
        )
        same_profile_links = F.when(
            F.col("links_itself"), F.col("documents") - F.col("copies")
        ).otherwise(0)
        return (
            MaterializedTable(totals_df)
            .join_to(candidates_df.select("set_key", "profile", "copies"), ["profile"])
            .select(
                "set_key",
                F.col("links") + same_profile_links,
                F.coalesce("root", "profile"),
            )
            .toDF("set_key", "links", "root")
        )

    def _join_cells(self, profiles_df: DataFrame, threshold: Fraction) -> DataFrame:
        cell = F.explode(F.array_distinct("cells"))
        load = F.size("tokens") + PROFILE_OVERHEAD

        def join_in_tiles(
            members_df: DataFrame, in_skip_group: Column | None = None
        ) -> DataFrame:
            tiles_df = replicate_to_tiles(
                members_df, ["cell"], "profile", load, self.slice_tokens, in_skip_group
            )
            tile_groups = tiles_df.groupBy("cell", "low", "high")
            return tile_groups.applyInArrow(
                lambda tile: _join_tile(tile, threshold), TILE_LINKS_SCHEMA
            )

        members_df = profiles_df.withColumn("cell", cell)
        cell_loads_df = members_df.groupBy("cell").agg(F.sum(load).alias("load"))
        skewed_cells = MaterializedTable(
            cell_loads_df.filter(F.col("load") > self.slice_tokens)
        )
        if skewed_cells.is_empty:
            return join_in_tiles(
                members_df.withColumn("clique", F.lit(None).cast("long"))
            )

        cliques_df = find_cliques(profiles_df, skewed_cells, threshold)
        labelled_df = materialize_to_parquet(
            profiles_df.join(cliques_df.drop("documents"), "profile", "left")
        )
        is_larger_side_only = F.expr("array_position(cells, cell) > short_prefix")
        skip_group_id = F.coalesce("clique", F.when(is_larger_side_only, NO_CLIQUE))
        members_df = labelled_df.withColumn("cell", cell).withColumn(
            "crowd", skip_group_id
        )
        group_sizes_df = (
            members_df.dropna(subset="crowd")
            .groupBy("cell", "crowd")
            .count()
            .filter("count > 1")
        )
        largest_groups = MaterializedTable(
            group_sizes_df.groupBy("cell").agg(F.max_by("crowd", "count").alias("main"))
        )
        in_largest_group = F.coalesce(F.col("crowd") == F.col("main"), F.lit(False))
        tile_links_df = join_in_tiles(
            largest_groups.join_to(members_df, ["cell"], "left"),
            in_skip_group=in_largest_group,
        )
        return tile_links_df.union(links_within(cliques_df))


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Join the profiles in a tile's low and high slices, or self-join if the slices are the same."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    tile = tile if low == high else tile.sort_by("slice")
    slices, profiles, doc_counts = (
        tile[c].to_numpy() for c in ("slice", "profile", "documents")
    )
    sets, owned_mask = _encode_tile_sets(tile, cell)
    tree = PrefixTree(sets, np.flatnonzero(slices == high).tolist())

    link_counts = np.zeros(len(tile), np.int64)
    has_self_link = np.zeros(len(tile), bool)
    roots = profiles.copy()
    cliques = tile["clique"].fill_null(NO_CLIQUE).to_numpy()
    for probe, matches in tree.links(
        np.flatnonzero(slices == low), threshold, owned_mask
    ):
        has_self_link[probe] |= matches[-1] == probe
        in_same_clique = (cliques[matches] == cliques[probe]) & (
            cliques[probe] != NO_CLIQUE
        )
        matches = matches[(matches != probe) & ~in_same_clique]
        link_counts[probe] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    columns = {
        "profile": profiles,
        "links": link_counts,
        "links_itself": has_self_link,
        "root": roots,
    }
    is_linked = has_self_link | (link_counts > 0)
    return pa.table({name: column[is_linked] for name, column in columns.items()})


def _encode_tile_sets(tile: pa.Table, cell: int) -> tuple[WeightedSets, np.ndarray]:
    """Return the tile's sets with tokens indexed in global order, and a mask of the cell's tokens."""
    tokens, weights, cells = (
        pc.list_flatten(tile[name]).to_numpy()
        for name in ("tokens", "weights", "cells")
    )
    lengths, prefix_lengths = (
        pc.list_value_length(tile[c]).to_numpy() for c in ("tokens", "cells")
    )
    _, first_indices, token_ids = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    offsets = counts_to_offsets(lengths)
    prefix_indices = np.repeat(offsets[:-1], prefix_lengths) + positions_in_groups(
        prefix_lengths
    )
    owned_mask = np.zeros(len(first_indices), bool)
    owned_mask[token_ids[prefix_indices[cells == cell]]] = True
    return (
        WeightedSets(
            token_ids, offsets, weights[first_indices], tile["size"].to_numpy()
        ),
        owned_mask,
    )
