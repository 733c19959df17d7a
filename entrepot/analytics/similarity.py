"""Pairwise similarity of exporters by their products, and of products by their exporters."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrepot.analytics.specialisation import with_rca, with_export_shares
from entrepot.functions.codes import heading
from entrepot.operators.selections import filter_positive_product_flows, sum_value_by
from entrepot.scaling.tiles import Tile, compute_block_count, map_tiles
from entrepot.storage.workspace import checkpoint_df

# These sizes limit a tile's matrices to a few megabytes.
EXPORTERS_PER_BLOCK = 256
PRODUCTS_PER_SLICE = 2048
HEADINGS_PER_BLOCK = 512


def export_similarity(
    flows: DataFrame,
    exporters_per_block: int = EXPORTERS_PER_BLOCK,
    products_per_slice: int = PRODUCTS_PER_SLICE,
) -> DataFrame:
    """Compute the yearly Finger-Kreinin index for each exporter pair with a product in common.

    The index is the sum over products of the smaller of the two export shares.
    """
    baskets = sum_value_by(filter_positive_product_flows(flows), "t", "i", "k")
    shares = with_export_shares(baskets, within=["t"]).select("t", "i", "k", "share")
    entries = checkpoint_df(shares.toDF("t", "row", "column", "weight"))
    num_exporters, num_products = entries.agg(
        *map(F.approx_count_distinct, ("row", "column"))
    ).first()
    product_slice = F.pmod(
        F.xxhash64("column"), compute_block_count(num_products, products_per_slice)
    )
    partial_sums = map_tiles(
        entries.withColumn("slice", product_slice),
        within=["t", "slice"],
        blocks=compute_block_count(num_exporters, exporters_per_block),
        compare=_compute_basket_overlaps,
        ddl="exporter_a long, exporter_b long, shared_products long, similarity double",
    )
    return partial_sums.groupBy("t", "exporter_a", "exporter_b").agg(
        F.sum("shared_products").alias("shared_products"),
        F.least(F.sum("similarity"), F.lit(1.0)).alias("similarity"),
    )


def compute_product_proximity(
    flows: DataFrame, count: int = 5, headings_per_block: int = HEADINGS_PER_BLOCK
) -> DataFrame:
    """Find each heading's nearest neighbours in the product space (Hidalgo et al., 2007).

    Proximity is the number of exporters with a comparative advantage in both headings, divided by
    the larger of the two per-heading counts. All years are pooled.
    """
    baskets = sum_value_by(filter_positive_product_flows(flows), "i", heading())
    advantages = with_rca(baskets, "heading", within=[]).filter("advantage")
    entries = checkpoint_df(
        advantages.selectExpr("heading AS row", "i AS column", "1D AS weight")
    )
    (num_headings,) = entries.agg(F.approx_count_distinct("row")).first()
    candidates = map_tiles(
        entries,
        within=[],
        blocks=compute_block_count(num_headings, headings_per_block),
        compare=partial(_find_nearest_headings, count=count),
        ddl="heading string, neighbour string, shared_exporters long, proximity double",
    )
    rank_window = Window.partitionBy("heading").orderBy(
        F.desc("proximity"), "neighbour"
    )
    return (
        candidates.withColumn("pos", F.row_number().over(rank_window))
        .filter(F.col("pos") <= count)
        .select("heading", "pos", "neighbour", "shared_exporters", "proximity")
    )


def _compute_basket_overlaps(tile: Tile) -> pa.Table:
    shared_counts = np.sign(tile.left) @ np.sign(tile.right).T
    overlap = np.zeros_like(shared_counts)
    shares_by_product = np.ascontiguousarray(tile.right.T)
    for row, basket in enumerate(tile.left):
        product_idx = np.flatnonzero(basket)
        overlap[row] = np.minimum(
            shares_by_product[product_idx], basket[product_idx, None]
        ).sum(axis=0)
    left, right = np.nonzero(
        np.triu(shared_counts, 1) if tile.diagonal else shared_counts
    )
    left_exporters = tile.left_labels.take(left)
    right_exporters = tile.right_labels.take(right)
    return pa.table(
        {
            "exporter_a": pc.min_element_wise(left_exporters, right_exporters),
            "exporter_b": pc.max_element_wise(left_exporters, right_exporters),
            "shared_products": shared_counts[left, right].astype(np.int64),
            "similarity": overlap[left, right],
        }
    )


def _find_nearest_headings(tile: Tile, count: int) -> pa.Table:
    """Return a tile's top-k neighbours. Their union over all tiles contains the global top-k."""
    shared_counts = tile.left @ tile.right.T
    if tile.diagonal:
        np.fill_diagonal(shared_counts, 0)
    proximity = shared_counts / np.maximum.outer(
        tile.left.sum(axis=1), tile.right.sum(axis=1)
    )
    left, right = tile.left_labels, tile.right_labels
    candidates = [_top_k_per_row(shared_counts, proximity, left, right, count)]
    if not tile.diagonal:
        candidates.append(
            _top_k_per_row(shared_counts.T, proximity.T, right, left, count)
        )
    return pa.concat_tables(candidates)


def _top_k_per_row(
    shared_counts: np.ndarray,
    proximity: np.ndarray,
    headings: pa.Array,
    neighbours: pa.Array,
    count: int,
) -> pa.Table:
    # Labels are sorted, so a stable sort breaks ties by the smallest neighbour label.
    top_idx = np.argsort(-proximity, axis=1, kind="stable")[:, :count]
    rows, ranks = np.nonzero(np.take_along_axis(proximity, top_idx, axis=1))
    columns = top_idx[rows, ranks]
    return pa.table(
        {
            "heading": headings.take(rows),
            "neighbour": neighbours.take(columns),
            "shared_exporters": shared_counts[rows, columns].astype(np.int64),
            "proximity": proximity[rows, columns],
        }
    )
