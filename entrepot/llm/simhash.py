"""SimHash fingerprints (Charikar, 2002) and near-duplicate search using only DataFrame functions.

A text's terms are its distinct lowercase words. Each term adds its weight to the bits set in its
hash and subtracts it from the rest. The weight is the term length capped at ``MAX_TERM_LENGTH`` (a
proxy for rarity), times 1 + floor(log2 frequency). Weights need no corpus statistics, so
fingerprints are comparable across runs.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrepot.functions.columns import named
from entrepot.llm.corpus import let, columns_except, sanitize_text, with_struct_fields
from entrepot.llm.tiles import replicate_to_tiles
from entrepot.scaling.keyed import MaterializedTable
from entrepot.storage.workspace import materialize_to_parquet

FINGERPRINT_BITS = 64
MAX_TERM_LENGTH = 8

# Weights are summed for four bits at a time, in the 16-bit lanes of a long. No weight exceeds
# 8 * 31, so the sum over one chunk of terms cannot overflow into a lane's sign bit.
LANE_BITS = 16
LANE_LSB_MASK = 0x0001_0001_0001_0001
TERMS_PER_CHUNK = 128

# Six blocks at radius three give twenty tables with keys of over 30 bits (Manku et al., 2007).
HAMMING_RADIUS = 3
KEY_BLOCKS = 3
FINGERPRINTS_PER_SLICE = 2000


def simhash(text: Column) -> Column:
    """Compute the SimHash of a text as a long. Texts with no words give 0, and tied bits are 0."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )
    words = F.split(F.lower(F.coalesce(normalized, F.lit(""))), " ")
    bit_weights = let(let(F.sort_array(words), _weighted_terms), _sum_bit_weights)
    bits = F.transform(
        bit_weights, lambda weight, bit: F.when(weight > 0, _bit_mask(bit)).otherwise(0)
    )
    return F.aggregate(
        bits, _lit_long(0), lambda fingerprint, bit: fingerprint.bitwiseOR(bit)
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of each text."""
    return with_struct_fields(
        docs, F.struct(simhash(sanitize_text()).alias("fingerprint"))
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def find_near_duplicate_pairs(
    df: DataFrame,
    radius: int = HAMMING_RADIUS,
    key_blocks: int = KEY_BLOCKS,
    fingerprints_per_slice: int = FINGERPRINTS_PER_SLICE,
) -> DataFrame:
    """Find all pairs of distinct fingerprints ``a`` < ``b`` with ``distance`` at most ``radius``.

    Fingerprints are deduplicated and nulls are dropped. When split into ``radius`` + ``key_blocks``
    blocks of bits, near-duplicates match on at least ``key_blocks`` of them. Each combination of
    that many blocks defines one table and serves as its join key.
    """
    if radius < 0 or key_blocks < 1 or radius + key_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"Cannot cut {FINGERPRINT_BITS} bits into {radius} + {key_blocks} blocks"
        )
    tables = list(combinations(_block_bit_ranges(radius + key_blocks), key_blocks))
    fingerprints = materialize_to_parquet(df.select("fingerprint").dropna().distinct())
    keys = F.array(
        *(_concat_block_bits(F.col("fingerprint"), blocks) for blocks in tables)
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("table", "key")
    )
    tiles = replicate_to_tiles(
        entries, ["table", "key"], "fingerprint", F.lit(1), fingerprints_per_slice
    )

    a = F.col("left.fingerprint")
    b = F.col("right.fingerprint")
    matching_tables = [
        F.when(_concat_block_bits(a.bitwiseXOR(b), t) == 0, n)
        for n, t in enumerate(tables)
    ]
    belongs_to_tile = (F.col("left.slice") != F.col("right.slice")) | (
        F.col("low") == F.col("high")
    )
    return (
        tiles.alias("left")
        .join(tiles.alias("right"), ["table", "key", "low", "high"])
        .filter((a < b) & (distance(a, b) <= radius) & belongs_to_tile)
        .filter(F.col("table") == F.coalesce(*matching_tables))
        .select(a.alias("a"), b.alias("b"), distance(a, b).alias("distance"))
    )


def count_near_duplicates(
    df: DataFrame, radius: int = HAMMING_RADIUS, key_blocks: int = KEY_BLOCKS
) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within ``radius``.

    The count is 0 for a null fingerprint. The input is materialized once, so drop text columns first.
    """
    row_struct = F.struct(*map(named, columns_except(df, ["n_near"])))
    materialized = materialize_to_parquet(
        df.select(row_struct, "fingerprint").toDF("row", "fingerprint")
    )
    counts = materialize_to_parquet(
        materialized.dropna(subset="fingerprint").groupBy("fingerprint").count()
    )
    symmetric_pairs_expr = "stack(2, a, b, b, a) AS (near, fingerprint)"
    pairs = find_near_duplicate_pairs(counts, radius, key_blocks).selectExpr(
        symmetric_pairs_expr
    )
    near_counts = pairs.join(counts, "fingerprint").select("near", "count")
    exact_counts = counts.filter("count > 1").selectExpr(
        "fingerprint", "count - 1 AS count"
    )
    totals = (
        exact_counts.union(near_counts)
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("n_near"))
    )
    joined = MaterializedTable(totals).join_to(materialized, ["fingerprint"], "left")
    return joined.select("row.*", F.coalesce("n_near", F.lit(0)).alias("n_near"))


def _weighted_terms(words: Column) -> Column:
    """Return the hash and weight of each distinct word in a sorted array. Empty words get weight 0."""
    indices = F.sequence(F.lit(0), F.size(words))
    boundaries = F.filter(
        indices, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
    )

    def build_term(start: Column, end: Column) -> Column:
        rarity = F.least(F.length(words[start]), F.lit(MAX_TERM_LENGTH))
        weight = rarity * (F.log2(end - start + 0.5).cast("long") + 1)
        return F.struct(F.xxhash64(words[start]).alias("hash"), weight.alias("weight"))

    def build_terms(offsets: Column) -> Column:
        return F.zip_with(
            F.slice(offsets, 1, F.size(offsets) - 1),
            F.slice(offsets, 2, F.size(offsets) - 1),
            build_term,
        )

    return let(boundaries, build_terms)


def _sum_bit_weights(terms: Column) -> Column:
    """For each bit, return the weight of terms that have it set minus the weight of the rest."""

    def add_chunk(acc: Column, start: Column) -> Column:
        chunk_weights = let(
            F.slice(terms, start, TERMS_PER_CHUNK), _sum_chunk_bit_weights
        )
        return F.zip_with(acc, chunk_weights, lambda a, b: a + b)

    starts = F.sequence(F.lit(1), F.size(terms), F.lit(TERMS_PER_CHUNK))
    return F.aggregate(
        starts, F.array_repeat(_lit_long(0), FINGERPRINT_BITS), add_chunk
    )


def _sum_chunk_bit_weights(terms: Column) -> Column:
    def sum_lanes(shift: Column) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            bits = _shift_right_unsigned(term["hash"], shift).bitwiseAND(LANE_LSB_MASK)
            return acc + bits * term["weight"]

        return F.aggregate(terms, _lit_long(0), add_term)

    def unpack(sums: Column) -> Column:
        def get_net_weight(bit: Column) -> Column:
            lane = _shift_right_unsigned(
                sums["lanes"][bit % LANE_BITS], bit - bit % LANE_BITS
            )
            return 2 * lane.bitwiseAND((1 << LANE_BITS) - 1) - sums["total"]

        return F.transform(F.lit(list(range(FINGERPRINT_BITS))), get_net_weight)

    lane_sums = F.transform(F.lit(list(range(LANE_BITS))), sum_lanes)
    total = F.aggregate(terms, _lit_long(0), lambda acc, term: acc + term["weight"])
    return let(F.struct(lane_sums.alias("lanes"), total.alias("total")), unpack)


def _block_bit_ranges(count: int) -> list[range]:
    return [
        range(
            FINGERPRINT_BITS * block // count, FINGERPRINT_BITS * (block + 1) // count
        )
        for block in range(count)
    ]


def _concat_block_bits(fingerprint: Column, blocks: tuple[range, ...]) -> Column:
    """Concatenate the bits of the given blocks into a single key."""
    key = _lit_long(0)
    for block in blocks:
        bits = F.shiftrightunsigned(
            F.shiftleft(fingerprint, FINGERPRINT_BITS - block.stop),
            FINGERPRINT_BITS - len(block),
        )
        key = F.shiftleft(key, len(block)).bitwiseOR(bits)
    return key


def _shift_right_unsigned(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, num_bits)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _lit_long(1), position)


def _lit_long(value: int) -> Column:
    return F.lit(value).cast("long")
