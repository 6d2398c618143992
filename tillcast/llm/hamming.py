"""Find all pairs of 64-bit codes within a Hamming distance using multi-index hashing (Norouzi et al., 2012).

Each code is split into two segments and indexed by both. Two codes that differ in at most ``d`` bits
differ in at most ``d // 2`` bits of the first segment, or else in at most ``(d - 1) // 2`` of the
second. Each code therefore probes the small Hamming balls around its own segments, and candidates are
verified against the full distance.

Near duplicates skew some buckets. To avoid pairwise comparison, these buckets are recursively
re-indexed on their remaining bits, until too few free bits remain for a bucket to be oversized.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.operators.movement import broadcast_if_small
from tillcast.sources.scratch import checkpoint

# Segment width at each index level. A bucket at the last level holds at most 2 ** 4 codes.
SEGMENT_BITS = (32, 16, 8, 4)
MAX_BUCKET_SIZE = 256

# Hamming balls grow so quickly with their radius that larger distances would need more segments.
MAX_DISTANCE = 5

# Each bucket has one free (unindexed) segment, starting at bit ``free``. Its ``key`` holds all other bits.
BUCKET_COLUMNS = ["free", "key"]
BUCKET_BYTES = 64


def find_near_pairs(
    codes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the distinct pairs ``low < high`` of ``code`` values that differ in at most ``max_distance`` bits.

    The codes must be distinct, non-null, and cheap to read. Buckets larger than ``max_bucket_size`` are
    re-indexed; this threshold does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InputError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    index = codes.select(F.col("code").alias("other"), F.lit(0).alias("free"))
    probes = codes.select("code", F.col("code").alias("target"), F.lit(0).alias("free"))
    pairs_by_level = []
    for bits in SEGMENT_BITS:
        index, probes = _split_index_segments(index, bits), _expand_probes(
            probes, bits, max_distance
        )
        can_split = bits > SEGMENT_BITS[-1] and 2**bits > max_bucket_size
        skewed_buckets = (
            _find_skewed_buckets(index, bits, max_bucket_size) if can_split else None
        )
        if skewed_buckets is None:
            pairs_by_level.append(_join_probes_to_index(probes, index, max_distance))
            break
        pairs_by_level.append(
            _join_probes_to_index(
                probes.join(skewed_buckets, BUCKET_COLUMNS, "anti"),
                index.join(skewed_buckets, BUCKET_COLUMNS, "anti"),
                max_distance,
            )
        )
        index, probes = (
            checkpoint(df.join(skewed_buckets, BUCKET_COLUMNS, "semi"))
            for df in (index, probes)
        )
    return reduce(DataFrame.union, pairs_by_level).distinct()


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), bits)


def _key(code: Column, bits: int) -> Column:
    return code.bitwiseAND(
        F.bitwise_not(_shift_left(F.lit((1 << bits) - 1), F.col("free")))
    ).alias("key")


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in set_bits)
        for n in range(radius + 1)
        for set_bits in combinations(range(bits), n)
    ]


def _split_index_segments(index: DataFrame, bits: int) -> DataFrame:
    """Halve each entry's free segment, emitting one row with the lower half free and one with the upper half free."""
    exploded = index.select(
        "other", F.explode(F.array(F.col("free"), F.col("free") + bits)).alias("free")
    )
    return exploded.select("*", _key(F.col("other"), bits))


def _expand_probes(probes: DataFrame, bits: int, max_distance: int) -> DataFrame:
    """Halve each probe's free segment and enumerate the Hamming ball around each half, within the remaining distance.

    ``target`` is the code with the bit flips applied so far. Matches are symmetric, so a probe is kept
    only if its first flips make the code smaller.
    """
    code, target, free, half, flips = map(
        F.col, ("code", "target", "free", "half", "flips")
    )
    flip_exprs = (
        f"({upper}, {mask}L)"
        for upper in (0, 1)
        for mask in _hamming_ball_masks(bits, (max_distance - upper) // 2)
    )
    remaining_distance = max_distance - F.bit_count(code.bitwiseXOR(target))
    next_target = target.bitwiseXOR(_shift_left(flips, free + half * bits))
    return (
        probes.select(
            "code",
            "target",
            "free",
            F.inline(F.expr(f"array({', '.join(flip_exprs)})")).alias("half", "flips"),
        )
        .filter(
            (2 * F.bit_count(flips) + half <= remaining_distance)
            & ((target != code) | (next_target <= code))
        )
        .select(
            "code",
            next_target.alias("target"),
            (free + (1 - half) * bits).alias("free"),
        )
        .select("*", _key(target, bits))
    )


def _find_skewed_buckets(
    index: DataFrame, bits: int, max_bucket_size: int
) -> DataFrame | None:
    """Return oversized buckets and their one-bit neighbours, which all their codes probe, or None if there are none."""
    oversized = (
        index.groupBy(*BUCKET_COLUMNS).count().filter(F.col("count") > max_bucket_size)
    )
    exploded = oversized.select(
        *BUCKET_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    )
    neighbour_key = F.col("key").bitwiseXOR(_shift_left(F.lit(1), F.col("bit")))
    skewed_buckets = checkpoint(
        exploded.select("free", _key(neighbour_key, bits)).distinct()
    )
    num_buckets = skewed_buckets.count()
    return (
        broadcast_if_small(skewed_buckets, num_buckets * BUCKET_BYTES)
        if num_buckets
        else None
    )


def _join_probes_to_index(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    code, other = F.col("code"), F.col("other")
    matches = probes.join(index, BUCKET_COLUMNS).filter(
        F.bit_count(code.bitwiseXOR(other)).between(1, max_distance)
    )
    return matches.select(
        F.least(code, other).alias("low"), F.greatest(code, other).alias("high")
    )
