"""Self-join hash buckets, splitting skewed buckets across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.files import materialize
from pitchside.operators.joins import lookup_join

TILE_SIZE = 1024

_WITNESSES_PER_TILE = 32


def split_into_tiles(
    df: DataFrame, member_col: str, tile_size: int = TILE_SIZE
) -> DataFrame | None:
    """Hash-partition each `bucket` into tiles of about `tile_size` rows. Return None if no bucket needs splitting.

    Each row is assigned an `own_tile` and replicated once per tile in its bucket, given by `other_tile`. Bucket sizes
    are estimated from a sample of the members. The estimates only affect load balancing, not which pairs are compared.
    """
    sample_modulus = max(1, tile_size // _WITNESSES_PER_TILE)
    sample_df = df.filter(
        f"pmod(xxhash64({member_col}, 'witness'), {sample_modulus}) = 0"
    )
    tile_counts_df = sample_df.groupBy("bucket").agg(
        F.ceil(F.count("*") * sample_modulus / tile_size).alias("tiles")
    )
    skewed_buckets_df = materialize(tile_counts_df.filter("tiles > 1"))
    if skewed_buckets_df.isEmpty():
        return None
    joined_df = lookup_join(df, skewed_buckets_df, ["bucket"], "left").fillna(
        {"tiles": 1}
    )
    own_expr = f"pmod(xxhash64({member_col}), tiles) AS own_tile"
    other_expr = "explode(sequence(0L, tiles - 1)) AS other_tile"
    return joined_df.selectExpr(*df.columns, own_expr, other_expr)


def find_hamming_pairs(
    df: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return fingerprint pairs `p1 < p2` that share a `bucket` and are within Hamming distance `max_distance`.

    The distance filter is part of the join condition, so non-matching pairs are never materialised.
    """
    tiled_df = split_into_tiles(df, "fingerprint", tile_size)
    condition = "a.bucket = b.bucket AND a.fingerprint < b.fingerprint"
    if tiled_df is not None:
        df = tiled_df
        condition = (
            f"{condition} AND a.own_tile = b.other_tile AND a.other_tile = b.own_tile"
        )
    join_expr = F.expr(
        f"{condition} AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}"
    )
    pairs_df = df.alias("a").join(df.alias("b").hint("shuffle_hash"), join_expr)
    return pairs_df.selectExpr("a.fingerprint AS p1", "b.fingerprint AS p2").distinct()
