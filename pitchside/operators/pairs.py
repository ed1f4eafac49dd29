"""Pair generation and join helpers for inherently pairwise results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.joins import lookup_join
from pitchside.operators.skew import estimated_bytes
from pitchside.session import shuffle_partitions

TILE_MEMBERS = 128

# Keep the input per task small, since members expand into a much larger number of pairs.
_MEMBER_BYTES_PER_TASK = 2**18


def pairs_within(
    members: DataFrame,
    group: str,
    member: str,
    *carried: str,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Generate each pair `p1 < p2` within a group once. `carried` columns are included with suffixes 1 and 2.

    Large groups are hashed into tiles, and each pair of tiles gets its own join key. This limits every join key
    to two tiles of members, regardless of group size.
    """
    members = members.select(group, member, *carried)
    left_cols, right_cols = [
        [
            group,
            f"{member} AS p{side}",
            *[f"{name} AS {name}{side}" for name in carried],
        ]
        for side in (1, 2)
    ]
    join_keys = [group]
    large_groups = (
        members.groupBy(group)
        .agg(F.expr(f"ceil(count(*) / {tile_members}) AS tiles"))
        .filter("tiles > 1")
    )
    if not large_groups.isEmpty():
        members = lookup_join(members, large_groups, [group], "left").fillna(
            {"tiles": 1}
        )
        members = members.selectExpr(
            "*",
            f"pmod(xxhash64({member}), tiles) AS own_tile",
            "explode(sequence(0L, tiles - 1)) AS other_tile",
        )
        left_cols += ["own_tile AS tile1", "other_tile AS tile2"]
        right_cols += ["other_tile AS tile1", "own_tile AS tile2"]
        join_keys += ["tile1", "tile2"]
    pairs = members.selectExpr(*left_cols).join(
        members.selectExpr(*right_cols).hint("shuffle_hash"), join_keys
    )
    return pairs.filter("p1 < p2").drop("tile1", "tile2")


def pairs_within_record(
    members: DataFrame,
    group: str,
    member: str,
    *carried: str,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Generate the same pairs as `pairs_within` for groups that came from one input row and so fit in a single row.

    Evaluates `members` once and needs no join. The tile pairs of a large group are distributed across partitions.
    """
    grouped = members.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(member, *carried))).alias("members")
    )
    tiles = (
        grouped.selectExpr(
            "*", f"explode(sequence(1, size(members), {tile_members})) AS from1"
        )
        .selectExpr(
            "*", f"explode(sequence(from1, size(members), {tile_members})) AS from2"
        )
        .selectExpr(
            "*",
            *[
                f"slice(members, from{side}, {tile_members}) AS tile{side}"
                for side in (1, 2)
            ],
        )
    )
    spark = members.sparkSession
    partition_keys = (group, "from1", "from2")
    n_partitions = min(
        shuffle_partitions(spark), estimated_bytes(members) // _MEMBER_BYTES_PER_TASK
    )
    # By default, Spark sizes these partitions by their input tiles, which yields only about one per core.
    is_large = n_partitions > spark.sparkContext.defaultParallelism
    tiles = (
        tiles.repartition(n_partitions, *partition_keys)
        if is_large
        else tiles.repartition(*partition_keys)
    )
    left_cols, right_cols = [
        [f"p{side}", *[f"{name}{side}" for name in carried]] for side in (1, 2)
    ]
    left_exploded = tiles.selectExpr(
        group, "tile2", f"inline(tile1) AS ({', '.join(left_cols)})"
    )
    return left_exploded.selectExpr(
        group, *left_cols, f"inline(tile2) AS ({', '.join(right_cols)})"
    ).filter("p1 < p2")


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each pair (`p1`, `p2`, ...) in both directions, as `src_col` and `dst_col`."""
    both_directions = f"inline(array((p1 AS {src_col}, p2 AS {dst_col}), (p2 AS {src_col}, p1 AS {dst_col})))"
    return pairs.selectExpr(
        both_directions, *[name for name in pairs.columns if name not in ("p1", "p2")]
    )


def join_node_values(
    pairs: DataFrame, nodes: DataFrame, value_col: str, how: str = "inner"
) -> DataFrame:
    """Join `value_col` from `nodes` (keyed by `node`) to both endpoints of each pair, with suffixes 1 and 2."""
    with_p1 = lookup_join(
        pairs,
        nodes.selectExpr("node AS p1", f"{value_col} AS {value_col}1"),
        ["p1"],
        how,
    )
    return lookup_join(
        with_p1,
        nodes.selectExpr("node AS p2", f"{value_col} AS {value_col}2"),
        ["p2"],
        how,
        sizes=pairs,
    )
