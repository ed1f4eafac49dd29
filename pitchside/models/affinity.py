"""Model player affinity (chemistry gained per shared match) from observed pairs.

Affinity is modelled as a global mean, plus a bias for each player, plus the dot product of latent factors learned by
ALS. Players with similar affinities to others get similar factors, which lets the model generalise to unseen pairs.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.analytics.chemistry import PAIR_KEYS
from pitchside.files import materialize
from pitchside.operators.joins import lookup_join
from pitchside.operators.pairs import join_node_values, symmetrize_pairs
from pitchside.operators.scan import OrderedGroups, RunningSum
from pitchside.session import heavy_key_rows, shuffle_partitions

RANK = 8
# Shrinkage prior: the bias of a player with this many pairs is shrunk by half.
BIAS_PRIOR_PAIRS = 25
# The first two vector elements encode the mean and biases; the rest are latent factors.
VECTOR_LENGTH = RANK + 2

_PAIRS_PER_BLOCK = 50_000
# Each block may need every player's factors, so only exceed this block count when all blocks are full.
_MANY_BLOCKS = 12
_PAIRS_PER_FULL_BLOCK = 6_000_000


def mean_vector(vector_col: str, length: int) -> Column:
    return F.array(*[F.avg(F.col(vector_col)[i]) for i in range(length)]).alias(
        vector_col
    )


def block_count(n_pairs: int) -> int:
    """Return the number of ALS blocks to use for the given number of pairs."""
    return max(
        min(_MANY_BLOCKS, n_pairs // _PAIRS_PER_BLOCK + 1),
        n_pairs // _PAIRS_PER_FULL_BLOCK + 1,
    )


def _with_locality_hash(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add `circle`, the MinHash of each node's two-hop neighbourhood. Players in the same league usually share it."""
    edges = symmetrize_pairs(pairs.select(*PAIR_KEYS), "node", "other")
    one_hop_min = materialize(
        edges.groupBy("other").agg(F.min(F.hash("node")).alias("circle"))
    )
    two_hop_min = (
        lookup_join(edges, one_hop_min, ["other"])
        .groupBy("node")
        .agg(F.min("circle").alias("circle"))
    )
    return materialize(nodes.join(two_hop_min, "node"))


def assign_als_ids(pairs: DataFrame, nodes: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each node (`node`, `pairs`) a range of `pieces` consecutive ALS ids starting at `first`.

    ALS requires 32-bit ids and processes all pairs of an id in one task, so high-degree nodes get several ids.
    An id belongs to block `id % n_blocks`, and every iteration shuffles its factors to each block containing one of its
    neighbours. Nodes with the same locality hash are therefore co-located, as far as equal block sizes allow.
    """
    n_splits = F.ceil(F.col("pairs") / heavy_key_rows(nodes.sparkSession))
    split_nodes = nodes.withColumn("pieces", n_splits)
    sort_cols = ["node"]
    first_id = "first"
    if n_blocks >= _MANY_BLOCKS and (
        size := split_nodes.filter("pieces = 1").count() // n_blocks
    ):
        split_nodes = _with_locality_hash(pairs, split_nodes)
        sort_cols = ["pieces", "circle", "node"]
        first_id = f"IF(first < {size * n_blocks}, first % {size} * {n_blocks} + first DIV {size}, first)"
    numbered = (
        OrderedGroups.whole(split_nodes, sort_cols)
        .scan(first=RunningSum("pieces", inclusive=False))
        .rows()
    )
    return materialize(
        numbered.selectExpr(*nodes.columns, "pieces", f"{first_id} AS first")
    )


def _fit_latent_factors(
    affinities: DataFrame, nodes: DataFrame, mean: float, stddev: float, als: ALS
) -> DataFrame:
    """Fit `as_user` and `as_item` factors for nodes (`node`, `pairs`, `bias`) on the residuals after mean and biases.

    If a node has several ids, its pairs are distributed across them by hash and the resulting factors are averaged.
    """
    ids = assign_als_ids(affinities, nodes, als.getNumUserBlocks())
    examples = join_node_values(
        affinities, ids.selectExpr("node", "(first, pieces, bias) AS side"), "side"
    ).selectExpr(
        "int(side1.first + pmod(xxhash64(p2), side1.pieces)) AS p1",
        "int(side2.first + pmod(xxhash64(p1), side2.pieces)) AS p2",
        f"(affinity - {mean!r}D - side1.bias - side2.bias) / {stddev!r}D AS rating",
    )
    model = als.fit(symmetrize_pairs(examples, "user", "item"))
    return (
        ids.selectExpr("node", "explode(sequence(first, first + pieces - 1)) AS id")
        .join(model.userFactors.toDF("id", "as_user"), "id")
        .join(model.itemFactors.toDF("id", "as_item"), "id")
        .groupBy("node")
        .agg(mean_vector("as_user", RANK), mean_vector("as_item", RANK))
    )


@dataclass(frozen=True)
class AffinityModel:
    """Player embeddings where the dot product of one player's `seeks` and another's `offers` is the expected affinity.

    The vectors include the mean and biases, so a squad can be represented by the mean of its `seeks` vectors.
    """

    vectors: DataFrame
    mean: float

    @classmethod
    def fit(
        cls, affinities: DataFrame, iterations: int = 5, regularisation: float = 0.15
    ) -> Self:
        """Fit the model on (`p1`, `p2`, `affinity`) rows. The input is scanned several times."""
        n_pairs, mean, stddev = affinities.agg(
            F.count("*"), F.avg("affinity"), F.stddev_pop("affinity")
        ).first()
        if not n_pairs:
            return cls(
                affinities.selectExpr(
                    "p1 AS player_id", "array(0D) AS seeks", "array(0D) AS offers"
                ),
                0.0,
            )
        stddev = stddev or 1.0
        residual = F.col("affinity") - mean
        nodes = materialize(
            symmetrize_pairs(affinities, "node", "other")
            .groupBy("node")
            .agg(
                F.count("*").alias("pairs"),
                (F.sum(residual) / (F.count("*") + BIAS_PRIOR_PAIRS)).alias("bias"),
            )
        )
        n_blocks = min(
            shuffle_partitions(affinities.sparkSession), block_count(n_pairs)
        )
        als = ALS(
            rank=RANK, maxIter=iterations, regParam=regularisation, seed=0
        ).setNumBlocks(n_blocks)
        vectors = nodes.join(
            _fit_latent_factors(affinities, nodes, mean, stddev, als), "node"
        ).selectExpr(
            "node AS player_id",
            f"concat(array({mean!r}D + bias, 1D), transform(as_user, x -> x * {stddev!r}D)) AS seeks",
            "concat(array(1D, bias), as_item) AS offers",
        )
        return cls(materialize(vectors), mean)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the `expected` affinity and its latent factor component, `by_factors`, to pairs (`p1`, `p2`).

        Players not seen in training contribute no bias or factors.
        """
        nodes = self.vectors.selectExpr(
            "player_id AS node", "(seeks, offers) AS player"
        )
        symmetric_dot = " + ".join(
            f"player1.seeks[{i}] * player2.offers[{i}] + player2.seeks[{i}] * player1.offers[{i}]"
            for i in range(2, VECTOR_LENGTH)
        )
        biases = "coalesce(player1.offers[1], 0) + coalesce(player2.offers[1], 0)"
        return join_node_values(pairs, nodes, "player", "left").selectExpr(
            *pairs.columns,
            f"coalesce(({symmetric_dot}) / 2, 0) AS by_factors",
            f"{self.mean!r}D + {biases} + by_factors AS expected",
        )

    def shrunk(self, factor_weight: float) -> Self:
        """Return a copy with the latent factor term scaled by `factor_weight`, from 0 (biases only) to 1."""
        seeks = F.transform(
            "seeks",
            lambda value, i: F.when(i < 2, value).otherwise(value * factor_weight),
        )
        return replace(self, vectors=self.vectors.withColumn("seeks", seeks))
