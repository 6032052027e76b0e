"""Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008), fitted with ALS.

Users and items are partitioned into blocks. Each half-iteration takes one shuffle, to send each
block the vectors it needs from the other side, and one task per block, to update its own vectors.

The objective and initial vectors match MLlib's ALS. MLlib's training loop is not used: it leaves
every iteration's shuffle files on disk until the JVM runs garbage collection, and it solves one
equation per factor even for the many users with only one or two pairs.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from cartlift.functions.numbers import checked_cast_to_int
from cartlift.operators import factor_kernels as kernels
from cartlift.operators.joins import join_skewed, union_all, union_labelled
from cartlift.operators.ordering import add_range_partitioned_total
from cartlift.session import get_task_slots, create_shuffle_cleanup_session
from cartlift.sources.storage import TableStore, ScratchDir, materialize

cloudpickle.register_pickle_by_value(kernels)

FACTORS = 50
ITERATIONS = 50
PAIRS_PER_BLOCK = 2_000_000
SIDES = {"user": "user_id", "item": "item_id"}

# A task holds at most one vector per pair in its block.
MIN_TASK_PAIRS, MAX_TASK_PAIRS = 50_000, 1_000_000
# Maximum number of iterations between checkpoints for a small matrix.
MAX_CHAINED_ITERATIONS = 5


def interaction_matrix(train: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute ``strength`` per user and rated item: the event count times the item's rating."""
    pairs = train.groupBy("user_id", "item_id").count()
    rated_pairs = join_skewed(pairs, ratings.select("item_id", "rating"), "item_id")
    return rated_pairs.select(
        "user_id", "item_id", (col("count") * col("rating")).alias("strength")
    )


def als_fit(
    matrix: DataFrame,
    factors: int = FACTORS,
    iterations: int = ITERATIONS,
    regularisation: float = 0.05,
    seed: int = 42,
    base_confidence: float = 40.0,
    max_pairs: int = PAIRS_PER_BLOCK,
) -> DataFrame:
    """Fit ALS and return ``side`` ('user' or 'item'), ``id`` and ``factors`` for every id.

    A pair with positive strength has weight ``1 + base_confidence + strength``; all others have
    weight 1. Most strengths are far below 1, so without the base confidence the model would barely
    distinguish observed from unobserved pairs and would mostly fit the few most popular items.

    Each id is solved in a single task, so an id with more than ``max_pairs`` pairs is salted into
    several codes whose vectors are then averaged. No pair is dropped, but the averaged vector has
    a smaller norm than it would without salting.

    Ids with no positive strength get the zero vector, which is what the solver would produce.
    The matrix is read several times, so materialize it first.
    """
    if iterations < 0 or regularisation < 0:
        raise ValueError("iterations and regularisation must not be negative")
    strength = col("strength")
    num_salts = col("parts")
    codes = _assign_id_codes(matrix, max_pairs)
    codes_by_side = {side: codes.filter(col("side") == side) for side in SIDES}
    positive = matrix.filter(strength > 0).withColumn(
        "confidence", base_confidence + strength
    )
    if positive.isEmpty():
        return codes.select("side", "id", _zero_vector(factors).alias("factors"))

    for side, key in SIDES.items():
        code_ranges = codes_by_side[side].select(
            col("id").alias(key), "first", num_salts
        )
        code = checked_cast_to_int(
            col("first") + pmod(xxhash64(*SIDES.values()), num_salts)
        )
        positive = (
            join_skewed(positive, code_ranges, key)
            .withColumn(side, code)
            .drop("first", "parts")
        )
    pairs = positive.select(*SIDES, col("confidence").cast("float"))
    vectors = _run_als_iterations(pairs, factors, iterations, regularisation, seed)
    return union_all(
        _average_factors_by_id(codes_by_side[side], vectors[side], factors)
        for side in SIDES
    )


def item_vectors(factors: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return ``item_id, factors`` for items with a positive strength in the matrix."""
    items = factors.filter(col("side") == "item").select(
        col("id").alias("item_id"), "factors"
    )
    trained_items = matrix.filter("strength > 0").select("item_id").distinct()
    return items.join(trained_items, "item_id", "left_semi")


@dataclass(frozen=True)
class _SideBlocks:
    """One side's materialized ``pairs`` per block and its ``requests`` to the other side."""

    pairs: DataFrame
    requests: DataFrame
    blocks: int
    regularisation: float

    @classmethod
    def build(
        cls, pairs: DataFrame, side: str, blocks: int, regularisation: float
    ) -> Self:
        [other_side] = SIDES.keys() - {side}
        partitioned = pairs.select(side, other_side, "confidence").repartitionById(
            blocks, side
        )
        messages = partitioned.mapInArrow(
            partial(kernels.lay_out, blocks), kernels.MESSAGE_SCHEMA
        )
        # Unobserved pairs contribute through the Gram matrices of all blocks on the other side.
        gram_requests = pairs.sparkSession.range(0, blocks, 1, 1).select(
            col("id").cast("int").alias("sender"),
            lit("request").alias("kind"),
            explode(sequence(lit(0), lit(blocks - 1))).alias("block"),
        )
        materialized = materialize(
            union_all([messages, gram_requests]), partition_by="kind"
        )
        is_request = col("kind") == "request"
        return cls(
            materialized.filter(~is_request),
            materialized.filter(is_request),
            blocks,
            regularisation,
        )

    def fetch(self, other_vectors: DataFrame) -> DataFrame:
        """Build the responses to this side's requests from the other side's vectors."""
        return self._deliver(other_vectors, self.requests).mapInArrow(
            kernels.send, kernels.MESSAGE_SCHEMA
        )

    def solve(self, responses: DataFrame, asked_by: Self | None = None) -> DataFrame:
        """Solve for this side's vectors, returning them as responses to ``asked_by`` if given."""
        requests = [asked_by.requests] if asked_by else []
        solve = partial(kernels.solve, self.regularisation)
        static_messages = union_all([self.pairs, *requests]).coalesce(self.blocks)
        return self._deliver(responses, static_messages).mapInArrow(
            solve, kernels.MESSAGE_SCHEMA
        )

    def _deliver(self, *messages: DataFrame) -> DataFrame:
        return union_all(messages).repartitionById(self.blocks, "block")


def _run_als_iterations(
    pairs: DataFrame, factors: int, iterations: int, regularisation: float, seed: int
) -> dict[str, DataFrame]:
    """Run ALS on ``user, item, confidence`` rows and return ``code, features`` for each side.

    Only the latest item vectors and the current write's shuffle files are on disk at any time.
    """
    spark = create_shuffle_cleanup_session(pairs.sparkSession)
    with ScratchDir(spark) as scratch:
        TableStore(pairs.sparkSession, scratch.folder.path).write_parquet(
            "pairs", pairs
        )
        stored_pairs = scratch.folder.read_parquet("pairs", pairs.schema)
        num_pairs, max_user_code = stored_pairs.agg(F.count("*"), F.max("user")).first()
        if not iterations:
            return _initialize_factors(pairs, num_pairs, factors, seed)

        slots = get_task_slots(spark)
        waves = math.ceil(num_pairs / (slots * MAX_TASK_PAIRS))
        blocks = min(slots * waves, math.ceil(num_pairs / MIN_TASK_PAIRS))
        users, items = (
            _SideBlocks.build(stored_pairs, side, blocks, regularisation)
            for side in SIDES
        )

        # A user's initial vector does not depend on the user's items.
        distinct_users = (
            stored_pairs.select("user").distinct().withColumn("item", lit(0))
        )
        initial_vectors = _initialize_factors(distinct_users, num_pairs, factors, seed)[
            "user"
        ]
        pack = partial(kernels.pack_vectors, blocks, max_user_code + 1)
        responses = items.fetch(
            initial_vectors.mapInArrow(pack, kernels.MESSAGE_SCHEMA)
        )
        checkpoint = ScratchDir(spark)
        vectors = checkpoint.folder.write_parquet("items", items.solve(responses))

    checkpoint_interval = min(
        MAX_CHAINED_ITERATIONS, math.ceil(MAX_TASK_PAIRS / num_pairs)
    )
    for iteration in range(1, iterations, checkpoint_interval):
        responses = users.solve(users.fetch(vectors), asked_by=items)
        for _ in range(1, min(checkpoint_interval, iterations - iteration)):
            responses = users.solve(
                items.solve(responses, asked_by=users), asked_by=items
            )
        previous_checkpoint = checkpoint
        checkpoint = ScratchDir(spark)
        with previous_checkpoint:
            vectors = checkpoint.folder.write_parquet("items", items.solve(responses))
    checkpoint.remove_at_exit()

    unpack = partial(kernels.unpack_vectors, blocks)
    packed = {"user": users.solve(users.fetch(vectors)), "item": vectors}
    return {
        side: df.mapInArrow(unpack, kernels.VECTOR_SCHEMA)
        for side, df in packed.items()
    }


def _initialize_factors(
    pairs: DataFrame, count: int, factors: int, seed: int
) -> dict[str, DataFrame]:
    """Return MLlib's initial ``code, features`` per side for a matrix of ``count`` pairs."""
    blocks = max(get_task_slots(pairs.sparkSession), math.ceil(count / PAIRS_PER_BLOCK))
    als = ALS(rank=factors, maxIter=0, seed=seed, finalStorageLevel="NONE")
    model = als.setNumBlocks(blocks).fit(pairs.withColumn("rating", lit(1.0)))
    factors_by_side = {"user": model.userFactors, "item": model.itemFactors}
    return {
        side: df.withColumnRenamed("id", "code") for side, df in factors_by_side.items()
    }


def _average_factors_by_id(
    codes: DataFrame, vectors: DataFrame, factors: int
) -> DataFrame:
    """Return ``side, id, factors`` for one side, averaging the vectors of each id's codes."""
    num_salts = col("parts")
    exploded_codes = explode(sequence("first", col("first") + num_salts - 1))
    decoded = codes.withColumn("code", exploded_codes).join(vectors, "code", "left")
    if codes.filter(num_salts > 1).isEmpty():
        vector_or_zero = coalesce("features", _zero_vector(factors))
        return decoded.select("side", "id", vector_or_zero.alias("factors"))
    mean = aggregate(
        collect_list("features"),
        _zero_vector(factors).cast("array<double>"),
        lambda acc, vector: zip_with(acc, vector, lambda a, b: a + b / num_salts),
    )
    means = decoded.groupBy("side", "id", "parts").agg(
        mean.cast("array<float>").alias("factors")
    )
    return means.drop("parts")


def _zero_vector(factors: int) -> Column:
    return array_repeat(lit(0.0), factors).cast("array<float>")


def _assign_id_codes(matrix: DataFrame, max_pairs: int) -> DataFrame:
    """Assign each ``side`` and ``id`` a range of ``parts`` consecutive codes starting at ``first``.

    MLlib only supports 32-bit ids.
    """
    num_salts = greatest(lit(1), ceil(count_if(col("strength") > 0) / max_pairs))
    ids_by_side = {
        side: matrix.groupBy(col(key).alias("id")).agg(num_salts.alias("parts"))
        for side, key in SIDES.items()
    }
    ids = materialize(union_labelled("side", ids_by_side))
    code_ranges = add_range_partitioned_total(ids, "side", ["id"], "end", col("parts"))
    return materialize(
        code_ranges.withColumn("first", col("end") - col("parts")).drop("end")
    )
