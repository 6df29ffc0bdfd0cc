"""The rating matrix partitioned into user blocks, and the two shuffles of an ALS iteration.

Duplicate ratings of a user-movie pair are first aggregated into one weighted entry, so even a user with a third
of all rows has at most one entry per movie. In each iteration, every block solves for its user factors and emits
one partial normal equation per movie. These are summed and solved per slice of movies, and the updated factors
are shuffled back to the blocks that need them. A movie rated by every user costs one equation per block, while
a rarely rated movie costs only its few entries. Nothing is broadcast or collected.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, spark_partition_id
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from marquee.functions.hashing import DEFAULT_SEED
from marquee.kernels import least_squares as kernel
from marquee.kernels import rating_blocks
from marquee.model.factors import DEFAULT_RANK
from marquee.plans.sparse import collect_user_rows
from marquee.plans.workspace import checkpoint

# Per-task memory limits: the number of packed entries in a block, and the number of values in its movie
# equations and in its user factors.
MAX_BLOCK_ENTRIES = 4_000_000
MAX_EQUATION_NUMBERS = 32_000_000
MAX_VECTOR_NUMBERS = 4_000_000
# Every block emits one row per slice, so this bounds the number of small rows in the shuffle.
MAX_SLICES = 1024

PACKED_SCHEMA = "serial bigint, movie_ids array<bigint>, payload binary"
EQUATIONS_SCHEMA = "slice int, block int, payload binary"
BLOCK_FACTORS_SCHEMA = (
    "block int, movie_id bigint, num_ratings bigint, features array<double>"
)


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``reg_param`` is scaled by each user's or movie's rating count.

    With ``implicit``, a pair with positive ratings has preference 1 and confidence 1 plus the mean of those
    ratings. All other pairs have preference 0 and confidence 1 (Hu, Koren and Volinsky, 2008).
    """

    rank: int = DEFAULT_RANK
    max_iter: int = 15
    reg_param: float = 0.1
    implicit: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.rank < 1 or self.max_iter < 1 or self.reg_param <= 0:
            raise ValueError("rank, max_iter and reg_param must be positive")


class RatingMatrix:
    """Complete ratings, partitioned into blocks for training and cached for the duration of a ``with`` statement.

    Rows where ``held_out`` is true have zero training weight and are used only by :meth:`errors`.

    The state between iterations is the *block factors*: a copy of each movie's vector for every block that needs it.
    User factors are shuffled as ``dtype``; all sums use double precision.
    """

    def __init__(
        self, ratings: DataFrame, settings: AlsSettings, dtype: str = "float32"
    ):
        self.implicit = settings.implicit
        self._dtype = dtype
        limits = {
            "max_entries": MAX_BLOCK_ENTRIES,
            "max_movies": MAX_EQUATION_NUMBERS // settings.rank**2,
            "max_users": MAX_VECTOR_NUMBERS // settings.rank,
        }
        user_rows = collect_user_rows(
            _weighted_entries(ratings, settings.implicit).repartition("user_id")
        )
        packed = user_rows.mapInArrow(
            partial(rating_blocks.pack_blocks, **limits), PACKED_SCHEMA
        )
        packed = checkpoint(packed.withColumn("part", spark_partition_id()))
        max_partition_id, num_blocks = packed.agg(
            F.max("part"), count_distinct("part", "serial")
        ).first()
        # Use at least two partitions: Spark won't assume a single one stays small and reshuffles it every iteration.
        self._num_parts = max((max_partition_id or 0) + 1, 2)
        self._num_slices = min(max(num_blocks, 1), MAX_SLICES)
        # The block id encodes its partition, so rows for a block can be routed directly to that partition.
        block_id = F.expr(f"int(serial * {self._num_parts} + part)")
        self._wanted = packed.select(
            block_id.alias("block"), explode("movie_ids").alias("movie_id")
        )
        self._blocks = self._deliver(
            packed.select(block_id.alias("block"), "payload")
        ).sortWithinPartitions("block")

    def __enter__(self) -> "RatingMatrix":
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def inboxes_from(self, movie_factors: DataFrame) -> DataFrame:
        """Build warm-start block factors from ``movie_factors``, which must cover every movie in the matrix."""
        if self.implicit:
            raise ValueError(
                "An implicit-feedback fit cannot start from given movie vectors"
            )
        initial_factors = movie_factors.selectExpr(
            "movie_id", "0L AS num_ratings", "CAST(features AS array<double>)"
        )
        return checkpoint(self._wanted.join(initial_factors, "movie_id"))

    def iterate(
        self, block_factors: DataFrame | None, settings: AlsSettings
    ) -> DataFrame:
        """Solve for user factors (randomly initialised if ``block_factors`` is None), then for movie factors."""
        shuffle = kernel.ShuffleSettings(self._num_slices, self.implicit, self._dtype)
        if block_factors is None:
            initialise = partial(
                kernel.start_equations,
                rank=settings.rank,
                seed=settings.seed,
                sharing=shuffle,
            )
            equations = self._blocks.groupBy("block").applyInArrow(
                lambda block: initialise(block), EQUATIONS_SCHEMA
            )
        else:
            build_equations = partial(
                kernel.next_equations, reg_param=settings.reg_param, sharing=shuffle
            )
            equations = self._with(block_factors).applyInArrow(
                build_equations, EQUATIONS_SCHEMA
            )
        solve = partial(
            kernel.solve_movies,
            rank=settings.rank,
            reg_param=settings.reg_param,
            implicit=self.implicit,
        )
        return equations.repartitionById(self._num_slices, "slice").mapInArrow(
            solve, BLOCK_FACTORS_SCHEMA
        )

    def user_factors(
        self, block_factors: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Solve for the user factors, holding the movie factors in ``block_factors`` fixed."""
        solve = partial(kernel.solve_users, reg_param=settings.reg_param)
        return self._with(block_factors).applyInArrow(
            solve, "user_id bigint, num_ratings bigint, features array<double>"
        )

    @staticmethod
    def movie_factors(block_factors: DataFrame) -> DataFrame:
        """Extract one factor vector per movie from the output of :meth:`iterate`."""
        return block_factors.filter(f"block = {kernel.RECORD_BLOCK}").drop("block")

    def errors(self, block_factors: DataFrame, settings: AlsSettings) -> DataFrame:
        """Compute partial row counts and squared errors by ``held_out`` for each ``iteration`` in ``block_factors``."""
        compute_errors = partial(kernel.measure_errors, reg_param=settings.reg_param)
        schema = (
            "iteration int, held_out boolean, num_rows bigint, squared_error double"
        )
        return self._with(block_factors).applyInArrow(compute_errors, schema)

    def _deliver(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._num_parts, "block")

    def _with(self, block_factors: DataFrame) -> PandasCogroupedOps:
        partitioned_factors = self._deliver(
            block_factors.filter(f"block != {kernel.RECORD_BLOCK}")
        )
        return self._blocks.groupBy("block").cogroup(
            partitioned_factors.groupBy("block")
        )


def _weighted_entries(ratings: DataFrame, implicit: bool) -> DataFrame:
    """Aggregate ratings per user-movie pair into ``weight`` and ``target``, plus ``count`` for implicit feedback."""
    has_holdout = "held_out" in ratings.columns
    if implicit:
        ratings = ratings.filter("rating > 0")
    pairs = ratings.groupBy(
        "user_id", "movie_id", *(["held_out"] if has_holdout else [])
    ).agg(
        F.expr("count(*) AS num_rows"),
        F.expr("sum(rating) AS rating_sum"),
        F.expr("sum(double(rating) * rating) AS square_sum"),
    )
    if implicit:
        exprs = {
            "weight": "rating_sum / num_rows",
            "target": "1 + rating_sum / num_rows",
            "count": "1",
        }
    else:
        exprs = {"weight": "double(num_rows)", "target": "rating_sum"}
    if has_holdout:
        exprs = {name: f"if(held_out, 0, {expr})" for name, expr in exprs.items()}
    columns = [f"{expr} AS {name}" for name, expr in exprs.items()]
    return pairs.selectExpr(
        "user_id",
        "movie_id",
        *columns,
        *(rating_blocks.ERROR_COLUMNS if has_holdout else ()),
    )
