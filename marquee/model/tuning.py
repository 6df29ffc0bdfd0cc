"""Grid search over ALS rank and regularisation, evaluated on a validation set."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, lit

from marquee.model.matrix import AlsSettings, RatingMatrix
from marquee.model.training import compute_rmse_by_iteration, fit_final_state
from marquee.plans.parallel import run_concurrently
from marquee.plans.ranking import top_k_rows
from marquee.plans.totals import union_by_name
from marquee.plans.workspace import checkpoint


def tune_als(
    ratings: DataFrame,
    ranks: Sequence[int] = (10, 20),
    reg_params: Sequence[float] = (0.1, 0.2),
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compute the validation RMSE for every combination of ``ranks`` and ``reg_params``, and flag the best.

    ``ratings`` must be complete, with a boolean ``held_out`` column marking the validation set. Ties go to the
    simpler model. Trials run concurrently and share one cached rating matrix.
    """
    grid = [
        replace(settings, rank=rank, reg_param=reg_param)
        for rank, reg_param in product(ranks, reg_params)
    ]
    with RatingMatrix(ratings, replace(settings, rank=max(ranks))) as matrix:
        trials = run_concurrently(
            [partial(_evaluate_params, matrix, params) for params in grid]
        )
    order = [asc_nulls_last("validation_rmse"), "rank", desc("reg_param")]
    return top_k_rows(union_by_name(*trials), order, len(grid)).selectExpr(
        *trials[0].columns, "list_rank = 1 AS is_best"
    )


def _evaluate_params(matrix: RatingMatrix, settings: AlsSettings) -> DataFrame:
    final_state = fit_final_state(matrix, settings).withColumn(
        "iteration", lit(settings.max_iter)
    )
    trial = compute_rmse_by_iteration(matrix, final_state, settings).selectExpr(
        f"{settings.rank} AS rank",
        f"{settings.reg_param}D AS reg_param",
        "coalesce(max(train_rows), 0) AS fit_rows",
        "coalesce(max(test_rows), 0) AS validation_rows",
        "max(test_rmse) AS validation_rmse",
    )
    return checkpoint(trial)
