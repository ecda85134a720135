"""Apply a transformation iteratively until it converges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from reelstats.workspace import RollingStage


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_unconverged: Column,
    steps_per_check: int = 1,
) -> DataFrame:
    """Apply ``step`` until no row matches ``is_unconverged``, with no iteration limit.

    The state is written to shared storage at every convergence check, which truncates the lineage
    and limits recomputation after an executor is lost. Several steps per check suit a ``step`` that
    reads its input once and leaves converged rows unchanged. Only the latest state is retained, so
    storage use does not grow with the number of iterations.
    """
    rolling_stage = RollingStage()
    while True:
        for _ in range(steps_per_check):
            state = step(state)
        state = rolling_stage.advance(state)
        if state.where(is_unconverged).isEmpty():
            return state
