"""Probability helpers used when ranking contenders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A missing qualifying slot is scored as the back of the grid.
BACK_OF_GRID = 99


def round_probability(p: Column, digits: int = 4) -> Column:
    """Round half to even, as the published probabilities are."""
    return F.bround(p, digits)


def standin_score(form_points: Column, grid: Column) -> Column:
    """A fixed, model-free score used to check ranking and metrics code.

    Rises with recent points and falls with the start slot:
    ``(form + 11) / (form + 11 + 13 * max(grid, 1))``; a missing slot counts as
    the back of the grid.
    """
    g = F.coalesce(grid.cast("double"), F.lit(float(BACK_OF_GRID)))
    num = form_points + F.lit(11.0)
    return num / (num + F.lit(13.0) * F.greatest(g, F.lit(1.0)))
