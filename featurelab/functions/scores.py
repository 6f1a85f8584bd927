"""Expressions that convert per-class margins to probabilities and a predicted class.

Input lists have one column per class. A null means the class is missing from the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this margin, the sigmoid equals e^margin at double precision.
_SIGMOID_TAIL_THRESHOLD = -40.0


def max_non_null(values: Sequence[Column]) -> Column:
    """Return the largest non-null value."""
    return F.greatest(*values) if len(values) > 1 else values[0]


def argmax_class(
    scores: Sequence[Column], classes: Sequence[int], max_score: Column | None = None
) -> Column:
    """Return the highest-scoring class, the first on ties. `max_score` may be precomputed."""
    max_score = max_non_null(scores) if max_score is None else max_score
    return F.coalesce(
        *[F.when(score == max_score, label) for score, label in zip(scores, classes)]
    )


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function."""
    return 1 / (1 + F.exp(-margin))


def scaled_sigmoid(margin: Column, max_margin: Column) -> Column:
    """Return a weight proportional to `sigmoid(margin)`, given the maximum margin over classes.

    When all margins are very negative, they are shifted by the same amount to avoid underflow.
    """
    shifted = F.when(
        max_margin < _SIGMOID_TAIL_THRESHOLD,
        margin - max_margin + _SIGMOID_TAIL_THRESHOLD,
    )
    return sigmoid(shifted.otherwise(margin))


def sum_non_null(values: Sequence[Column]) -> Column:
    """Sum the non-null values pairwise to keep the expression tree shallow."""
    if len(values) == 1:
        return F.coalesce(values[0], F.lit(0.0))
    mid = (len(values) + 1) // 2
    return sum_non_null(values[:mid]) + sum_non_null(values[mid:])
