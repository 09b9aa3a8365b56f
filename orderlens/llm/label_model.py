"""A model of overlapping labellers that vote or abstain, without truth.

Each labeller votes ``1`` (good), ``-1`` (bad) or ``0`` (abstains).
Expectation-maximisation estimates how often each is right about good and
about bad rows, and how common good rows are.  It needs only how many rows
share each combination of votes, a table whose size depends on the number of
labellers and not on the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Good rows are taken to be common, and to get few bad votes.  A bad row
#: usually fails in one way and passes elsewhere, so labellers may miss most
#: bad rows, and a good vote never counts for much.
START_GOOD = 0.8
START_RIGHT_GOOD, START_RIGHT_BAD = 0.98, 0.5
_BOUNDS_GOOD, _BOUNDS_BAD = (0.98, 0.998), (0.1, 0.5)
_ROUNDS = 100


@dataclass(frozen=True)
class LabelModel:
    """``good``: share of good rows.  ``right_good[k]`` and ``right_bad[k]``:
    how often labeller k is right about them when it votes."""

    good: float
    right_good: tuple[float, ...]
    right_bad: tuple[float, ...]

    def weights(self) -> list[tuple[float, float]]:
        """Log-odds that a good and a bad vote of each labeller add."""
        return [
            (math.log(g / (1 - b)), math.log((1 - g) / b))
            for g, b in zip(self.right_good, self.right_bad)
        ]

    def probability(self, votes: list[int]) -> float:
        odds = math.log(self.good / (1 - self.good)) + sum(
            up if v > 0 else down if v < 0 else 0.0 for v, (up, down) in zip(votes, self.weights())
        )
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))

    def probability_column(self, votes: list[Column]) -> Column:
        """Probability that a row is good, from its votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for vote, (up, down) in zip(votes, self.weights()):
            odds = odds + F.when(vote > 0, up).when(vote < 0, down).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def count_votes(df: DataFrame, votes: list[Column]) -> list[tuple[list[int], int]]:
    """Rows per combination of votes: at most three to the power of the
    number of labellers, whatever the table's size."""
    names = [f"v{k}" for k in range(len(votes))]
    counts = df.select(*[v.alias(n) for v, n in zip(votes, names)]).groupBy(*names).count()
    return sorted(([r[n] for n in names], r["count"]) for r in counts.collect())


def fit_label_model(patterns: list[tuple[list[int], int]], labellers: int) -> LabelModel:
    """Estimates the model from counted vote combinations.  Without rows, the
    starting values stay."""
    model = LabelModel(START_GOOD, (START_RIGHT_GOOD,) * labellers, (START_RIGHT_BAD,) * labellers)
    total = sum(n for _, n in patterns)
    for _ in range(_ROUNDS if total else 0):
        share = [(votes, n, model.probability(votes)) for votes, n in patterns]
        right = []
        for sign, start, (least, most) in (
            (1, START_RIGHT_GOOD, _BOUNDS_GOOD), (-1, START_RIGHT_BAD, _BOUNDS_BAD),
        ):
            # Two rows of the starting value steady labellers that rarely vote.
            hits, cast = [2 * start] * labellers, [2.0] * labellers
            for votes, n, p in share:
                weight = n * (p if sign > 0 else 1 - p)
                for k, vote in enumerate(votes):
                    if vote:
                        cast[k] += weight
                        hits[k] += weight * (vote == sign)
            right.append(tuple(min(most, max(least, h / c)) for h, c in zip(hits, cast)))
        good = (sum(n * p for _, n, p in share) + 1) / (total + 2)
        new = LabelModel(min(0.999, max(0.5, good)), *right)
        moved = max(abs(a - b) for a, b in zip((new.good, *new.right_good, *new.right_bad),
                                               (model.good, *model.right_good, *model.right_bad)))
        model = new
        if moved < 1e-7:
            break
    return model
