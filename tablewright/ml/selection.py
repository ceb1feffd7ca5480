"""Cross-validation and penalty search on per-fold moments, without rescanning the data."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add
from statistics import fmean, pstdev
from typing import NamedTuple

from tablewright.ml.linear import LinearFit, Moments

FitMethod = Callable[[Moments, float], LinearFit]


class CrossValidationResult(NamedTuple):
    """The held-out R2 of each fold for one ``alpha``; None where it is undefined."""

    alpha: float
    r2_by_fold: dict[int, float | None]

    @property
    def scores(self) -> list[float]:
        """The R2 values that are defined."""
        return [r2 for r2 in self.r2_by_fold.values() if r2 is not None]

    @property
    def mean_r2(self) -> float | None:
        """Unweighted mean of the scores."""
        return fmean(self.scores) if self.scores else None

    @property
    def sd_r2(self) -> float | None:
        """Population standard deviation of the scores."""
        return pstdev(self.scores) if self.scores else None


def cross_validate(
    folds: Mapping[int, Moments],
    fit_method: FitMethod = Moments.ridge,
    alpha: float = 0.0,
) -> CrossValidationResult:
    """Score each fold with a model fitted on the remaining folds. Defaults to ordinary least squares."""
    scores = {}
    for fold_id, held_out in sorted(folds.items()):
        train_folds = [
            moments
            for other_id, moments in sorted(folds.items())
            if other_id != fold_id
        ]
        scores[fold_id] = (
            held_out.r2(fit_method(reduce(add, train_folds), alpha))
            if train_folds
            else None
        )
    return CrossValidationResult(alpha, scores)


def search_penalty(
    folds: Mapping[int, Moments], fit_method: FitMethod, alphas: Sequence[float]
) -> tuple[list[CrossValidationResult], CrossValidationResult]:
    """Cross-validate each penalty. Return all trials and the best one, breaking ties by the smallest penalty."""
    trials = [cross_validate(folds, fit_method, alpha) for alpha in alphas]
    return trials, max(
        trials,
        key=lambda trial: (bool(trial.scores), trial.mean_r2 or 0.0, -trial.alpha),
    )
