"""Weekly sales regression models. Fitting, cross-validation and evaluation share one scan of the encoded data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.ml.linear import LinearFit, LinearModel, Moments, collect_moments
from tablewright.ml.selection import (
    CrossValidationResult,
    cross_validate,
    search_penalty,
)
from tablewright.plans.stores.preparation import NUM_FOLDS, EncodedSales
from tablewright.plans.stores.tables import LABEL
from tablewright.sources.tables import create_literal_table

ALPHAS = (0.0, 0.1, 0.5, 1.0)
METHODS = {"linear": Moments.ridge, "ridge": Moments.ridge, "lasso": Moments.lasso}
_TEST_GROUP = -1


class TunedModel(NamedTuple):
    """Grid search results and the model refitted on the full training set with the best penalty."""

    name: str
    trials: list[CrossValidationResult]
    best: CrossValidationResult
    fit: LinearFit


class SalesStudy:
    """Fit and evaluate weekly sales models. Coefficient tables are empty if the training set is empty."""

    def __init__(self, lines: DataFrame, seed: int = 0):
        self.spark = lines.sparkSession
        self.lines = EncodedSales(lines, seed)
        self.encoder = self.lines.encoder
        moments = collect_moments(
            self.lines.accepted, self.encoder, f"ifnull(fold, {_TEST_GROUP})"
        )
        self.folds = {
            fold: moments[fold] for fold in range(NUM_FOLDS) if moments[fold].rows
        }
        self.training = sum((moments[fold] for fold in range(1, NUM_FOLDS)), moments[0])
        self.test = moments[_TEST_GROUP]

    def tune(self, name: str, alphas: Sequence[float] = ALPHAS) -> TunedModel:
        """Select the ``ridge`` or ``lasso`` penalty by cross-validation; ``linear`` is unregularized."""
        trials, best_trial = search_penalty(
            self.folds, METHODS[name], [0.0] if name == "linear" else alphas
        )
        return TunedModel(
            name, trials, best_trial, METHODS[name](self.training, best_trial.alpha)
        )

    def predictions(self) -> DataFrame:
        """Return the OLS prediction for every encoded row."""
        predictions_df = LinearModel(
            self.encoder, self.training.least_squares()
        ).predict(self.lines.clean)
        return predictions_df.filter("unseen_fields = 0").select(
            "row_id", "split", LABEL, "prediction"
        )

    def coefficient_ranking(self) -> DataFrame:
        """Rank features by the absolute value of their OLS coefficients."""
        weights = sorted(
            self._weights(self.training.least_squares())[:-1],
            key=lambda pair: (-abs(pair[1]), pair[0]),
        )
        rows = [
            (name, weight, abs(weight), rank)
            for rank, (name, weight) in enumerate(weights, 1)
        ]
        return create_literal_table(
            self.spark,
            rows,
            "feature string, coefficient double, magnitude double, rank_no int",
        )

    def ridge_coefficients(self, alpha: float = 1.0) -> DataFrame:
        """Return the ridge regression coefficients."""
        return create_literal_table(
            self.spark,
            self._weights(self.training.ridge(alpha)),
            "feature string, coefficient double",
        )

    def lasso_coefficients(self, alpha: float = 1.0) -> DataFrame:
        """Return the lasso regression coefficients and the final objective value."""
        fit = self.training.lasso(alpha)
        objective = (
            self.training.lasso_objective(fit, alpha) if self.training.rows else None
        )
        rows = [(*weight, objective) for weight in self._weights(fit)]
        return create_literal_table(
            self.spark, rows, "feature string, coefficient double, objective double"
        )

    def cross_validation(self) -> DataFrame:
        """Return the OLS model's R2 per fold, with the mean and standard deviation across folds."""
        result = cross_validate(self.folds)
        rows = [
            (fold, self.folds[fold].rows, r2, result.mean_r2, result.sd_r2)
            for fold, r2 in result.r2_by_fold.items()
        ]
        return create_literal_table(
            self.spark,
            rows,
            "fold int, row_count bigint, r2 double, mean_r2 double, sd_r2 double",
        )

    def trials(self, model: TunedModel) -> DataFrame:
        """Return the cross-validation score of each candidate penalty."""
        rows = [
            (
                trial_number,
                trial.alpha,
                len(trial.scores),
                trial.mean_r2,
                trial is model.best,
            )
            for trial_number, trial in enumerate(model.trials, 1)
        ]
        return create_literal_table(
            self.spark,
            rows,
            "candidate int, alpha double, folds int, mean_r2 double, is_best boolean",
        )

    def coefficients(self, models: Sequence[TunedModel]) -> DataFrame:
        """Return each tuned model's coefficients by feature name."""
        rows = [
            (model.name, model.best.alpha, *weight)
            for model in models
            for weight in self._weights(model.fit)
        ]
        return create_literal_table(
            self.spark,
            rows,
            "model string, alpha double, feature string, coefficient double",
        )

    def comparison(self, models: Sequence[TunedModel]) -> DataFrame:
        """Return each tuned model's cross-validation, training and test R2, and its train-test gap."""
        rows = []
        for model in models if self.training.rows else []:
            train_r2 = self.training.r2(model.fit)
            test_r2 = self.test.r2(model.fit)
            overfit_gap = None if None in (train_r2, test_r2) else train_r2 - test_r2
            row_counts = (self.training.rows, self.test.rows)
            rows.append(
                (
                    model.name,
                    model.best.alpha,
                    *row_counts,
                    model.best.mean_r2,
                    train_r2,
                    test_r2,
                    overfit_gap,
                )
            )
        return create_literal_table(
            self.spark,
            rows,
            "model string, alpha double, train_rows bigint, test_rows bigint, "
            "cv_r2 double, train_r2 double, test_r2 double, overfit_gap double",
        )

    def _weights(self, fit: LinearFit) -> list[tuple[str, float]]:
        feature_names = [feature.name for feature in self.encoder.features]
        return (
            [
                *zip(feature_names, fit.coefficients.tolist()),
                ("intercept", fit.intercept),
            ]
            if self.training.rows
            else []
        )
