"""Linear regression from sufficient statistics.

One scan sums the cross products of features and label, optionally per fold. Only a row's non-zero features are
multiplied, so its cost does not grow with the number of levels. The sums determine the ordinary least squares (OLS),
ridge and lasso fit on any set of folds as well as each fit's error on any other. A ten-fold search over
four penalties thus costs one scan, not eighty. The dense Gram matrix is materialized only when fitting.
"""

import json
from collections import defaultdict
from contextlib import suppress
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import nested_literal, quoted
from tablewright.ml.encoding import ColumnEncoding, Encoder

_EPSILON = 1e-12
_MIN_STABLE_PIVOT = 1e-3
_MAX_LASSO_ITERATIONS = 10_000


class LinearFit(NamedTuple):
    """The weights of a linear model."""

    coefficients: np.ndarray
    intercept: float


@dataclass(frozen=True)
class Moments:
    """Sums over a set of rows of all pairwise products of ``(features..., label - label_shift, 1)``.

    They form a symmetric Gram matrix of the given ``size``, stored in coordinate (COO) format as the ``sums`` at
    indices ``(i, j)``, which may repeat.
    """

    size: int
    i: np.ndarray
    j: np.ndarray
    sums: np.ndarray
    label_shift: float

    def __add__(self, other: "Moments") -> "Moments":
        coo_arrays = [
            np.concatenate([getattr(self, attr), getattr(other, attr)])
            for attr in ("i", "j", "sums")
        ]
        return Moments(self.size, *coo_arrays, self.label_shift)

    @property
    def rows(self) -> int:
        """Number of rows summed."""
        return round(self._line(-1)[-1])

    def least_squares(self) -> LinearFit:
        """Fit ordinary least squares, returning the minimum-norm coefficients if the solution is not unique."""
        correlations, target, norms, nonconstant = self._standardized()
        solution, null_space = _solve_normal_equations(correlations, target)
        weights, (null_basis, _) = solution / norms, np.linalg.qr(
            null_space / norms[:, None]
        )
        return self._fit(nonconstant, weights - null_basis @ (null_basis.T @ weights))

    def ridge(self, alpha: float) -> LinearFit:
        """Minimize the sum of squared errors plus ``alpha`` times the sum of squared coefficients."""
        if alpha == 0:
            return self.least_squares()
        correlations, target, norms, nonconstant = self._standardized()
        return self._fit(
            nonconstant,
            np.linalg.solve(correlations + np.diag(alpha / norms**2), target) / norms,
        )

    def lasso(self, alpha: float) -> LinearFit:
        """Minimize ``lasso_objective``. Unselected features get a coefficient of exactly 0."""
        if alpha == 0:
            return self.least_squares()
        correlations, target, norms, nonconstant = self._standardized()
        return self._fit(
            nonconstant,
            _coordinate_descent(correlations, target, alpha * self.rows) / norms,
        )

    def lasso_objective(self, fit: LinearFit, alpha: float) -> float:
        """Return half the mean squared error, plus ``alpha`` times the L1 norm of the weights of unit-norm features."""
        _, _, norms, nonconstant = self._standardized()
        return self.squared_error(fit) / (2 * self.rows) + alpha * float(
            norms @ np.abs(fit.coefficients[nonconstant])
        )

    def squared_error(self, fit: LinearFit) -> float:
        """Return a fit's sum of squared errors on these rows."""
        residual = np.concatenate(
            [-fit.coefficients, [1.0, self.label_shift - fit.intercept]]
        )
        return max(float(self.sums @ (residual[self.i] * residual[self.j])), 0.0)

    def r2(self, fit: LinearFit) -> float | None:
        """Return the fraction of label variance that a fit explains on these rows, or None if the label is constant."""
        sum_squares, label_sum = self._line(-2)[-2:].tolist()
        ss_total = sum_squares - label_sum * label_sum / max(self.rows, 1)
        return (
            1 - self.squared_error(fit) / ss_total
            if ss_total > _EPSILON * sum_squares
            else None
        )

    def _line(self, row_index: int) -> np.ndarray:
        mask = self.i == row_index % self.size
        return np.bincount(self.j[mask], self.sums[mask], self.size).astype(float)

    def _standardized(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Build the normal equations of the non-constant features, scaled to unit norm so rare levels are not lost."""
        gram = np.zeros((self.size, self.size))
        totals = self._line(-1)
        np.add.at(gram, (self.i, self.j), self.sums)
        tolerance = _EPSILON * gram.diagonal()[:-2]
        gram -= np.outer(totals, totals / max(self.rows, 1))
        nonconstant = np.flatnonzero(gram.diagonal()[:-2] > tolerance)
        norms = np.sqrt(gram.diagonal()[nonconstant])
        return (
            gram[np.ix_(nonconstant, nonconstant)] / norms / norms[:, None],
            gram[nonconstant, -2] / norms,
            norms,
            nonconstant,
        )

    def _fit(self, nonconstant: np.ndarray, weights: np.ndarray) -> LinearFit:
        coefficients = np.zeros(self.size - 2)
        coefficients[nonconstant] = weights
        means = self._line(-1)[:-1] / max(self.rows, 1)
        return LinearFit(
            coefficients,
            float(self.label_shift + means[-1] - means[:-1] @ coefficients),
        )


def collect_moments(
    encoded_df: DataFrame, encoder: Encoder, group_expr: str = "0"
) -> dict[int, Moments]:
    """Compute the moments for each value of ``group_expr``, a SQL integer expression, in one scan of encoded rows.

    Looking up a group without rows returns empty moments.
    """
    size = encoder.width + 2
    shift = encoder.label.mean
    entries = [(slot, quoted(name)) for name, slot in encoder.scaled_columns.items()]
    entries += [(quoted(name), "1D") for name in encoder.slot_columns]
    entries += [
        (size - 2, f"{quoted(encoder.label.name)} - {shift!r}D"),
        (size - 1, "1D"),
    ]
    slots, values = (f"array({', '.join(map(str, exprs))})" for exprs in zip(*entries))
    pairs = [
        {"a": a, "b": b}
        for a, b in combinations_with_replacement(range(len(entries)), 2)
    ]
    gram_entries = (
        encoded_df.selectExpr(
            f"inline(array(struct(bigint({group_expr}) AS part, {slots} AS slots, {values} AS numbers)))"
        )
        .select("*", F.inline(nested_literal(pairs, "array<struct<a: int, b: int>>")))
        .selectExpr(
            "part",
            "slots[a] AS i",
            "slots[b] AS j",
            "numbers[a] * numbers[b] AS product",
        )
        .filter("i IS NOT NULL AND j IS NOT NULL")
        .groupBy("part", "i", "j")
        .agg(F.sum("product"))
        .toArrow()
    )
    groups, i, j, sums = (column.to_numpy() for column in gram_entries.columns)

    def build_moments(mask: np.ndarray) -> Moments:
        off_diagonal = mask & (i != j)
        upper = Moments(size, i[mask], j[mask], sums[mask], shift)
        return upper + Moments(
            size, j[off_diagonal], i[off_diagonal], sums[off_diagonal], shift
        )

    moments_by_group = {
        group_id: build_moments(groups == group_id)
        for group_id in np.unique(groups).tolist()
    }
    return defaultdict(
        lambda: build_moments(np.zeros(len(groups), bool)), moments_by_group
    )


class SignatureError(ValueError):
    """Raised when a DataFrame's schema does not match the inputs that a model was trained on."""


@dataclass(frozen=True)
class LinearModel:
    """An encoder and weights: everything needed for batch or streaming prediction on raw rows."""

    encoder: Encoder
    fit: LinearFit

    @property
    def is_trained(self) -> bool:
        """Whether the model had at least one training row."""
        return self.encoder.training_rows > 0

    @property
    def signature(self) -> dict[str, dict[str, str]]:
        """Names and SQL types of the model's inputs and of its output."""
        inputs = {encoding.name: encoding.sql_type for encoding in self.encoder.columns}
        return {"inputs": inputs, "outputs": {"prediction": "double"}}

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``unseen_fields``. An unseen level is treated as its column's first (reference) level.

        The prediction is null if a numeric input is null or the model had no training rows.
        """
        self._check_signature(dict(df.dtypes))
        weights = self.fit.coefficients.tolist()
        terms = [f"{self.fit.intercept!r}D" if self.is_trained else "double(NULL)"]
        terms += [
            f"{weights[slot]!r}D * {quoted(name)}"
            for name, slot in self.encoder.scaled_columns.items()
        ]
        terms += [
            f"ifnull(get(_weights, {quoted(name)}), 0D)"
            for name in self.encoder.slot_columns
        ]
        return (
            self.encoder.transform(df)
            .withColumn("_weights", nested_literal(weights, "array<double>"))
            .selectExpr(
                *map(quoted, df.columns),
                f"{' + '.join(terms)} AS prediction",
                "unseen_fields",
            )
        )

    def to_json(self) -> str:
        """Serialize the model to a self-contained JSON document."""
        weights = {
            "coefficients": self.fit.coefficients.tolist(),
            "intercept": self.fit.intercept,
        }
        return json.dumps(
            {"signature": self.signature, "encoder": asdict(self.encoder), **weights},
            indent=1,
        )

    @classmethod
    def from_json(cls, text: str) -> "LinearModel":
        """Deserialize a model from the output of ``to_json``."""
        payload = json.loads(text)
        encoder_dict = payload["encoder"]
        columns = [ColumnEncoding(**encoding) for encoding in encoder_dict["columns"]]
        encoder = Encoder(
            columns,
            ColumnEncoding(**encoder_dict["label"]),
            encoder_dict["training_rows"],
        )
        return cls(
            encoder,
            LinearFit(
                np.array(payload["coefficients"], dtype=float), payload["intercept"]
            ),
        )

    def _check_signature(self, dtypes: dict[str, str]) -> None:
        mismatches = [
            f"{name} must be {expected_type} but is {dtypes.get(name, 'absent')}"
            for name, expected_type in self.signature["inputs"].items()
            if dtypes.get(name) != expected_type
            and (dtypes.get(name), expected_type) != ("int", "bigint")
        ]
        if mismatches:
            raise SignatureError(
                "The input does not fit the model: " + "; ".join(mismatches)
            )


def _solve_normal_equations(
    correlations: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm solution of the normal equations and a basis of their null space."""
    with suppress(np.linalg.LinAlgError):
        if (
            np.linalg.cholesky(correlations).diagonal().min(initial=1.0)
            > _MIN_STABLE_PIVOT
        ):
            return np.linalg.solve(correlations, target), np.zeros((len(target), 0))
    eigvals, eigvecs = np.linalg.eigh(correlations)
    nonzero = eigvals > _EPSILON * len(eigvals)
    return (
        eigvecs[:, nonzero] @ (eigvecs[:, nonzero].T @ target / eigvals[nonzero]),
        eigvecs[:, ~nonzero],
    )


def _coordinate_descent(
    correlations: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve the lasso on unit-norm features using covariance updates (Friedman, Hastie and Tibshirani, 2010).

    The weights' signs stabilize quickly but convergence is slow after that, so an iteration that changes
    no sign is followed by an exact solve on the active set.
    """
    weights = np.zeros(len(target))
    tolerance = 1e-11 * np.abs(target).max(initial=penalty)
    for _ in range(_MAX_LASSO_ITERATIONS):
        prev_weights = weights.copy()
        for j, row in enumerate(correlations):
            unpenalized = target[j] - row @ weights + weights[j]
            weights[j] = unpenalized - min(max(unpenalized, -penalty), penalty)
        if np.abs(weights - prev_weights).max(initial=0.0) <= tolerance:
            return np.where(np.abs(weights) > tolerance, weights, 0.0)
        if np.array_equal(np.sign(weights), np.sign(prev_weights)):
            _solve_active_set(correlations, target, penalty, weights)
    raise ArithmeticError(
        f"The lasso did not converge in {_MAX_LASSO_ITERATIONS} sweeps."
    )


def _solve_active_set(
    correlations: np.ndarray, target: np.ndarray, penalty: float, weights: np.ndarray
) -> None:
    """Minimize the objective over the non-zero weights in place, dropping any that reach zero from the active set."""
    while len(active := np.flatnonzero(weights)):
        submatrix = correlations[np.ix_(active, active)]
        current = weights[active]
        newton_step, null_space = _solve_normal_equations(
            submatrix, target[active] - penalty * np.sign(current) - submatrix @ current
        )
        # Weight can be shifted among collinear features without changing the fit until one of them reaches zero.
        direction = -null_space @ (null_space.T @ np.sign(current))
        max_step = np.inf
        if np.abs(direction).max() < 1e-9:
            direction, max_step = newton_step, 1.0
        steps_to_zero = np.divide(
            -current,
            direction,
            out=np.full(len(direction), np.inf),
            where=current * direction < 0,
        )
        weights[active] += min(steps_to_zero.min(), max_step) * direction
        if steps_to_zero.min() > max_step:
            return
        weights[active[steps_to_zero.argmin()]] = 0.0
