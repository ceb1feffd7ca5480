"""Compare moment-based solvers with row-based references on small samples with collinear features."""

import numpy as np
import pytest

from tablewright.ml.encoding import Encoder
from tablewright.ml.linear import LinearModel, Moments, collect_moments
from tablewright.ml.selection import cross_validate, search_penalty
from tests.brute_force import regression


def compute_moments(x: np.ndarray, y: np.ndarray, shift: float = 990.0) -> Moments:
    augmented = np.column_stack([x, y - shift, np.ones(len(y))])
    gram = augmented.T @ augmented
    return Moments(len(gram), *gram.nonzero(), gram[gram != 0], shift)


def awkward_problem(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    num_rows = int(rng.choice([1, 2, 3, 8, 20, 60]))
    numeric = rng.normal(size=(num_rows, 3))
    one_hot = np.eye(12)[rng.integers(0, 12, num_rows)]
    collinear = [
        np.full(num_rows, 0.1),
        numeric[:, 0] - 3 * numeric[:, 1],
        one_hot[:, 0],
    ]
    x = np.column_stack([numeric, one_hot, *collinear])
    return x, 1000 + x @ rng.normal(scale=300, size=x.shape[1]) + rng.normal(
        scale=50, size=num_rows
    )


@pytest.mark.parametrize("alpha", [0.0, 0.1, 1.0])
def test_ridge_and_minimum_norm_ols_match_reference(alpha):
    for x, y in map(awkward_problem, range(200)):
        fit, (weights, intercept) = compute_moments(x, y).ridge(
            alpha
        ), regression.ridge(x, y, alpha)
        assert [*fit.coefficients, fit.intercept] == pytest.approx(
            [*weights, intercept], rel=1e-7, abs=1e-5
        )


@pytest.mark.parametrize("alpha", [0.1, 1.0, 30.0])
def test_lasso_satisfies_kkt_conditions(alpha):
    for x, y in map(awkward_problem, range(200)):
        weights, intercept = compute_moments(x, y).lasso(alpha)
        centred = x - x.mean(axis=0)
        neg_gradient = centred.T @ (y - x @ weights - intercept) / len(y)
        penalty = alpha * np.linalg.norm(centred, axis=0)
        assert np.all(np.abs(neg_gradient) <= penalty + 1e-6)
        assert neg_gradient[weights != 0] == pytest.approx(
            (penalty * np.sign(weights))[weights != 0], abs=1e-6
        )


def test_r2_is_undefined_for_constant_or_single_fold():
    x = np.arange(9.0)[:, None]
    varying_fold = compute_moments(x, x[:, 0] ** 2)
    constant_fold = compute_moments(x, np.full(9, 0.1))
    assert cross_validate({0: varying_fold}).r2_by_fold == {0: None}
    result = cross_validate({0: varying_fold, 4: constant_fold})
    assert result.r2_by_fold[4] is None and (result.mean_r2, result.sd_r2) == (
        result.r2_by_fold[0],
        0.0,
    )


def test_penalty_search_falls_back_to_smallest_alpha_without_scores():
    assert search_penalty({}, Moments.lasso, [1.0, 0.1, 0.5])[1].alpha == 0.1


def test_fits_high_cardinality_feature_from_sparse_moments(spark):
    sales_df = spark.range(20_000).selectExpr(
        "id % 5000 AS store", "double(hash(id) % 100) AS x"
    )
    sales_df = sales_df.selectExpr("*", "3 * x + store % 17 AS sales")
    encoder = Encoder.fit(sales_df, ["x", "store"], ["store"], "sales")
    moments = collect_moments(encoder.transform(sales_df), encoder)[0]
    assert len(moments.sums) < 10 * encoder.width
    model = LinearModel(encoder, moments.ridge(1e-9))
    assert (
        model.predict(sales_df)
        .filter("abs(prediction - sales) < 1e-3 AND unseen_fields = 0")
        .count()
        == 20_000
    )
    unseen_stores_df = spark.sql(
        "SELECT explode(array(-1L, 5000L, NULL)) AS store, 0D AS x"
    )
    assert [row.unseen_fields for row in model.predict(unseen_stores_df).collect()] == [
        1,
        1,
        1,
    ]
    with pytest.raises(ValueError, match="over 100 levels"):
        Encoder.fit(sales_df, ["store"], ["store"], "sales", max_levels=100)
