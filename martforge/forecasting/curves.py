"""Least-squares trend and seasonality fitting for a single daily time series.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise linear trend with
a Laplace prior on slope changes, and Fourier terms for seasonality. Seasonality is multiplicative
here, since effects such as weekend dips scale with revenue as a shop grows.
"""

import logging
import sys

import numpy as np
from pyspark import cloudpickle

CHANGEPOINTS = 0.8 * np.arange(1, 26) / 25
CHANGEPOINT_PRIOR_SCALE = 0.05
# Per seasonality: period in days, Fourier order, and prior scale of the first-order coefficients.
WEEKLY, YEARLY = (7, 3, 0.15), (365.25, 6, 0.015)
YEARLY_FROM_DAYS = 730
RECENT_DAYS = 90
# With fewer recent selling days than this, the recent level is too unreliable to clamp a forecast to.
MIN_SELLING_DAYS = 20
OUTLIER_THRESHOLD = 3
FIT_ITERATIONS = 5
INTERVAL_QUANTILES = (0.1, 0.9)


def fit_trend(values: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a piecewise linear trend by minimising half the squared error plus an L1 penalty on slope changes.

    Values are scaled to a maximum of 1 and time to [0, 1]. The penalty weight is the MSE of a linear
    fit divided by ``CHANGEPOINT_PRIOR_SCALE``, so noisier series are regularised more strongly.
    Returns the fitted values in their original units and the minimum objective value.
    """
    scaled = values / values.max()
    basis = _trend_basis(len(values), len(values))
    linear_basis = basis[:, :2]
    penalty = (
        np.mean((scaled - linear_basis @ np.linalg.lstsq(linear_basis, scaled)[0]) ** 2)
        / CHANGEPOINT_PRIOR_SCALE
    )
    linear_coefs, slope_changes = _fit_with_hinges(
        linear_basis, basis[:, 2:], scaled, penalty
    )
    fitted = basis @ np.r_[linear_coefs, slope_changes]
    return (
        fitted * values.max(),
        np.sum((scaled - fitted) ** 2) / 2 + penalty * np.abs(slope_changes).sum(),
    )


def forecast(
    history: np.ndarray, horizon: int, max_change: float | None = None
) -> np.ndarray:
    """Return a ``(3, horizon)`` array: the point forecast and the lower and upper bounds of its 80% interval.

    The forecast level is a weighted average of the extrapolated trend and the recent level. The last
    20% of the history has no changepoints, so the trend alone overshoots after a recent slowdown.
    Shorter histories give the trend less weight.

    If the forecast mean differs from the recent mean by more than a factor of ``max_change`` (when set), it is
    rescaled to just within that limit, with a warning. This requires ``MIN_SELLING_DAYS`` recent days with sales.
    """
    num_days = len(history)
    if not history[-RECENT_DAYS:].any():
        return np.zeros((3, horizon))
    trend, seasonal, clipped = _decompose(history / history.max(), horizon)
    recent_level = np.mean((clipped / seasonal[:num_days])[-RECENT_DAYS:])
    trend_weight = num_days / (num_days + horizon) / 2
    level = recent_level + trend_weight * (trend[num_days:] - recent_level)
    point_forecast = level * seasonal[num_days:] * history.max()
    if max_change and np.count_nonzero(history[-RECENT_DAYS:]) >= MIN_SELLING_DAYS:
        ratio = point_forecast.mean() / history[-RECENT_DAYS:].mean()
        limit = max_change * (1 - 1e-9)
        if not 1 / limit <= ratio <= limit:
            logging.getLogger(__name__).warning(
                "A forecast of %.2f times the recent level was held back.", ratio
            )
            point_forecast *= np.clip(ratio, 1 / limit, limit) / ratio

    relative_errors = (history / history.max() / (trend * seasonal)[:num_days] - 1)[
        -4 * RECENT_DAYS :
    ]
    level_uncertainty = np.abs(trend[num_days:] - recent_level) / level / 2
    lower_margin, upper_margin = np.hypot(
        np.quantile(relative_errors, INTERVAL_QUANTILES)[:, None], level_uncertainty
    )
    return point_forecast * np.array(
        [np.ones(horizon), np.maximum(1 - lower_margin, 0), 1 + upper_margin]
    )


def _decompose(
    values: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trend and seasonal factors over the history and horizon, and the values with outliers clipped.

    Each iteration is a joint Gauss-Newton step on trend and seasonality. Fitting them alternately
    would mistake a single year's slope change for seasonality.
    """
    num_days = len(values)
    basis = _trend_basis(num_days, num_days + horizon)
    fourier, prior_scales = _fourier_terms(
        num_days + horizon,
        [WEEKLY, YEARLY] if num_days >= YEARLY_FROM_DAYS else [WEEKLY],
    )
    prior = np.hstack([np.zeros((len(prior_scales), 2)), np.diag(1 / prior_scales)])
    trend = np.full(num_days + horizon, values.mean())
    seasonal = np.ones(num_days + horizon)
    clipped = values
    sigma = np.full(num_days, values.std() + 1e-3)
    for _ in range(FIT_ITERATIONS):
        level = trend[:num_days]
        factor = seasonal[:num_days]
        trend_jac = basis[:num_days] * (factor / sigma)[:, None]
        seasonal_jac = fourier[:num_days] * (level / sigma)[:, None]
        coefs, slope_changes = _fit_with_hinges(
            np.vstack([np.hstack([trend_jac[:, :2], seasonal_jac]), prior]),
            np.pad(trend_jac[:, 2:], ((0, len(prior)), (0, 0))),
            np.pad((clipped + level * (factor - 1)) / sigma, (0, len(prior))),
            1 / CHANGEPOINT_PRIOR_SCALE,
        )
        trend = np.maximum(basis @ np.r_[coefs[:2], slope_changes], values.mean() / 10)
        seasonal = np.maximum(1 + fourier @ coefs[2:], 0.05)
        # Daily revenue is a sum over orders, so its noise scales with the square root of the level.
        fitted = (trend * seasonal)[:num_days]
        sqrt_level = np.sqrt(trend[:num_days])
        sigma = sqrt_level * np.std((clipped - fitted) / sqrt_level) + 1e-3
        # Clip outliers (promotions, outages, unusually large orders) so they do not distort the next iteration.
        clipped = np.clip(
            values,
            fitted - OUTLIER_THRESHOLD * sigma,
            fitted + OUTLIER_THRESHOLD * sigma,
        )
    return trend, seasonal, clipped


def _trend_basis(history_days: int, num_days: int) -> np.ndarray:
    """Build the design matrix: intercept, t and one hinge per changepoint, with t scaled to [0, 1] over the history."""
    time = np.arange(num_days) / (history_days - 1)
    return np.column_stack(
        [np.ones(num_days), time, np.maximum(0, time[:, None] - CHANGEPOINTS)]
    )


def _fourier_terms(
    num_days: int, seasonalities: list[tuple[float, int, float]]
) -> tuple[np.ndarray, np.ndarray]:
    harmonics = [
        (k / period, scale / k)
        for period, order, scale in seasonalities
        for k in range(1, order + 1)
    ]
    frequencies, prior_scales = np.array(harmonics).T
    angles = 2 * np.pi * np.outer(np.arange(num_days), frequencies)
    return np.hstack([np.sin(angles), np.cos(angles)]), np.tile(prior_scales, 2)


def _fit_with_hinges(
    unpenalized: np.ndarray, hinges: np.ndarray, target: np.ndarray, penalty: float
) -> tuple:
    """Fit least squares with an L1 penalty on the hinges only: project out the other columns, then solve a lasso."""
    projection_coefs = np.linalg.lstsq(unpenalized, np.column_stack([target, hinges]))[
        0
    ]
    residuals = np.column_stack([target, hinges]) - unpenalized @ projection_coefs
    slope_changes = solve_lasso(
        residuals[:, 1:].T @ residuals[:, 1:],
        residuals[:, 1:].T @ residuals[:, 0],
        penalty,
    )
    return (
        projection_coefs[:, 0] - projection_coefs[:, 1:] @ slope_changes,
        slope_changes,
    )


def solve_lasso(gram: np.ndarray, moments: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise ``w' gram w / 2 - moments' w + penalty * sum(|w|)`` using an active-set method.

    Adjacent hinges are nearly collinear, so coordinate descent converges very slowly. The active-set
    method reaches the exact optimum after a few small linear solves.
    """
    weights = np.zeros(len(moments))
    signs = np.zeros(len(moments))
    for _ in range(100 * len(moments)):
        neg_gradient = np.where(signs == 0, moments - gram @ weights, 0)
        entering_idx = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_idx]) <= penalty + 1e-11:
            return weights
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
        while True:
            active = signs != 0
            candidate = np.zeros(len(moments))
            candidate[active] = np.linalg.lstsq(
                gram[np.ix_(active, active)], (moments - penalty * signs)[active]
            )[0]
            zero_crossings = np.flatnonzero(candidate * signs < 0)
            if not zero_crossings.size:
                break
            step_sizes = weights[zero_crossings] / (weights - candidate)[zero_crossings]
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[zero_crossings[step_sizes.argmin()]] = signs[
                zero_crossings[step_sizes.argmin()]
            ] = 0
        weights = candidate
    raise ArithmeticError("The trend fit did not converge.")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
