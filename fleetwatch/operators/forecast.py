"""One-step forecasts of short series, in NumPy.

The gate compares a reading with a forecast from eleven values.  Besides the
closed-form models (mean, naive, first-order autoregression) this module has a
small automatic ARIMA, fitted to a whole batch of series at once: the differencing order is chosen with a KPSS
stationarity test and the AR and MA orders (0 to 2 each) by AICc, following
Hyndman and Khandakar (2008).  Models are fitted by conditional least squares
with the Hannan-Rissanen two-stage regression, which needs no iterative
optimizer and suits series this short.  Constant or degenerate input falls
back to the mean.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

# KPSS critical value at the 5% level, level-stationary case (Kwiatkowski et al., 1992).
KPSS_CRITICAL_5PCT = 0.463
MAX_ORDER = 2
MAX_DIFF = 1


def kpss_statistic(x: np.ndarray) -> np.ndarray:
    """The statistic of every row of ``x``."""
    n = x.shape[1]
    e = x - x.mean(axis=1, keepdims=True)
    s = np.cumsum(e, axis=1)
    lags = int(math.floor(3 * math.sqrt(n) / 13))
    var = (e * e).sum(axis=1) / n
    for k in range(1, lags + 1):
        var = var + 2.0 * (1.0 - k / (lags + 1.0)) * (e[:, k:] * e[:, :-k]).sum(axis=1) / n
    total = (s * s).sum(axis=1)
    return np.divide(total, n * n * var, out=np.zeros_like(total), where=var > 0)


def least_squares(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Coefficients of every row's regression; the shortest ones where it has many solutions."""
    cut = np.finfo(float).eps * max(design.shape[1:])
    return np.einsum("icr,ir->ic", np.linalg.pinv(design, rcond=cut), target)


def lagged(y: np.ndarray, order: int, start: int) -> list[np.ndarray]:
    """For each lag up to ``order``, the values before those from ``start`` on."""
    return [y[:, start - k - 1:y.shape[1] - k - 1] for k in range(order)]


def fit_arma(y: np.ndarray, p: int, q: int, with_mean: bool, start: int
             ) -> tuple[np.ndarray, np.ndarray] | None:
    """Forecast and AICc of an ARMA(p, q) fitted to the values of each row from ``start`` on.

    None if the rows are too short for the order.
    """
    rows, n = y.shape
    resid = np.zeros_like(y)
    if q > 0:
        m = min(max(p + q + 1, 2), n // 2)
        if m < 1 or n - m < m + 2:
            return None
        long = np.stack([np.ones((rows, n - m)), *lagged(y, m, m)], axis=2)
        resid[:, m:] = y[:, m:] - np.einsum("irc,ic->ir", long, least_squares(long, y[:, m:]))
    used, n_coef = n - start, p + q + with_mean
    if used < p + q + 2 or used - n_coef - 2 <= 0:
        return None
    target, step = y[:, start:], np.zeros(rows)
    errors = target
    if n_coef:
        ones = [np.ones((rows, used))] if with_mean else []
        design = np.stack([*ones, *lagged(y, p, start), *lagged(resid, q, start)], axis=2)
        coef = least_squares(design, target)
        errors = target - np.einsum("irc,ic->ir", design, coef)
        shocks = np.concatenate([resid[:, :start], errors], axis=1)
        last = [*(x[:, 0] for x in ones), *(y[:, n - k - 1] for k in range(p)),
                *(shocks[:, n - k - 1] for k in range(q))]
        step = (coef * np.stack(last, axis=1)).sum(axis=1)
    k = n_coef + 1
    variance = np.maximum((errors * errors).sum(axis=1) / used, 1e-12)
    return step, used * np.log(variance) + 2 * k + 2 * k * (k + 1) / (used - k - 1)


def best_arma(y: np.ndarray, means: tuple[bool, ...], max_order: int) -> np.ndarray:
    """Each row's forecast by the order with the least AICc; NaN where no order fits.

    AICc compares models only over the same values; the chosen one is fitted to all it can use.
    """
    orders = [(p, q, mean) for p in range(max_order + 1) for q in range(max_order + 1) for mean in means]
    fits = [(order, fit) for order in orders if (fit := fit_arma(y, *order, start=max_order))]
    out = np.full(len(y), np.nan)
    if not fits:
        return out
    steps = np.stack([step for _, (step, _) in fits])
    scores = np.where(np.isfinite(steps), np.stack([score for _, (_, score) in fits]), np.inf)
    chosen = scores.argmin(axis=0)
    for k in np.unique(chosen).tolist():
        own = (chosen == k) & np.isfinite(scores[k])
        out[own] = steps[k, own]
        whole = fit_arma(y[own], *fits[k][0], start=max(fits[k][0][:2])) if own.any() else None
        if whole:
            out[own] = np.where(np.isfinite(whole[0]), whole[0], out[own])
    return out


def auto_arima(x: np.ndarray, max_order: int = MAX_ORDER, max_diff: int = MAX_DIFF) -> np.ndarray:
    """One-step forecast of every row, with automatic non-seasonal order choice.

    All rows are fitted together, one stacked regression for each order.
    """
    out = np.full(len(x), np.nan)
    finite = np.isfinite(x).all(axis=1) if x.shape[1] else np.zeros(len(x), bool)
    if not finite.any():
        return out
    out[finite] = x[finite].mean(axis=1)
    left = np.flatnonzero(finite & (np.ptp(x, axis=1) > 0)) if x.shape[1] >= 5 else np.zeros(0, int)
    y, base = x[left], np.zeros(len(left))
    for d in range(max_diff + 1):
        again = np.zeros(len(left), bool)
        if d < max_diff and y.shape[1] > 4:
            again = (np.ptp(y, axis=1) > 0) & (kpss_statistic(y) > KPSS_CRITICAL_5PCT)
        done = left[~again]
        if len(done):
            step = base[~again] + best_arma(y[~again], (False, True) if d else (True,), max_order)
            out[done] = np.where(np.isfinite(step), step, out[done])
        left, base, y = left[again], base[again] + y[again, -1], np.diff(y[again], axis=1)
        if not len(left):
            break
    return out


def auto_arima_forecast(values) -> float:
    """``auto_arima`` of a single series."""
    return float(auto_arima(np.asarray(values, dtype=float).reshape(1, -1))[0])


def mean_forecast(values) -> float:
    return float(np.mean(np.asarray(values, dtype=float)))


def forecast_series(histories: pd.Series, model: str = "auto_arima") -> pd.Series:
    """Forecast every history in a batch (None stays None), those of one length together."""
    lengths = np.array([-1 if h is None else len(h) for h in histories])
    out = np.full(len(lengths), np.nan)
    for n in set(lengths.tolist()) - {-1}:
        own = histories[lengths == n]
        rows = np.array(list(own), dtype=float).reshape(len(own), n)
        out[lengths == n] = auto_arima(rows) if model == "auto_arima" else rows.mean(axis=1)
    return pd.Series(out).where(lengths >= 0, None).astype("float64")
