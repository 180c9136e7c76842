"""A trend-plus-seasonality demand model fitted per series with NumPy.

The model follows the additive-regression form of Taylor and Letham,
*Forecasting at Scale* (2018), with multiplicative seasonality::

    y(t) = g(t) * (1 + s(t))

* ``g`` is a piecewise-linear trend with 25 candidate changepoints spread over
  the first 80% of the history; changepoint slopes are ridge-penalised.
* ``s`` holds weekly (Fourier order 3, when the history spans two weeks) and
  yearly (order 10, when it spans two years) terms plus one indicator per
  holiday name.

It is fitted by alternating ridge least squares (trend with the seasonal
factor fixed, then seasonality with the trend fixed).  The 80% interval is
``yhat +- 1.2816 * sigma * sqrt(1 + h / n)``, with ``sigma`` the in-sample
residual deviation and ``h`` the days past the end of the history.  Numbers
are not those of any particular forecasting package.

Each series is one product's daily history, at most a few hundred rows.  Spark
spreads the products (``mapInPandas`` over one row per product with its days of
sales), and a task fits ``TOGETHER`` of them at once on a common calendar: the
products of seasonal terms are the same for all, so their sums are matrix products.  The same feature map is used to
fit and to predict, so a saved parameter row reproduces the fit exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
CHANGEPOINT_PENALTY = 1.0
SEASONAL_PENALTY = 0.1
ITERATIONS = 15
Z80 = 1.2815515655446004
MIN_SERIES_DAYS = 5
MIN_SALES_DAYS = 10
MAX_PERIODS = 365
#: Series fitted at once.  Twice as many take longer: their arrays are so large that memory is returned and taken anew each time.
TOGETHER = 32

# Names of the holiday indicators, in feature order (8 fixed dates, then the Easter-based ones).
HOLIDAY_NAMES = (
    "Ano Novo", "Tiradentes", "Dia do Trabalho", "Independencia do Brasil",
    "Nossa Senhora Aparecida", "Finados", "Proclamacao da Republica", "Natal",
    "Sexta-Feira Santa", "Pascoa", "Segunda de Carnaval", "Terca de Carnaval", "Corpus Christi",
)

N_TREND = 2 + N_CHANGEPOINTS
N_WEEKLY = 2 * WEEKLY_ORDER
N_YEARLY = 2 * YEARLY_ORDER
N_SEASON = N_WEEKLY + N_YEARLY + len(HOLIDAY_NAMES)

EPOCH = np.datetime64("1970-01-01", "D")

MODEL_SCHEMA = (
    "codprod bigint, ok boolean, reason string, first_day date, last_day date, n_days int, "
    "sales_days int, scale double, sigma double, uses_weekly boolean, uses_yearly boolean, "
    "uses_holidays boolean, trend_coef array<double>, season_coef array<double>"
)

FORECAST_SCHEMA = "codprod bigint, ds date, yhat double, yhat_lower double, yhat_upper double, weekly double"


def _days(values) -> np.ndarray:
    """Dates as integer days since 1970-01-01."""
    return (np.asarray(values, dtype="datetime64[D]") - EPOCH).astype(np.int64)


def trend_features(t: np.ndarray) -> np.ndarray:
    """Intercept, slope and one hinge per changepoint, on time scaled to [0, 1] over the history."""
    cps = np.linspace(0.0, CHANGEPOINT_RANGE, N_CHANGEPOINTS + 1)[1:]
    hinges = np.maximum(t[:, None] - cps[None, :], 0.0)
    return np.column_stack([np.ones_like(t), t, hinges])


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * days[:, None] * k[None, :] / period
    return np.column_stack([np.sin(angle), np.cos(angle)])


def season_features(days: np.ndarray, holiday: np.ndarray) -> np.ndarray:
    """Weekly and yearly Fourier terms on absolute days, then holiday indicators."""
    hol = np.zeros((len(days), len(HOLIDAY_NAMES)))
    idx = np.asarray(holiday, dtype=np.int64)
    rows = np.nonzero(idx >= 0)[0]
    hol[rows, idx[rows]] = 1.0
    return np.column_stack([fourier(days, 7.0, WEEKLY_ORDER), fourier(days, 365.25, YEARLY_ORDER), hol])


def _failed(key, reason: str, first, last, n: int, sales_days: int) -> dict:
    return {"codprod": key, "ok": False, "reason": reason, "first_day": first, "last_day": last,
            "n_days": n, "sales_days": sales_days, "scale": None, "sigma": None, "uses_weekly": None,
            "uses_yearly": None, "uses_holidays": None, "trend_coef": None, "season_coef": None}


_KNOTS = np.linspace(0.0, CHANGEPOINT_RANGE, N_CHANGEPOINTS + 1)
_TREND_PENALTY = np.diag(np.concatenate([[1e-6, 1e-6], np.full(N_CHANGEPOINTS, CHANGEPOINT_PENALTY)]))


def _trend_lines() -> np.ndarray:
    """Level and slope of each of ``trend_features`` between any two knots."""
    out = np.zeros((2, len(_KNOTS), N_TREND))
    out[0, :, 0] = 1.0
    out[1, :, 1:] = np.tri(len(_KNOTS))
    out[0, :, 1:] = -_KNOTS * out[1, :, 1:]
    return out


# Features are straight between knots, so sums of 1, t and t * t over each piece give the sums of all products of two features.
_LEVELS, _SLOPES = _trend_lines()
_TREND_TERMS = np.concatenate([_LEVELS, _SLOPES])
_TREND_PRODUCTS = np.concatenate([
    _LEVELS[:, :, None] * _LEVELS[:, None], _LEVELS[:, :, None] * _SLOPES[:, None] + _SLOPES[:, :, None] * _LEVELS[:, None],
    _SLOPES[:, :, None] * _SLOPES[:, None]]).reshape(3 * len(_KNOTS), -1)


class _Trends:
    """Trends of several series, one row each, whose days have the scaled times ``t``; ``sold`` are the flat places of the ``sales``."""

    def __init__(self, t: np.ndarray, sold: np.ndarray, sales: np.ndarray):
        self.t, k = t, len(_KNOTS)
        piece = (np.searchsorted(_KNOTS[1:], t) + k * np.arange(len(t))[:, None]).ravel()
        self.sizes = np.bincount(piece, minlength=k * len(t))
        # A start may lie at the very end only if nothing follows, which a series' last day (t = 1) rules out.
        self.starts, self.none = np.cumsum(self.sizes) - self.sizes, self.sizes == 0
        self.sold, self.sales, self.sold_t, self.sold_piece = sold, sales, t.ravel()[sold], piece[sold]

    def fit(self, factor: np.ndarray) -> np.ndarray:
        """Ridge coefficients of ``trend_features`` times ``factor``, which is 0 on days outside a series."""
        n, sums = len(factor), []
        product = factor.ravel()[self.sold] * self.sales
        target = [np.bincount(self.sold_piece, x, len(self.sizes)).reshape(n, -1) for x in (product, product * self.sold_t)]
        moment = factor * factor
        for power in range(3):
            if power:
                moment *= self.t
            part = np.add.reduceat(moment.ravel(), self.starts)
            part[self.none] = 0.0
            sums.append(part.reshape(n, -1))
        lhs = (np.concatenate(sums, axis=1) @ _TREND_PRODUCTS).reshape(-1, N_TREND, N_TREND)
        lhs += _TREND_PENALTY
        return np.linalg.solve(lhs, (np.concatenate(target, axis=1) @ _TREND_TERMS)[..., None])[..., 0]

    def at(self, beta: np.ndarray) -> np.ndarray:
        """The trends on all days."""
        out = np.repeat((beta @ _SLOPES.T).ravel(), self.sizes).reshape(self.t.shape)
        out *= self.t
        out += np.repeat((beta @ _LEVELS.T).ravel(), self.sizes).reshape(self.t.shape)
        return out


def _wave_products(order: int) -> np.ndarray:
    """What makes products of two terms of ``fourier`` out of waves twice as fine: a constant, then sines, then cosines up to ``2 * order``."""
    out = np.zeros((1 + 4 * order, 2 * order, 2 * order))
    k = np.arange(order)
    a, b = np.meshgrid(k, k, indexing="ij")
    sines, apart, both = a + order, np.abs(a - b), a + b + 2
    difference = np.where(apart, apart + 2 * order, 0)
    out[difference, a, b] += 0.5  # sin a sin b
    out[both + 2 * order, a, b] -= 0.5
    out[difference, sines, b + order] += 0.5  # cos a cos b
    out[both + 2 * order, sines, b + order] += 0.5
    out[both, a, b + order] += 0.5  # sin a cos b; without a difference, its sine is 0
    out[apart, a, b + order] += 0.5 * np.sign(a - b)
    out[:, order:, :order] = out[:, :order, order:].transpose(0, 2, 1)
    return out.reshape(len(out), -1)


_YEARLY_PRODUCTS = _wave_products(YEARLY_ORDER)


class _Seasons:
    """Seasonal terms on common ``days``, whole weeks, with their ``holiday`` indices; ``active`` flags the terms of each series.

    Weekly terms are the same on each weekday, and products of yearly waves are waves, too.  So sums by weekday over a few waves
    give the sums of all products.
    """

    def __init__(self, days: np.ndarray, holiday: np.ndarray, active: np.ndarray):
        self.used = np.flatnonzero(active.any(0))
        self.terms = np.ascontiguousarray(season_features(days, holiday)[:, self.used].T)
        self.waves = int((self.used < N_WEEKLY + N_YEARLY).sum())
        self.active = active[:, self.used].astype(float)
        self.penalty = np.where(self.active > 0, SEASONAL_PENALTY, 1.0)
        waves, holidays = self.active[:, :self.waves, None], self.active[:, None, self.waves:]
        self.both_waves, self.wave_and_holiday = waves * waves.transpose(0, 2, 1), waves * holidays
        order = 2 * YEARLY_ORDER if self.waves > N_WEEKLY else 0
        fine = np.column_stack([np.ones(len(days)), fourier(days, 365.25, order)])
        self.fine = np.ascontiguousarray(fine.reshape(-1, 7, fine.shape[1]).transpose(1, 0, 2))
        self.weekly = fourier(days[:7], 7.0, WEEKLY_ORDER)
        self.weekly_products = (self.weekly[:, :, None] * self.weekly[:, None, :]).reshape(7, -1)
        self.rows = np.flatnonzero(holiday >= 0) if self.waves < len(self.used) else np.zeros(0, np.int64)
        self.marks = self.terms[self.waves:, self.rows].T
        self.marked = (self.terms[:self.waves, self.rows].T[:, :, None] * self.marks[:, None, :]).reshape(len(self.rows), self.waves * self.marks.shape[1])

    def products(self, square: np.ndarray) -> np.ndarray:
        """Sums of ``square`` times the products of any two waves."""
        n, w = len(square), self.waves
        out = np.empty((n, w, w))
        if w:
            sums = np.matmul(np.ascontiguousarray(square.reshape(n, -1, 7).transpose(2, 0, 1)), self.fine).transpose(1, 0, 2)
            out[:, :N_WEEKLY, :N_WEEKLY] = (sums[:, :, 0] @ self.weekly_products).reshape(n, N_WEEKLY, N_WEEKLY)
        if w > N_WEEKLY:
            first = np.append(np.arange(1, YEARLY_ORDER + 1), np.arange(1, YEARLY_ORDER + 1) + 2 * YEARLY_ORDER)
            out[:, :N_WEEKLY, N_WEEKLY:] = self.weekly.T @ sums[:, :, first]
            out[:, N_WEEKLY:, :N_WEEKLY] = out[:, :N_WEEKLY, N_WEEKLY:].transpose(0, 2, 1)
            out[:, N_WEEKLY:, N_WEEKLY:] = (sums.sum(1) @ _YEARLY_PRODUCTS).reshape(n, N_YEARLY, N_YEARLY)
        return out

    def fit(self, trend: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Ridge coefficients of ``season_features`` times ``trend`` for what it leaves of ``y``; those of terms that a series doesn't have are 0."""
        n, w = len(trend), self.waves
        beta = np.zeros((n, N_SEASON))
        if len(self.used):
            square, rest = trend * trend, trend * y
            rest -= square
            rhs = rest @ self.terms.T * self.active
            lhs = self.products(square)
            lhs *= self.both_waves
            lhs[:, range(w), range(w)] += self.penalty[:, :w]
            # A day is one holiday at most, so their effects follow from the waves' one by one.
            marked = square[:, self.rows]
            shared = (marked @ self.marked).reshape(n, w, -1) * self.wave_and_holiday
            own = marked @ self.marks * self.active[:, w:] + self.penalty[:, w:]
            part = shared / own[:, None, :]
            first = np.linalg.solve(lhs - part @ shared.transpose(0, 2, 1), rhs[:, :w, None] - part @ rhs[:, w:, None])
            beta[:, self.used[:w]] = first[..., 0]
            beta[:, self.used[w:]] = (rhs[:, w:] - (shared.transpose(0, 2, 1) @ first)[..., 0]) / own
        return beta

    def at(self, beta: np.ndarray) -> np.ndarray:
        """The seasonal effects on all days."""
        return beta[:, self.used] @ self.terms


def _fit_together(series: list[tuple], use_holidays: bool) -> list[dict]:
    """Parameter rows of ``(key, days, y, holiday, sales_days)``, all with enough days."""
    n = np.array([len(s[1]) for s in series])
    first, last = np.array([s[1][0] for s in series]), np.array([s[1][-1] for s in series])
    weeks, span = (last.max() - first.min()) // 7 + 1, np.maximum(last - first, 1)
    days = first.min() + np.arange(7 * weeks)
    y, present, holiday = np.zeros((len(series), len(days))), np.zeros((len(series), len(days))), np.full(len(days), -1)
    for i, (_, own, values, codes, _) in enumerate(series):
        y[i, own - days[0]], present[i, own - days[0]], holiday[own - days[0]] = values, 1.0, codes
    uses_weekly, uses_yearly = span >= 14, span + 1 >= 730  # days, both ends included
    uses_holidays = np.array([bool(use_holidays and (s[3] >= 0).any()) for s in series])
    active = np.repeat(np.column_stack([uses_weekly, uses_yearly, uses_holidays]), [N_WEEKLY, N_YEARLY, len(HOLIDAY_NAMES)], axis=1)
    scale = np.abs(y).max(1)
    y /= np.where(scale > 0, scale, 1.0)[:, None]
    sold = np.flatnonzero(y)
    trends, seasons = _Trends((days - first[:, None]) / span[:, None], sold, y.ravel()[sold]), _Seasons(days, holiday, active)
    beta_g, beta_s = np.zeros((len(series), N_TREND)), np.zeros((len(series), N_SEASON))
    moving = scale > 0
    for _ in range(ITERATIONS):
        factor = seasons.at(beta_s)
        factor += 1.0
        factor *= present
        beta_g[moving] = trends.fit(factor)[moving]
        trend = trends.at(beta_g)
        trend *= present
        change = np.where(moving[:, None], seasons.fit(trend, y) - beta_s, 0.0)
        beta_s += change
        moving = moving & (np.abs(change).max(1) >= 1e-8)
        if not moving.any():
            break
    error = y - trends.at(beta_g) * (1.0 + seasons.at(beta_s)) * present
    sigma = np.sqrt((error ** 2).sum(1) / n) * scale
    return [{"codprod": s[0], "ok": True, "reason": None, "first_day": (EPOCH + first[i]).astype(object), "last_day": (EPOCH + last[i]).astype(object),
             "n_days": int(n[i]), "sales_days": s[4], "scale": float(scale[i]), "sigma": float(sigma[i]), "uses_weekly": bool(uses_weekly[i]),
             "uses_yearly": bool(uses_yearly[i]), "uses_holidays": bool(uses_holidays[i]), "trend_coef": beta_g[i].tolist(),
             "season_coef": beta_s[i].tolist()} for i, s in enumerate(series)]


def fit_many(series: list[tuple], use_holidays: bool = True, min_sales_days: int = MIN_SALES_DAYS) -> list[dict]:
    """Fit series ``(key, days, y, holiday, sales_days)``, their days ascending; parameter rows, or failure rows with a reason, in the same order.

    ``sales_days`` is the number of days on which the product actually sold;
    fewer than ``min_sales_days`` of them, or fewer than 5 series days, is a
    recorded failure.
    """
    out, todo = [None] * len(series), []
    for i, (key, days, _, _, sales_days) in enumerate(series):
        n, few = len(days), sales_days < min_sales_days
        if few or n < MIN_SERIES_DAYS:
            first, last = ((EPOCH + days[k]).astype(object) if n else None for k in (0, -1))
            reason = f"only {sales_days} days with sales (need {min_sales_days})" if few else f"only {n} series days (need {MIN_SERIES_DAYS})"
            out[i] = _failed(key, reason, first, last, n, sales_days)
        else:
            todo.append(i)
    # Series that are alike in length and time share most of their calendar and terms.
    todo.sort(key=lambda i: (series[i][1][-1] - series[i][1][0] + 1 >= 730, series[i][1][0]))
    for k in range(0, len(todo), TOGETHER):
        part = todo[k:k + TOGETHER]
        for i, row in zip(part, _fit_together([series[i] for i in part], use_holidays), strict=True):
            out[i] = row
    return out


def fit_one(key, ds, y, holiday, sales_days: int, use_holidays: bool = True,
            min_sales_days: int = MIN_SALES_DAYS) -> dict:
    """Fit one series, see ``fit_many``; its days may come in any order."""
    order = np.argsort(np.asarray(ds, dtype="datetime64[D]"))
    one = (key, _days(ds)[order], np.asarray(y, dtype=float)[order], np.asarray(holiday, dtype=np.int64)[order], sales_days)
    return fit_many([one], use_holidays, min_sales_days)[0]


def holiday_codes(days: np.ndarray, holidays: dict[int, int]) -> np.ndarray:
    """Holiday index of each day number, -1 on ordinary days."""
    if not holidays or not len(days):
        return np.full(len(days), -1, dtype=np.int64)
    first = int(days.min())
    codes = np.full(int(days.max()) - first + 1, -1, dtype=np.int64)
    for day, code in holidays.items():
        if 0 <= day - first < len(codes):
            codes[day - first] = code
    return codes[days - first]


def filled(rows: pd.DataFrame) -> list[np.ndarray]:
    """Daily values of each row: ``y`` on the days ``i``, the last one included, and ``unsold`` in between."""
    out = []
    for i, y, unsold in zip(rows["i"], rows["y"], rows["unsold"]):
        values = np.full(i[-1] + 1 if len(i) else 0, unsold, dtype=float)
        values[i] = y
        out.append(values)
    return out


def fit_batches(holidays: dict[int, int], use_holidays: bool = True, min_sales_days: int = MIN_SALES_DAYS):
    """``mapInPandas`` function: per-product rows ``(codprod, start, i, y, unsold, sales_days)`` to model rows.

    See ``filled``; day 0 is ``start``.  ``holidays`` maps day numbers
    (days since 1970-01-01) to holiday indices for the years concerned.
    """
    columns = [f.split()[0] for f in MODEL_SCHEMA.split(", ")]

    def run(batches):
        for pdf in batches:
            values = filled(pdf)
            starts = np.where([len(y) > 0 for y in values], _days(pdf["start"]), 0)  # without a dated sale there is no start
            calendar = starts.min() + np.arange((starts + [len(y) for y in values]).max() - starts.min())
            codes = holiday_codes(calendar, holidays)
            series = []
            for key, first, y, sales_days in zip(pdf["codprod"], starts - starts.min(), values, pdf["sales_days"]):
                own = slice(first, first + len(y))
                series.append((int(key), calendar[own], y, codes[own], int(sales_days)))
            yield pd.DataFrame(fit_many(series, use_holidays, min_sales_days), columns=columns)
    return run


def predict_many(models: pd.DataFrame, which: np.ndarray, days: np.ndarray, holiday: np.ndarray):
    """``(yhat, lower, upper, weekly)`` at absolute ``days``, each by the fitted model in row ``which``."""
    first, last = _days(models["first_day"]), _days(models["last_day"])
    t = (days - first[which]) / np.maximum(last - first, 1)[which]
    flags = models[["uses_weekly", "uses_yearly", "uses_holidays"]].to_numpy(bool)
    effects = np.stack(models["season_coef"]) * np.repeat(flags, [N_WEEKLY, N_YEARLY, len(HOLIDAY_NAMES)], axis=1)
    beta = np.stack(models["trend_coef"])
    # Many models share their days, whose seasonal terms are worked out once.
    _, at, place = np.unique(days, return_index=True, return_inverse=True)
    season, effects = season_features(days[at], np.asarray(holiday)[at])[place], effects[which]
    piece = np.searchsorted(_KNOTS[1:], t)
    trend = (beta @ _LEVELS.T)[which, piece] + (beta @ _SLOPES.T)[which, piece] * t
    yhat = models["scale"].to_numpy(float)[which] * trend * (1.0 + np.einsum("ij,ij->i", season, effects))
    weekly = np.einsum("ij,ij->i", season[:, :N_WEEKLY], effects[:, :N_WEEKLY])
    past = np.maximum(days - last[which], 0) / np.maximum(models["n_days"].to_numpy(np.int64), 1)[which]
    width = Z80 * models["sigma"].to_numpy(float)[which] * np.sqrt(1.0 + past)
    return yhat, yhat - width, yhat + width, weekly


def predict_one(model, days: np.ndarray, holiday: np.ndarray):
    """``(yhat, lower, upper, weekly)`` of a fitted model at absolute ``days``."""
    return predict_many(pd.DataFrame([model]), np.zeros(len(days), np.int64), days, holiday)


def forecast_batches(holidays: dict[int, int]):
    """``mapInPandas`` function: model rows with a ``horizon`` column to daily forecast rows.

    ``holidays`` maps absolute day numbers to holiday indices; it holds the
    national calendar for the years concerned, a few dozen entries.
    """
    def run(batches):
        for pdf in batches:
            todo = pdf[pdf["ok"].astype(bool) & (pdf["horizon"] > 0)]
            for k in range(0, len(todo), TOGETHER):
                models = todo.iloc[k:k + TOGETHER]
                horizon = models["horizon"].to_numpy(np.int64)
                which = np.repeat(np.arange(len(models)), horizon)
                days = _days(models["last_day"])[which] + np.arange(len(which)) - np.repeat(np.cumsum(horizon) - horizon, horizon) + 1
                yhat, lo, hi, weekly = predict_many(models, which, days, holiday_codes(days, holidays))
                yield pd.DataFrame({
                    "codprod": models["codprod"].to_numpy()[which], "ds": (EPOCH + days).astype(object),
                    "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi, "weekly": weekly})
    return run


BACKTEST_SCHEMA = "codprod bigint, n_train bigint, n_test bigint, mape double, mae double, rmse double, r2 double"


def accuracy(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float, float, float]:
    """MAPE over non-zero actuals (0 without any), MAE, RMSE, and R squared (0 for constant actuals)."""
    error, sold = np.abs(actual - predicted), actual != 0
    spread = float(((actual - actual.mean()) ** 2).sum()) if np.ptp(actual) else 0.0
    return (float(100 * (error[sold] / np.abs(actual[sold])).mean()) if sold.any() else 0.0, float(error.mean()),
            float(np.sqrt((error ** 2).mean())), float(1 - (error ** 2).sum() / spread) if spread else 0.0)


def backtest_batches(train_share: float):
    """``mapInPandas`` function: product rows ``(codprod, start, i, y, unsold)`` to errors on the days after the first ``train_share``.

    The model is fitted without holiday effects on the first part, and its forecast meets the rest where the series lies.
    """
    def run(batches):
        for pdf in batches:
            out, series, values = [], [], filled(pdf)
            for key, start, y in zip(pdf["codprod"], _days(pdf["start"]), values):
                n = int(len(y) * train_share)
                series.append((int(key), start + np.arange(n), y[:n], np.full(n, -1), n))
            for model, y in zip(fit_many(series, use_holidays=False, min_sales_days=0), values, strict=True):
                n, actual = model["n_days"], y[model["n_days"]:]
                days = _days([model["last_day"]])[0] + 1 + np.arange(len(actual))
                out.append((model["codprod"], n, len(actual), *accuracy(actual, predict_one(model, days, np.full(len(actual), -1))[0])))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])
    return run
