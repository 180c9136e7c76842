"""Demand series, the holiday calendar, the demand model and the forecast summaries."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from partsflow.operators.calendar import holiday_calendar
from partsflow.operators.demand_model import fit_one, predict_one
from partsflow.plans import forecasting


def test_holiday_calendar_has_easter_based_dates(spark):
    cal = {(r["ds"], r["holiday"]) for r in holiday_calendar(spark, 2024, 2026).collect()}
    assert (dt.date(2024, 3, 31), "Pascoa") in cal
    assert (dt.date(2025, 4, 20), "Pascoa") in cal
    assert (dt.date(2026, 4, 5), "Pascoa") in cal
    assert (dt.date(2025, 3, 3), "Segunda de Carnaval") in cal
    assert (dt.date(2025, 3, 4), "Terca de Carnaval") in cal
    assert (dt.date(2025, 4, 18), "Sexta-Feira Santa") in cal
    assert (dt.date(2025, 6, 19), "Corpus Christi") in cal
    assert (dt.date(2026, 12, 25), "Natal") in cal
    assert len(cal) == 3 * 13


def _weekly_series(n=200, levels=(10, 12, 14, 16, 18, 30, 5)):
    start = dt.date(2024, 1, 1)  # a Monday
    ds = [start + dt.timedelta(days=i) for i in range(n)]
    y = [float(levels[d.weekday()]) for d in ds]
    return ds, y


def test_model_recovers_a_planted_weekly_pattern():
    levels = (10, 12, 14, 16, 18, 30, 5)
    ds, y = _weekly_series(levels=levels)
    model = fit_one(1, np.array(ds, dtype="datetime64[D]"), y, np.full(len(ds), -1), sales_days=len(ds))
    assert model["ok"]
    last = (np.datetime64(ds[-1], "D") - np.datetime64("1970-01-01", "D")).astype(np.int64)
    days = last + np.arange(1, 15)
    yhat, lo, hi, _ = predict_one(model, days, np.full(14, -1))
    assert np.all(lo <= yhat) and np.all(yhat <= hi)
    weekday = [(np.datetime64("1970-01-01", "D") + int(d)).astype(object).weekday() for d in days]
    by_day = {}
    for w, v in zip(weekday, yhat):
        by_day.setdefault(w, []).append(v)
    means = [np.mean(by_day[w]) for w in range(7)]
    assert list(np.argsort(means)) == list(np.argsort(levels))


def test_model_recovers_a_planted_yearly_wave_over_730_days():
    days = np.arange(19000, 19000 + 730 + 180)
    wave = 100 * (1 + 0.4 * np.sin(2 * np.pi * days / 365.25))
    none = np.full(len(days), -1)
    model = fit_one(1, np.datetime64("1970-01-01", "D") + days[:730], wave[:730], none[:730], 730)
    assert model["uses_yearly"]
    yhat, *_ = predict_one(model, days[730:], none[730:])
    assert np.abs(yhat - wave[730:]).max() < 10


def test_too_few_sales_days_is_a_recorded_failure():
    ds, y = _weekly_series(n=30)
    model = fit_one(7, np.array(ds, dtype="datetime64[D]"), y, np.full(30, -1), sales_days=3)
    assert not model["ok"] and "3 days with sales" in model["reason"]


def test_accuracy_metrics_example(spark):
    # The worked example of the metrics: errors of 10 on five points.
    rows = [(1, 100.0, 110.0), (1, 200.0, 190.0), (1, 150.0, 160.0), (1, 300.0, 290.0), (1, 250.0, 260.0),
            (2, 0.0, 1.0), (2, 0.0, 3.0)]
    df = spark.createDataFrame(rows, "codprod long, actual double, predicted double")
    out = {r["codprod"]: r for r in forecasting.accuracy_metrics(df, ["codprod"]).collect()}
    assert (out[1]["mape"], out[1]["mae"], out[1]["rmse"], out[1]["r2"]) == (5.8, 10.0, 10.0, 0.98)
    assert out[2]["mape"] == 0.0 and out[2]["r2"] == 0.0 and out[2]["n"] == 2


def _forecast_rows(spark):
    start = dt.date(2026, 2, 2)  # a Monday
    rows = [(1, start + dt.timedelta(days=i), 10.0 + i, 9.0 + i, 11.0 + i, float(i % 7) - 3)
            for i in range(14)]
    rows += [(2, start, 4.0, 3.0, 5.0, 0.5)]
    return spark.createDataFrame(rows, "codprod long, ds date, yhat double, yhat_lower double, "
                                       "yhat_upper double, weekly double")


def test_forecast_summary_trend(spark):
    out = {r["codprod"]: r for r in forecasting.forecast_summary_of(_forecast_rows(spark)).collect()}
    assert out[1]["total"] == pytest.approx(sum(10.0 + i for i in range(14)))
    assert out[1]["change_pct"] == pytest.approx(100 * (20.0 - 13.0) / 13.0)
    assert out[1]["trend"] == "up"
    assert out[2]["trend"] is None


def test_weekly_profile_and_peaks(spark):
    fc = _forecast_rows(spark)
    prof = {(r["codprod"], r["weekday"]): r for r in forecasting.weekly_profile_of(fc).collect()}
    assert prof[(1, 7)]["effect"] == 3.0 and prof[(1, 1)]["best"] == 7 and prof[(1, 1)]["worst"] == 1
    peaks = forecasting.peaks_of(fc, 3).filter(F.col("codprod") == 1).orderBy("rank").collect()
    assert [p["yhat"] for p in peaks] == [23.0, 22.0, 21.0]
    assert peaks[0]["weekday"] == 7


def test_demand_forecast_bounds_and_failures(spark, small, tmp_path):
    models = forecasting.demand_models(spark, small, str(tmp_path / "models"))
    failed = forecasting.forecast_failures(models).collect()
    assert all(r["reason"] for r in failed)
    fc = forecasting.forecast_from_models(spark, models, 30)
    assert fc.filter((F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat") > F.col("yhat_upper"))).count() == 0
    ok = models.filter("ok").count()
    assert fc.count() == 30 * ok


def test_backtest_split_sizes(spark, small):
    quality = {r["codprod"]: r["n_rows"] for r in forecasting.series_quality(spark, small).collect()}
    for r in forecasting.forecast_backtest(spark, small).collect():
        n = quality[r["codprod"]]
        assert n >= 30 and r["n_train"] == int(0.8 * n) and r["n_test"] == n - int(0.8 * n)
        assert r["mape"] >= 0 and r["rmse"] >= r["mae"] - 1e-9


def test_registry_reuses_models(spark, small, tmp_path):
    registry = str(tmp_path / "registry")
    first = forecasting.refresh_model_registry(spark, small, registry, trained_at=dt.datetime(2026, 2, 1))
    assert first.filter(~F.col("trained_now")).count() == 0
    second = forecasting.refresh_model_registry(spark, small, registry, trained_at=dt.datetime(2026, 2, 2))
    # Only products whose fit failed are tried again.
    assert {r["codprod"] for r in second.filter("trained_now").collect()} == {r["codprod"] for r in first.filter("not ok").collect()}
    assert second.count() == first.count()
    forced = forecasting.refresh_model_registry(spark, small, registry, force=True,
                                                trained_at=dt.datetime(2026, 2, 3))
    assert forced.filter(~F.col("trained_now")).count() == 0
    assert forced.agg(F.min("versions")).first()[0] == 2


def test_saved_models_forecast_alone(spark, small, tmp_path):
    path = str(tmp_path / "models")
    fresh = {(r["codprod"], r["ds"]): r["yhat"] for r in forecasting.demand_forecast(spark, small, 30, path).collect()}
    saved = {(r["codprod"], r["ds"]): r["yhat"] for r in forecasting.forecast_from_saved_models(spark, "no tables here", 60, path).collect()}
    assert len(saved) == 2 * len(fresh) > 0
    assert all(saved[k] == pytest.approx(v) for k, v in fresh.items())
    assert forecasting.forecast_summary(spark, "no tables here", 30, path).count() == len(fresh) / 30
    with pytest.raises(ValueError, match="365"):
        forecasting.forecast_saved_models(spark, path, 366)


def test_newest_successful_model_counts(spark):
    """Made-up fits: a later failure doesn't hide an earlier model."""
    rows = [(1, True, dt.datetime(2026, 1, 1), 1), (1, True, dt.datetime(2026, 1, 3), 2), (1, False, dt.datetime(2026, 1, 4), 3), (2, False, dt.datetime(2026, 1, 1), 4)]
    saved = spark.createDataFrame(rows, "codprod long, ok boolean, trained_at timestamp_ntz, n int")
    assert [(r["codprod"], r["n"]) for r in forecasting.newest_models(saved).collect()] == [(1, 2)]


def test_listed_fits_suffice_for_a_forecast(spark, small, tmp_path):
    path = str(tmp_path / "models")
    forecast = {(r["codprod"], r["ds"]): r for r in forecasting.demand_forecast(spark, small, 7, path).collect()}
    fits = forecasting.model_fits(spark.read.parquet(path)).collect()
    assert all((r["reason"] is None) == r["ok"] == (r["sales_days"] >= 10 and r["series_days"] >= 5) for r in fits)
    assert all(r[c] is None for r in fits if not r["ok"] for c in ("trend", "weekly", "yearly", "holidays"))
    special = {r["ds"] for r in holiday_calendar(spark, 2023, 2027).collect()}
    for r in (r for r in fits if r["ok"]):
        for i in range(1, 8):
            day = r["last_day"] + dt.timedelta(days=i)
            if day in special:
                continue
            t = (day - r["first_day"]).days / (r["last_day"] - r["first_day"]).days
            number = (day - dt.date(1970, 1, 1)).days
            trend = r["trend"][0] + r["trend"][1] * t + sum(c * max(t - 0.8 * k / 25, 0) for k, c in enumerate(r["trend"][2:], 1))
            angles = [2 * math.pi * number * k / 365.25 for k in range(1, 11)]
            yearly = sum(c * w for c, w in zip(r["yearly"], [*map(math.sin, angles), *map(math.cos, angles)], strict=True))
            expected = forecast[r["codprod"], day]
            assert r["weekly"][day.weekday()] == pytest.approx(expected["weekly"], abs=1e-9)
            assert trend * (1 + r["weekly"][day.weekday()] + yearly) == pytest.approx(expected["yhat"], abs=1e-6)


def test_sales_after_the_cut_change_no_forecast(spark, small, tmp_path):
    cut = dt.date(2026, 1, 1)
    path = str(tmp_path / "models")
    rows = forecasting.forecast_monitoring(spark, small, cut, models_path=path).collect()
    assert rows and all(0 <= r["coverage_pct"] <= 100 and (r["on_target"] is None) == (r["sales_days"] == 0) for r in rows)
    assert spark.read.parquet(path).filter(F.col("last_day") >= F.lit(cut)).count() == 0


def test_shortages_by_day(spark):
    """Made-up demand of 3 a day over four days: stock, arrivals, and the day each product runs short."""
    days = [dt.date(2026, 2, d) for d in range(1, 5)]
    demand = spark.createDataFrame([(p, d, 3.0) for p in (1, 2, 3) for d in days], "codprod long, ds date, quantity double")
    stock = spark.createDataFrame([(1, 7), (2, 100), (9, 5)], "codprod long, quantity int")
    arrivals = spark.createDataFrame([(1, days[3], 4), (3, days[0], 2)], "codprod long, ds date, quantity int")
    got = {r["codprod"]: tuple(r)[1:] for r in forecasting.shortages(demand, stock, arrivals).collect()}
    assert got == {1: (12.0, 7, 4, 2.0, days[2]), 2: (12.0, 100, 0, 0.0, None), 3: (12.0, 0, 2, 10.0, days[0])}


def fitted_alone(days, y, holiday):
    """The model's alternating ridge regressions written out for one series, feature by feature."""
    from partsflow.operators import demand_model as dm
    t, x = (days - days[0]) / (days[-1] - days[0]), dm.season_features(days, holiday)
    x = x * np.repeat([len(days) >= 15, len(days) >= 730, (holiday >= 0).any()], [dm.N_WEEKLY, dm.N_YEARLY, len(dm.HOLIDAY_NAMES)])
    a, target, season = dm.trend_features(t), y / np.abs(y).max(), np.zeros(dm.N_SEASON)
    for _ in range(dm.ITERATIONS):
        scaled = a * (1 + x @ season)[:, None]
        trend = np.linalg.solve(scaled.T @ scaled + np.diag([1e-6, 1e-6] + [dm.CHANGEPOINT_PENALTY] * dm.N_CHANGEPOINTS), scaled.T @ target)
        scaled = x * (a @ trend)[:, None]
        season = np.linalg.solve(scaled.T @ scaled + dm.SEASONAL_PENALTY * np.eye(dm.N_SEASON), scaled.T @ (target - a @ trend))
    return trend, season


def test_series_fitted_together_equal_those_fitted_alone():
    """Made-up series of different lengths and times share one calendar, but not their results."""
    from partsflow.operators import demand_model as dm
    rng, series = np.random.default_rng(3), []
    for i, (first, n) in enumerate([(19000, 730), (19010, 730), (19300, 40), (19500, 9), (18000, 300), (19000, 100)]):
        days = first + np.arange(n)
        series.append((i, days, rng.poisson(3, n) + 1.0, np.where(days % 90 == 0, days // 90 % 13, -1), n))
    series.append((9, np.arange(19000, 19030), np.zeros(30), np.full(30, -1), 30))
    rows = dm.fit_many(series, min_sales_days=0)
    assert [r["codprod"] for r in rows] == [s[0] for s in series] and all(r["ok"] for r in rows)
    assert rows[-1]["sigma"] == 0 and not any(rows[-1]["trend_coef"] + rows[-1]["season_coef"])
    for row, (_, days, y, holiday, _) in zip(rows[:-1], series, strict=False):
        trend, season = fitted_alone(days, y, holiday)
        assert np.allclose(row["trend_coef"], trend, atol=1e-7) and np.allclose(row["season_coef"], season, atol=1e-7)


def test_models_get_days_with_sales_only_and_fill_in_the_same_series(spark, small):
    from partsflow.operators.demand_model import filled
    rows = forecasting.sold_days(spark, small).selectExpr(*forecasting.SOLD).toPandas()
    series = {r["codprod"]: r for r in forecasting.product_series(spark, small).collect()}
    assert len(rows) == len(series)
    for key, start, days, y in zip(rows["codprod"], rows["start"], rows["i"], filled(rows), strict=True):
        assert start == series[key]["start"] and y.tolist() == series[key]["y"]
        assert days.tolist() == [i for i, seen in enumerate(series[key]["observed"]) if seen]


def test_sums_by_weekday_give_the_products_of_all_waves():
    from partsflow.operators import demand_model as dm
    days, square = 19000 + np.arange(112), np.random.default_rng(1).random((3, 112))
    seasons = dm._Seasons(days, np.full(112, -1), np.tile(np.arange(dm.N_SEASON) < dm.N_WEEKLY + dm.N_YEARLY, (3, 1)))
    waves = dm.season_features(days, np.full(112, -1))[:, :dm.N_WEEKLY + dm.N_YEARLY]
    assert np.allclose(seasons.products(square), np.einsum("nd,di,dj->nij", square, waves, waves), atol=1e-9)


def test_models_predicted_together_equal_those_predicted_alone():
    """Made-up series; one is forecast for no day, one has no model."""
    import pandas as pd
    from partsflow.operators import demand_model as dm
    rng = np.random.default_rng(4)
    series = [(i, 19000 + 40 * i + np.arange(n), rng.poisson(3, n) + 1.0, np.full(n, -1), n) for i, n in enumerate([730, 60, 9, 12, 20])]
    models = pd.DataFrame(dm.fit_many(series)).assign(horizon=[30, 7, 5, 0, 1])
    holidays = {19000 + 730 + 3: 2}
    got = pd.concat(dm.forecast_batches(holidays)([models])).groupby("codprod")
    assert set(got.groups) == {0, 1, 4}
    for key, rows in got:
        days = series[key][1][-1] + 1 + np.arange(models["horizon"][key])
        assert [(d - dt.date(1970, 1, 1)).days for d in rows["ds"]] == days.tolist()
        trend = dm.trend_features((days - series[key][1][0]) / (len(series[key][1]) - 1)) @ models["trend_coef"][key]
        season = dm.season_features(days, np.full(len(days), -1)) @ models["season_coef"][key]  # no holiday was learnt
        assert np.allclose(rows["yhat"], models["scale"][key] * trend * (1 + season))


def test_fits_run_on_one_thread_in_each_worker(spark, monkeypatch):
    monkeypatch.delitem(spark.sparkContext.environment, "OPENBLAS_NUM_THREADS", raising=False)
    sold = "codprod long, start date, sold array<struct<i: int, y: double>>, unsold struct<y: double>, sales_days int"
    forecasting.fit_demand_models(spark, spark.createDataFrame([], sold), {})

    def threads(batches):
        for _ in batches:
            yield pd.DataFrame({"threads": [os.environ.get("OPENBLAS_NUM_THREADS")]})

    assert spark.range(1).mapInPandas(threads, "threads string").first()["threads"] == "1"


def test_series_are_spread_once_before_they_are_fitted(spark, small):
    fitted = forecasting.fit_demand_models(spark, forecasting.sold_days(spark, small), {})
    with_days, rest = fitted._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")
    assert "collect_list" in with_days and "collect_list" not in rest
