"""Decline-curve analysis: per-well hyperbolic fits, EUR and a twelve-month forecast.

The fit is Arps' hyperbolic decline, q(t) = qi / (1 + b * Di * t)^(1/b)
(exponential when b = 0), on the monthly oil of each well from its peak
month on. Fitting is a small nonlinear least-squares problem per well. Spark
gathers each well's history (at most one row per calendar month) into one row,
and NumPy fits many wells at once. For every b of a grid the model is linear
after a transform (q^-b, or log q when b = 0), and the b with the smallest
squared log error wins.

EUR and the forecast are closed-form functions of the fitted parameters and
run as native column expressions.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.dates import months_between_whole
from wellspark.plans import wells

# The per-well fit runs in Python workers; shipping this module's code with
# the task means executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_SCHEMA = (
    "pozo_id string, cohorte int, ajustado boolean, qi double, di double, b double, "
    "mes_pico int, meses_ajuste int, ultimo_mes_vida int, rmse_log double"
)
FORECAST_SCHEMA = (
    "pozo_id string, fecha date, mes_vida int, petroleo_m3 double, gas_mm3 double, "
    "agua_m3 double, metodo string"
)
B_GRID = np.round(np.arange(0.0, 2.0001, 0.1), 2)
MIN_POINTS = 4
# Wells fitted together: few enough for their points to stay in the processor's cache.
WELLS_AT_ONCE = 500


def _best_fits(t: np.ndarray, q: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """(qi, di, b, rmse_log) of every well, where rmse_log is infinite without a valid fit.

    The wells' points lie one well after the other: `n` of them from `first` on. For each b of the
    grid all wells are solved at once: an ordinary least-squares line through (t, q^-b), or
    (t, log q) for b = 0, in closed form.
    """
    def total(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x, first)

    own = np.repeat(np.arange(len(n)), n)
    logq = np.log(q)
    t_mean = total(t) / n
    dt_ = t - t_mean[own]
    sxx = total(dt_ * dt_)
    best = [np.full(len(n), np.nan), np.full(len(n), np.nan), np.full(len(n), np.nan), np.full(len(n), np.inf)]
    with np.errstate(all="ignore"):
        for b in B_GRID:
            y = logq if b == 0.0 else np.exp(-b * logq)
            y_mean = total(y) / n
            slope = total((y - y_mean[own]) * dt_) / sxx
            intercept = y_mean - slope * t_mean
            if b == 0.0:
                qi, di = np.exp(intercept), -slope
                valid = di > 0
                log_pred = np.log(qi)[own] - di[own] * t
            else:
                qi, di = intercept ** (-1.0 / b), slope / (intercept * b)
                valid = (intercept > 0) & (slope > 0)
                log_pred = np.log(qi)[own] - np.log1p(b * di[own] * t) / b
            rmse = np.sqrt(total((logq - log_pred) ** 2) / n)
            better = valid & (sxx > 0) & np.isfinite(rmse) & (rmse < best[3])
            for kept, value in zip(best, (qi, di, b, rmse)):
                np.copyto(kept, value, where=better)
    return tuple(best)


def _fit_wells(wells_: pa.RecordBatch) -> pa.RecordBatch:
    """Fits of a batch of wells, each with the list of its months of life and oil."""
    history = wells_.column("_historia")
    rows = history.value_lengths().to_numpy(zero_copy_only=False)
    well = np.repeat(np.arange(len(rows)), rows)
    age, oil = (
        history.flatten().field(k).to_numpy(zero_copy_only=False).astype(float) for k in range(2)
    )
    order = np.lexsort((age, well))
    age, oil = age[order], oil[order]
    first = np.cumsum(rows) - rows
    at = np.arange(len(oil))
    is_top = (oil == np.maximum.reduceat(oil, first)[well]) | np.isnan(oil)
    peak = np.minimum.reduceat(np.where(is_top, at, len(oil)), first)
    after = (at >= peak[well]) & (oil > 0)
    n = np.bincount(well[after], minlength=len(rows))
    enough = n >= MIN_POINTS
    found = [np.full(len(rows), np.nan) for _ in range(4)]
    if enough.any():
        used = after & enough[well]
        points = n[enough]
        fits = _best_fits((age - age[peak][well])[used], oil[used], np.cumsum(points) - points, points)
        for column, value in zip(found, fits):
            column[enough] = value
    fitted = np.isfinite(found[3])
    qi, di, b, rmse = (pa.array(column, mask=~fitted) for column in found)
    return pa.RecordBatch.from_pydict(
        {
            "pozo_id": wells_.column("pozo_id"),
            "cohorte": wells_.column("cohorte"),
            "ajustado": pa.array(fitted),
            "qi": qi,
            "di": di,
            "b": b,
            "mes_pico": pa.array(age[peak].astype("int32")),
            "meses_ajuste": pa.array(n.astype("int32")),
            "ultimo_mes_vida": pa.array(age[first + rows - 1].astype("int32")),
            "rmse_log": rmse,
        }
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, WELLS_AT_ONCE):
            yield _fit_wells(batch.slice(start, WELLS_AT_ONCE))


def history_until(fact: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The fact rows up to `as_of` (the run date if None), and undated ones.

    A mistyped future date would otherwise end a well's history years ahead.
    """
    cutoff = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return fact.where(F.col("fecha").isNull() | (F.col("fecha") <= cutoff))


def decline_curve_fit(aged: DataFrame) -> DataFrame:
    """One row per well: hyperbolic decline parameters fitted from the peak month on.

    Wells with fewer than four producing months after the peak are returned
    with ajustado = false and NULL parameters.
    """
    history = F.collect_list(F.struct("mes_vida", "petroleo_m3")).alias("_historia")
    return aged.groupBy("pozo_id", "cohorte").agg(history).mapInArrow(_fit_batches, FIT_SCHEMA)


def arps_rate(qi: Column, di: Column, b: Column, t: Column) -> Column:
    """Monthly rate at t months after the peak."""
    return F.when(b == 0, qi * F.exp(-di * t)).otherwise(qi / F.pow(F.lit(1.0) + b * di * t, F.lit(1.0) / b))


def arps_cumulative(qi: Column, di: Column, b: Column, t: Column) -> Column:
    """Volume produced from the peak up to t months after it."""
    exp_case = qi / di * (F.lit(1.0) - F.exp(-di * t))
    harmonic = qi / di * F.log1p(di * t)
    hyper = qi / ((F.lit(1.0) - b) * di) * (
        F.lit(1.0) - F.pow(F.lit(1.0) + b * di * t, (b - F.lit(1.0)) / b)
    )
    return F.when(b == 0, exp_case).when(b == 1, harmonic).otherwise(hyper)


def _end_age(qi: Column, di: Column, b: Column, limit_rate: float, horizon: Column) -> Column:
    """Months after the peak when the rate reaches `limit_rate`, capped by `horizon`."""
    ratio = qi / F.lit(limit_rate)
    t_exp = F.log(ratio) / di
    t_hyp = (F.pow(ratio, b) - F.lit(1.0)) / (b * di)
    t_lim = F.when(ratio <= 1, F.lit(0.0)).when(b == 0, t_exp).otherwise(t_hyp)
    return F.least(t_lim, horizon)


def eur_per_well(
    fact: DataFrame,
    fits: DataFrame,
    limit_rate: float = 1.0,
    life_months: int = 360,
) -> DataFrame:
    """Per well: oil produced to date plus the fitted remainder to the economic limit.

    The remainder runs from the last reported month until the rate falls to
    `limit_rate` or the well reaches `life_months` of life; unfitted wells
    count only what they produced.
    """
    produced = (
        fact.where(F.col("pozo_id").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("pozo_id")
        .agg(F.sum("petroleo_m3").alias("producido_m3"))
    )
    qi, di, b = F.col("qi"), F.col("di"), F.col("b")
    t_now = (F.col("ultimo_mes_vida") - F.col("mes_pico")).cast("double")
    horizon = (F.lit(life_months) - F.col("mes_pico")).cast("double")
    t_end = F.greatest(_end_age(qi, di, b, limit_rate, horizon), t_now)
    remaining = F.when(
        F.col("ajustado"), arps_cumulative(qi, di, b, t_end) - arps_cumulative(qi, di, b, t_now)
    ).otherwise(F.lit(0.0))
    return fits.join(produced, "pozo_id").select(
        "pozo_id",
        "cohorte",
        "ajustado",
        "producido_m3",
        F.greatest(remaining, F.lit(0.0)).alias("remanente_m3"),
    )


def eur_estimate(fact: DataFrame, fits: DataFrame, limit_rate: float = 1.0) -> DataFrame:
    """EUR summed by cohort and credited holding (the holding of the well's first row)."""
    holding = wells.well_first_seen(fact).select("pozo_id", "empresa_grupo")
    per_well = eur_per_well(fact, fits, limit_rate).join(holding, "pozo_id", "left")
    return per_well.groupBy("cohorte", "empresa_grupo").agg(
        F.count(F.lit(1)).alias("pozos"),
        F.count_if("ajustado").alias("pozos_ajustados"),
        F.sum("producido_m3").alias("producido_m3"),
        F.sum("remanente_m3").alias("remanente_m3"),
        F.sum(F.col("producido_m3") + F.col("remanente_m3")).alias("eur_m3"),
        F.avg(F.col("producido_m3") + F.col("remanente_m3")).alias("eur_prom_m3"),
    )


def production_forecast(
    aged: DataFrame,
    fits: DataFrame,
    curves: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = 12,
    active_within: int = 3,
    recent: int = 6,
) -> DataFrame:
    """Oil, gas and water of each active well for the `months` months after the last on record.

    All wells get the same months, also those that report late.

    Active: the well reported within `active_within` months before the last
    month on record up to `as_of`. Oil follows the well's fitted decline;
    unfitted wells scale their last oil by the cohort type curve (ratio of
    the cohort's mean oil at the future and the current age), or hold it flat
    where the curve has no cell. Gas and water follow the well's gas-oil and
    water-oil ratios over its last `recent` months.
    """
    cutoff = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    dated = aged.where(F.col("fecha") <= cutoff)
    # The latest month on record is one scalar, read once.
    last_month = dated.agg(F.max("fecha")).first()[0]
    rank = F.row_number().over(Window.partitionBy("pozo_id").orderBy(F.col("fecha").desc()))
    recent_rows = dated.withColumn("_r", rank).where(F.col("_r") <= recent)
    per_well = recent_rows.groupBy("pozo_id", "cohorte").agg(
        F.max("fecha").alias("_fecha"),
        F.max("mes_vida").alias("_edad"),
        F.max_by("petroleo_m3", "fecha").alias("_oil_last"),
        F.try_divide(F.sum("gas_mm3"), F.sum("petroleo_m3")).alias("_gor"),
        F.try_divide(F.sum("agua_m3"), F.sum("petroleo_m3")).alias("_wor"),
    )
    if last_month is None:
        return aged.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    active = per_well.where(
        F.col("_fecha") >= F.add_months(F.lit(last_month), -active_within)
    )
    steps = active.join(fits.drop("cohorte"), "pozo_id", "left").withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.lit(months)))
    )
    late = months_between_whole(F.lit(last_month), F.col("_fecha"))
    age = F.col("_edad") + late + F.col("k")
    curve_now = curves.select(
        "cohorte", F.col("mes_vida").alias("_edad"), F.col("petroleo_prom_m3").alias("_c0")
    )
    curve_next = curves.select(
        "cohorte", F.col("mes_vida").alias("_edad_k"), F.col("petroleo_prom_m3").alias("_ck")
    )
    steps = (
        steps.withColumn("_edad_k", age)
        .join(curve_now, ["cohorte", "_edad"], "left")
        .join(curve_next, ["cohorte", "_edad_k"], "left")
    )
    t = (age - F.col("mes_pico")).cast("double")
    fitted = F.col("ajustado") & F.col("qi").isNotNull()
    oil = F.when(fitted, arps_rate(F.col("qi"), F.col("di"), F.col("b"), t)).otherwise(
        F.col("_oil_last") * F.coalesce(F.try_divide(F.col("_ck"), F.col("_c0")), F.lit(1.0))
    )
    return steps.select(
        "pozo_id",
        F.add_months(F.lit(last_month), F.col("k")).alias("fecha"),
        age.cast("int").alias("mes_vida"),
        oil.alias("petroleo_m3"),
        (oil * F.coalesce(F.col("_gor"), F.lit(0.0))).alias("gas_mm3"),
        (oil * F.coalesce(F.col("_wor"), F.lit(0.0))).alias("agua_m3"),
        F.when(fitted, F.lit("hiperbolica")).otherwise(F.lit("curva_tipo")).alias("metodo"),
    )


def forecast_backtest(fact: DataFrame, origin: dt.date | str, months: int = 12, recent: int = 3) -> DataFrame:
    """Each active well's oil forecast from before `origin`, next to what was reported from then on.

    Active: the well produced oil in the `months` before. Its level is the mean of its last `recent`
    rows, and from there it falls as its fitted decline does, or else as its cohort's type curve.
    The forecast never sees a row from `origin` on. petroleo_simple repeats the level unchanged.
    """
    start = F.lit(str(origin)).cast("date")
    known = fact.where(F.col("pozo_id").isNotNull() & F.col("fecha").isNotNull())
    aged = wells.well_cohort_age(known.where(F.col("fecha") < start))
    fits = decline_curve_fit(aged)
    newest = F.row_number().over(Window.partitionBy("pozo_id").orderBy(F.col("fecha").desc()))
    per_well = (
        aged.select("pozo_id", "cohorte", "fecha", "mes_vida", "petroleo_m3", newest.alias("_n"))
        .groupBy("pozo_id", "cohorte")
        .agg(
            F.avg(F.when(F.col("_n") <= recent, F.col("petroleo_m3"))).alias("_level"),
            F.avg(F.when(F.col("_n") <= recent, F.col("mes_vida"))).alias("_age"),
            F.max(F.struct("fecha", "mes_vida")).alias("_last"),
            F.max((F.col("petroleo_m3") > 0) & (F.col("fecha") >= F.add_months(start, -months))).alias("_active"),
        )
        .where("_active")
    )
    steps = per_well.join(fits.drop("cohorte"), "pozo_id", "left").withColumn(
        "_k", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    )
    steps = steps.withColumn("fecha", F.add_months(start, F.col("_k"))).withColumn(
        "_then", F.col("_last.mes_vida") + months_between_whole(F.col("fecha"), F.col("_last.fecha"))
    )
    curves = wells.cohort_decline_curves(aged).select("cohorte", "mes_vida", "petroleo_prom_m3")
    for at, name in ((F.round("_age").cast("int"), "_curve_now"), (F.col("_then"), "_curve_then")):
        curve = curves.select("cohorte", F.col("mes_vida").alias("_at"), F.col("petroleo_prom_m3").alias(name))
        steps = steps.withColumn("_at", at).join(curve, ["cohorte", "_at"], "left").drop("_at")

    def rate(age: Column) -> Column:
        since_peak = F.greatest(age - F.col("mes_pico"), F.lit(0)).cast("double")
        return arps_rate(F.col("qi"), F.col("di"), F.col("b"), since_peak)

    fall = F.when(F.col("ajustado"), F.try_divide(rate(F.col("_then")), rate(F.col("_age")))).otherwise(
        F.try_divide(F.col("_curve_then"), F.col("_curve_now"))
    )
    fall = F.when(F.isnan(fall) | (fall < 0), None).otherwise(F.least(fall, F.lit(1.0)))
    level = F.greatest(F.col("_level"), F.lit(0.0))
    real = known.select("pozo_id", "fecha", F.col("petroleo_m3").alias("petroleo_real"))
    return steps.join(real, ["pozo_id", "fecha"], "left").select(
        "pozo_id", "fecha", "petroleo_real", (level * F.coalesce(fall, F.lit(1.0))).alias("petroleo_pred"),
        F.col("_level").alias("petroleo_simple"),
    )


def forecast_error(backtest: DataFrame) -> DataFrame:
    """The total absolute error of a backtest's forecasts, and that of repeating each well's level."""
    def error(name: str) -> Column:
        return F.sum(F.abs(F.col(name) - F.col("petroleo_real")))

    return backtest.agg(
        F.count_distinct("pozo_id").alias("pozos"), F.count("petroleo_real").alias("filas"),
        error("petroleo_pred").alias("error_m3"), error("petroleo_simple").alias("error_simple_m3"),
    )
