"""Physical plans: native operators only, dedup and top-k planned for scale, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from wellspark import jobs
from wellspark.plans import forecast
from wellspark.plans.fact import plan_fact
from wellspark.sources.tables import read_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def formatted(df) -> str:
    """The formatted physical plan, as `explain` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["fact_table", "monthly_production", "market_share", "well_first_seen", "cohort_decline_curves",
     "data_quality_report", "dedup_conflicts", "csv_sources_to_fact"],
)
def test_no_python_in_core_plans(spark, sf0001, name):
    text = formatted(getattr(jobs, f"{name}_job")(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_dedup_limits_groups_before_and_after_the_shuffle(spark, sf0001):
    text = formatted(jobs.dedup_well_month_job(spark, sf0001))
    assert "WindowGroupLimit" in text
    assert "Partial" in text and "Final" in text


def test_triangle_sends_one_narrow_row_per_report(spark, sf0001):
    """Not the winner at each of the thirteen times."""
    assert formatted(jobs.reporting_triangle_job(spark, sf0001)).count("partial_min(") == 1


@pytest.mark.parametrize("name", ["decline_curve_fit", "eur_estimate"])
def test_wells_are_fitted_many_at_a_time(spark, sf0001, name):
    text = formatted(getattr(jobs, f"{name}_job")(spark, sf0001))
    assert "MapInArrow" in text and "FlatMapGroupsInPandas" not in text


def test_backtest_fits_many_wells_at_a_time(spark, sf0001):
    text = formatted(forecast.forecast_backtest(plan_fact(read_sources(spark, sf0001)).fact, "2025-07-01"))
    assert "MapInArrow" in text and "FlatMapGroupsInPandas" not in text


def test_top_wells_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in formatted(jobs.top_wells_job(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    text = formatted(jobs.monthly_production_job(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(schemas) == 4
    assert not any("observaciones" in s or "tef" in s or "cargado" in s for s in schemas)


def test_results_do_not_depend_on_shuffle_width(spark, sf0001):
    key = ["anio_mes", "empresa_grupo"]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        narrow = sorted(map(tuple, jobs.monthly_production_job(spark, sf0001).orderBy(*key).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    wide = sorted(map(tuple, jobs.monthly_production_job(spark, sf0001).orderBy(*key).collect()))
    assert narrow == wide
