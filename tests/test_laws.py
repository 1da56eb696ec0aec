"""Laws and brute-force checks of the outputs that have no exact reference SQL."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck
from wellspark import jobs
from wellspark.plans import forecast, production, reference_sql, run, wells
from wellspark.sources.tables import read_sources


def test_new_wells_sum_to_wells_with_holding(spark, sf001):
    first = jobs.well_first_seen_job(spark, sf001)
    total = jobs.new_wells_job(spark, sf001).agg(F.sum("pozos_nuevos")).first()[0]
    assert total == first.where(F.col("empresa_grupo").isNotNull()).count()


def test_approx_distinct_wells_within_bounds(spark, sf001):
    exact = jobs.monthly_production_job(spark, sf001).where("pozos_activos > 0").toPandas()
    approx = jobs.approx_distinct_wells_by_month_job(spark, sf001).toPandas()
    m = exact.merge(approx, on=["anio_mes", "empresa_grupo"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    small = m["pozos_activos"] < 100
    assert (m.loc[small, "pozos_aprox"] == m.loc[small, "pozos_activos"]).all()
    rel = (m["pozos_aprox"] - m["pozos_activos"]).abs() / m["pozos_activos"]
    assert (rel <= 0.05).all()


def test_type_curve_percentiles_are_cell_values_near_rank(spark, sf001):
    got = jobs.type_curve_percentiles_job(spark, sf001).toPandas()
    aged = jobs.well_cohort_age_job(spark, sf001)
    fact = jobs._fact(spark, sf001).select("pozo_id", "fecha", "petroleo_m3")
    cells = aged.join(fact, ["pozo_id", "fecha"]).toPandas()
    curves = jobs.cohort_decline_curves_job(spark, sf001).toPandas()
    assert len(got) == len(curves)
    for row in got.itertuples():
        vals = np.sort(cells[(cells.cohorte == row.cohorte) & (cells.mes_vida == row.mes_vida)].petroleo_m3.to_numpy())
        n = len(vals)
        tol = max(1, int(np.ceil(0.01 * n)))
        for p, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks), f"{v} is not a value of the cell"
            target = p * n
            assert np.min(np.abs(ranks + 1 - target)) <= tol + 1
        assert row.p10 <= row.p50 <= row.p90


def test_decline_fit_recovers_known_parameters(spark):
    rows = []
    truth = {"a": (800.0, 0.15, 0.8), "b": (300.0, 0.05, 0.0), "c": (1200.0, 0.3, 1.5)}
    for well, (qi, di, b) in truth.items():
        for t in range(36):
            q = qi * np.exp(-di * t) if b == 0 else qi / (1 + b * di * t) ** (1 / b)
            rows.append((well, 2020, t, float(q)))
    rows.append(("short", 2021, 0, 5.0))
    aged = spark.createDataFrame(rows, "pozo_id string, cohorte int, mes_vida int, petroleo_m3 double")
    fits = {r.pozo_id: r for r in forecast.decline_curve_fit(aged).collect()}
    for well, (qi, di, b) in truth.items():
        f = fits[well]
        assert f.ajustado and abs(f.b - b) < 1e-6
        assert abs(f.qi / qi - 1) < 1e-6 and abs(f.di / di - 1) < 1e-6
    assert not fits["short"].ajustado


def test_eur_adds_remaining_to_produced(spark, sf001):
    eur = jobs.eur_estimate_job(spark, sf001).toPandas()
    assert (eur.remanente_m3 >= 0).all()
    assert np.allclose(eur.eur_m3, eur.producido_m3 + eur.remanente_m3)
    wells_total = jobs.well_first_seen_job(spark, sf001).where("primer_mes is not null").count()
    assert eur.pozos.sum() == wells_total


def test_a_mistyped_future_month_changes_no_fit(spark):
    def month(k):
        return dt.date(2020 + k // 12, 1 + k % 12, 1)

    rows = [("a", month(k), 900 * 0.9**k) for k in range(24)]
    found = []
    for extra in ([], [("a", dt.date(2099, 1, 1), 5.0)]):
        fact = spark.createDataFrame(rows + extra, "pozo_id string, fecha date, petroleo_m3 double")
        history = forecast.history_until(fact, dt.date(2022, 1, 1))
        fits = forecast.decline_curve_fit(wells.well_cohort_age(history))
        found.append(forecast.eur_per_well(history, fits).first())
    assert found[0] == found[1] and found[0].remanente_m3 > 0


def test_forecast_is_twelve_months_per_active_well(spark, sf001):
    fc = jobs.production_forecast_job(spark, sf001).toPandas()
    assert fc.fecha.nunique() == 12
    assert len(fc) > 0
    per_well = fc.groupby("pozo_id").size()
    assert (per_well == 12).all()
    assert (fc.petroleo_m3 >= 0).all()


def test_csv_rows_match_python_csv_reader(spark, sf001):
    lines = duck(sf001).sql("SELECT * FROM csv_lines").df()
    files = {r.archivo: r for r in jobs.csv_scan_autodetect_job(spark, sf001).collect()}
    got = {(r.archivo, r.linea): list(r.campos) for r in jobs.csv_parse_rows_job(spark, sf001).collect()}
    for row in lines.itertuples():
        if row.linea == 1:
            continue
        sep = files[row.archivo].separador
        want = next(csv.reader(io.StringIO(row.texto), delimiter=sep)) if row.texto else [""]
        assert got[(row.archivo, row.linea)] == want


def test_csv_export_format(spark, sf001):
    lines = jobs.csv_export_job(spark, sf001).orderBy("linea").toPandas()
    share = jobs.market_share_job(spark, sf001).count()
    assert len(lines) == share + 1
    assert lines.texto[0] == "﻿anio,empresa_grupo,boe,market_share_pct,anio_parcial"
    body = lines.texto[1:]
    fields = body.str.rsplit(",", n=3)
    numbers = pd.concat([fields.str[1], fields.str[2]])
    assert numbers[numbers != ""].str.fullmatch(r"-?[0-9]+\.[0-9]+").all()
    assert set(fields.str[3]) <= {"True", "False"}


def test_source_overlap_sums_to_kept_rows(spark, sf001):
    report = jobs.source_overlap_report_job(spark, sf001).groupBy("archivo").agg(F.sum("filas").alias("n"))
    kept = jobs.filter_play_job(spark, sf001).groupBy("archivo").count()
    joined = report.join(kept, "archivo", "full").collect()
    assert all(r.n == r["count"] for r in joined)


def test_run_isolates_a_failing_table(spark, sf0001, monkeypatch):
    def broken(fact):
        raise ValueError("field table broke")

    monkeypatch.setattr(production, "field_production", broken)
    out = tempfile.mkdtemp(prefix="runs-")
    status, run_dir = run.run_all_outputs(spark, read_sources(spark, sf0001), out)
    rows = {r.tabla: r for r in status.collect()}
    assert len(rows) == 9
    assert not rows["field_production"].ok and "broke" in rows["field_production"].error
    assert all(r.ok for name, r in rows.items() if name != "field_production")
    assert not os.path.exists(os.path.join(run_dir, "field_production"))
    manifest = spark.read.schema(run.MANIFEST_SCHEMA).json(os.path.join(run_dir, "manifest")).first()
    assert "field_production" not in manifest.tablas
    assert manifest.tablas["fact_table"] == rows["fact_table"].filas
    assert manifest.registros == rows["fact_table"].filas


@pytest.fixture(scope="module")
def odd(data_root):
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def test_every_job_runs_on_odd_rows(spark, odd):
    skip = {"run_all_outputs", "run_manifest", "csv_export", "incremental_fact_upsert"}
    for name in [n[:-4] for n in dir(jobs) if n.endswith("_job")]:
        if name in skip:
            continue
        df = getattr(jobs, f"{name}_job")(spark, odd)
        df.write.format("noop").mode("overwrite").save()
