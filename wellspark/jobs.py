"""Ready-to-run jobs: each reads the tables of a folder and returns one output table.

Every function takes (spark, folder), where the folder holds the production
tables (prod_hist, prod_annual, prod_sigla, prod_free), source_files,
holding_rules and csv_lines as parquet. They return lazy DataFrames; writing
and collecting is left to the caller (see `wellspark.plans.run` for the
scheduled job that writes every output).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.config import Limits
from wellspark.operators.canonical import CANONICAL_COLUMNS, canonical_rows_full
from wellspark.operators.consolidate import classify_operators
from wellspark.plans import audit, completeness, completions, fields, forecast, identity, incremental
from wellspark.plans import production as prod
from wellspark.plans import quality as dq
from wellspark.plans import publications, run, wells
from wellspark.functions.holdings import rules_from_table
from wellspark.plans.fact import FACT_CORE_COLUMNS, FactPlan, fact_table, plan_fact
from wellspark.session import checkpoint_dir
from wellspark.sources import csv_text, sinks
from wellspark.sources.tables import read_sources, read_table

# Session setting holding the cut-off date of the date rules (yyyy-MM-dd);
# unset means the run date.
AS_OF_CONF = "wellspark.asOf"


def as_of_date(spark: SparkSession) -> dt.date | None:
    value = spark.conf.get(AS_OF_CONF, None)
    return dt.date.fromisoformat(value) if value else None


def _plan(spark: SparkSession, folder: str) -> FactPlan:
    return plan_fact(read_sources(spark, folder))


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    return _plan(spark, folder).fact


def _scratch_root(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint folder for outputs of jobs run without a target."""
    return f"{checkpoint_dir(spark).rstrip('/')}/wellspark-{name}"


def _published(spark: SparkSession, plan: FactPlan) -> tuple[DataFrame, DataFrame]:
    return run.publish_fact(plan, run.new_run_folder(_scratch_root(spark, "facts")))


# --- consolidation stages -------------------------------------------------


def canonical_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """All four sources in canonical form, repeats kept."""
    return canonical_rows_full(read_sources(spark, folder, with_rules=False)).select(
        *CANONICAL_COLUMNS
    )


def parse_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """First day of each source row's period, or NULL when it cannot be read."""
    return canonical_rows_full(read_sources(spark, folder, with_rules=False)).select(
        "archivo", "fila", "fecha"
    )


def coerce_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Oil, gas and water of every source row as numbers."""
    return canonical_rows_full(read_sources(spark, folder, with_rules=False)).select(
        "archivo", "fila", "petroleo_m3", "gas_mm3", "agua_m3"
    )


def normalize_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned operator, basin, field, formation, resource type and province of every row."""
    return canonical_rows_full(read_sources(spark, folder, with_rules=False)).select(
        "archivo", "fila", "empresa", "cuenca", "yacimiento", "formacion", "tipo_recurso",
        "provincia",
    )


def filter_play_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of the target play."""
    return _plan(spark, folder).kept.select(*CANONICAL_COLUMNS)


def dedup_well_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per well and month, first in source priority and line order."""
    return _plan(spark, folder).deduped.select(*CANONICAL_COLUMNS)


def classify_operator_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every operator spelling with its parent holding."""
    plan = _plan(spark, folder)
    return classify_operators(plan.canonical, plan.rules)


def enrich_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns, BOE, gas volume, water cut and GOR of every kept row."""
    return _fact(spark, folder).select(
        "pozo_id", "fecha", "anio", "mes", "anio_mes", "boe", "gas_m3", "water_cut_pct", "gor"
    )


def fact_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the consolidated well-month fact table with its source report, and return its rows."""
    fact, _ = _published(spark, _plan(spark, folder))
    return fact_table(fact)


def fact_table_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table divided by year and return it as readers find it."""
    return _published(spark, _plan(spark, folder))[1]


def fact_resolved_wells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with each well under one id, also where sources only give its name.

    Names with no id or several are reported beside the written table.
    """
    sources = read_sources(spark, folder)
    root = run.new_run_folder(_scratch_root(spark, "resolved"))
    fact, _ = run.publish_fact(plan_fact(identity.resolve_wells(sources)), root)
    sinks.write_csv(identity.unresolved_names(sources), f"{root}/unresolved_names", ["nombre"], single_file=False)
    return fact.select(*FACT_CORE_COLUMNS)


# --- production tables ----------------------------------------------------


def monthly_production_job(spark: SparkSession, folder: str) -> DataFrame:
    """Oil, gas, water and BOE per month and holding, with the count of reporting wells."""
    return prod.monthly_production(_fact(spark, folder))


def field_production_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly oil, gas and BOE per field and holding, with distinct wells."""
    return prod.field_production(_fact(spark, folder))


def historical_source_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the field and well tables of the historical file alone; returns production by field.

    That file names no fields, so they drop out of the grouping.
    """
    fact = run.written_once(plan_fact(read_sources(spark, folder, names=("prod_hist",))).fact)
    totals = prod.well_lifetime_totals(fact)
    root = run.new_run_folder(_scratch_root(spark, "historical"))
    wells_order = ["pozo_id", "empresa_grupo"]
    sinks.write_csv(prod.field_production(fact), f"{root}/field_production", ["empresa_grupo", "anio"])
    sinks.write_csv(totals, f"{root}/well_lifetime_totals", wells_order, single_file=False)
    sinks.write_csv(prod.top_wells(totals, Limits.top_n), f"{root}/top_wells", ["rank"])
    sinks.write_csv(prod.well_efficiency(fact), f"{root}/well_efficiency", wells_order, single_file=False)
    return prod.field_production(fact)


def well_lifetime_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime volumes, BOE, months reported and first/last month per well group."""
    return prod.well_lifetime_totals(_fact(spark, folder))


def top_wells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The well groups with the most cumulative BOE, ranked 1..n."""
    return prod.top_wells(prod.well_lifetime_totals(_fact(spark, folder)), Limits.top_n)


def well_efficiency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean water cut, gas-oil ratio and oil per producing well group, with its maturity stage."""
    return prod.well_efficiency(_fact(spark, folder))


def market_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding's share of the year's BOE, flagged when the year has under ten months."""
    return prod.market_share(_fact(spark, folder))


def partial_year_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct months per year and whether the year counts as partial."""
    return prod.partial_years(_fact(spark, folder))


def holding_yoy_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding's BOE against its BOE of the previous calendar year."""
    return prod.holding_yoy_growth(prod.market_share(_fact(spark, folder)))


def holding_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: holdings, the leader and its share, and the Herfindahl index."""
    return prod.holding_concentration(prod.market_share(_fact(spark, folder)))


def holding_active_wells_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and holding: reporting wells, wells with oil and BOE per well."""
    return prod.holding_active_wells_by_year(_fact(spark, folder))


def water_cut_by_holding_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted water cut per holding and month."""
    return prod.water_cut_by_holding_month(_fact(spark, folder))


def gor_by_field_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted gas-oil ratio per field and year."""
    return prod.gor_by_field_year(_fact(spark, folder))


def well_stage_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Well groups per holding and maturity stage, with their mean oil."""
    return prod.well_stage_counts(prod.well_efficiency(_fact(spark, folder)))


def top_fields_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five fields with the most BOE in each year."""
    return prod.top_fields_by_year(_fact(spark, folder))


def dataset_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Covered period and exact counts of rows, wells, holdings and fields."""
    return prod.dataset_summary(_fact(spark, folder))


def approx_distinct_wells_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct wells per month and holding (exact for small groups)."""
    return prod.approx_distinct_wells_by_month(_fact(spark, folder))


# --- well histories -------------------------------------------------------


def well_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each well's first month and the holding and field of its first row read."""
    return wells.well_first_seen(_fact(spark, folder))


def new_wells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wells starting per month, by the holding credited with the well."""
    return wells.new_wells(wells.well_first_seen(_fact(spark, folder)))


def well_cohort_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start-year cohort and month of life of every dated row of a known well."""
    return wells.well_cohort_age(_fact(spark, folder)).select(
        "pozo_id", "fecha", "cohorte", "mes_vida"
    )


def cohort_decline_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean oil, gas and BOE per cohort and month of life, for cells with enough wells."""
    return wells.cohort_decline_curves(wells.well_cohort_age(_fact(spark, folder)))


def type_curve_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """P10, P50 and P90 monthly oil per cohort and month of life."""
    return wells.type_curve_percentiles(wells.well_cohort_age(_fact(spark, folder)))


def cumulative_production_by_age_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running cumulative oil, gas and BOE of every well by month of life."""
    return wells.cumulative_production_by_age(wells.well_cohort_age(_fact(spark, folder))).drop(
        "cohorte"
    )


def cohort_cumulative_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cumulative BOE per well by cohort and month of life."""
    aged = wells.well_cohort_age(_fact(spark, folder))
    return wells.cohort_cumulative_curve(wells.cumulative_production_by_age(aged))


def peak_rate_by_well_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each well's peak monthly oil in its first year and the month it occurred."""
    return wells.peak_rate_by_well(wells.well_cohort_age(_fact(spark, folder)))


def first_year_decline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fall in oil rate from month of life 0 to 12, for wells reporting both."""
    return wells.first_year_decline(wells.well_cohort_age(_fact(spark, folder)))


def well_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing months inside each well's reporting span."""
    return wells.well_gaps(_fact(spark, folder))


def operator_transfers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months where a well's holding differs from the previous month present."""
    return wells.operator_transfers(_fact(spark, folder))


def type_curves_per_lateral_metre_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decline curves by start year per metre of lateral."""
    aged = wells.well_cohort_age(_fact(spark, folder))
    return completions.type_curves_per_lateral_metre(aged, read_table(spark, folder, "well_completions"))


def parent_child_wells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every well's older neighbours within 500 m, next to its first-year oil."""
    aged = wells.well_cohort_age(_fact(spark, folder))
    return completions.parent_child_wells(aged, read_table(spark, folder, "well_completions"))


# --- data quality ---------------------------------------------------------


def data_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The seven quality rules with counts, share of rows, severity and description."""
    return dq.data_quality_report(_fact(spark, folder), as_of_date(spark))


def dq_negative_production_job(spark: SparkSession, folder: str) -> DataFrame:
    """Negative oil, gas and water cells in the fact table."""
    return dq.dq_single(_fact(spark, folder), "produccion_negativa", "negativos")


def dq_future_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows dated after the cut-off date."""
    return dq.dq_single(_fact(spark, folder), "fecha_futura", "futuras", as_of_date(spark))


def dq_invalid_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose period could not be read."""
    return dq.dq_single(_fact(spark, folder), "fecha_invalida", "invalidas")


def dq_missing_operator_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with no identifiable operator."""
    return dq.dq_single(_fact(spark, folder), "sin_empresa", "sin_empresa")


def dq_missing_well_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a well id."""
    return dq.dq_single(_fact(spark, folder), "sin_pozo_id", "sin_pozo")


def dq_water_cut_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose water cut lies outside 0 to 100 percent."""
    return dq.dq_single(_fact(spark, folder), "water_cut_invalido", "fuera_de_rango")


def monthly_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total BOE per month and its absolute relative change from the previous month present."""
    return dq.monthly_change(_fact(spark, folder))


def dq_monthly_jump_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose total BOE moves by more than half against the previous month present."""
    return dq.monthly_jumps(dq.monthly_change(_fact(spark, folder)))




# --- audits ---------------------------------------------------------------


def quarantine_bad_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows breaking at least one quality rule, with every rule they break."""
    canonical = canonical_rows_full(read_sources(spark, folder, with_rules=False))
    return audit.quarantine_bad_rows(canonical, as_of_date(spark)).select(
        "archivo", "fila", "pozo_id", "fecha", "reglas"
    )


def load_lag_by_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and production year: rows, largest load delay and late rows, in days."""
    return audit.load_lag_by_source(canonical_rows_full(read_sources(spark, folder, with_rules=False)))


def revision_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Later versions of a well-month within one source, with the oil change."""
    return audit.revision_history(canonical_rows_full(read_sources(spark, folder, with_rules=False)))


def source_overlap_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each source in the play, by the source whose row won their key."""
    return audit.source_overlap_report(_plan(spark, folder).kept)


def dedup_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Well-months with differing versions: copies, versions, kept and largest dropped oil."""
    return audit.dedup_conflicts(_plan(spark, folder).kept)


# Load times of the two publications that are compared.
PUBLISHED = ("2025-07-01T00:00:00Z", "2026-07-01T00:00:00Z")


def publication_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months and holdings whose production was added, withdrawn or revised between two publications."""
    plan = _plan(spark, folder)
    before, after = (incremental.epoch_micros(spark, time) for time in PUBLISHED)
    return publications.publication_restatement(plan.kept, plan.rules, before, after)


def reporting_triangle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's production was known one to twelve months after its end."""
    plan = _plan(spark, folder)
    return completeness.reporting_triangle(plan.kept, plan.rules, incremental.epoch_micros(spark, PUBLISHED[1]))


def recent_months_nowcast_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the latest months will come to once all their reports are in."""
    return completeness.recent_months_nowcast(run.written_once(reporting_triangle_job(spark, folder)))


def production_treadmill_job(spark: SparkSession, folder: str) -> DataFrame:
    """How fast existing wells decline, and how much of each month new wells contributed."""
    return wells.production_treadmill(wells.well_cohort_age(_fact(spark, folder)))


def well_efficiency_volume_weighted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted water cut and gas-oil ratio per well, beside the published means."""
    return prod.well_efficiency_volume_weighted(_fact(spark, folder))


def field_production_completed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly production per field, where rows without a field take that of their well.

    The fact table with completed fields is written, and beside it how many rows had a field,
    got one and have none.
    """
    plan = plan_fact(identity.resolve_wells(read_sources(spark, folder)))
    root = run.new_run_folder(_scratch_root(spark, "fields"))
    completed = run.written_once(fields.with_fields(run.written_once(plan.fact), plan.kept))
    sinks.write_by_year(completed.select(*plan.published), f"{root}/fact_table")
    sinks.write_csv(completed.groupBy(fields.ORIGIN).count(), f"{root}/field_origins", [fields.ORIGIN])
    return fields.field_production_completed(completed)


# --- raw CSV text ---------------------------------------------------------


def _csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def csv_scan_autodetect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Separator, normalized header and data line count of each raw CSV file."""
    return csv_text.scan_files(_csv_lines(spark, folder))


def csv_parse_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the raw CSV files split into text fields."""
    lines = _csv_lines(spark, folder)
    return csv_text.parse_rows(lines, csv_text.scan_files(lines))


def resolve_column_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header name chosen for each canonical column of each raw CSV file."""
    return csv_text.resolve_aliases(csv_text.scan_files(_csv_lines(spark, folder)))


def csv_sources_to_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table of the raw CSV extracts alone and return its core columns."""
    rules = rules_from_table(read_table(spark, folder, "holding_rules"))
    path = run.new_run_folder(_scratch_root(spark, "csv-facts")) + "/fact_table"
    return sinks.write_by_year(csv_text.csv_to_fact(_csv_lines(spark, folder), rules), path).select(*FACT_CORE_COLUMNS)


# --- scheduled run and exports --------------------------------------------


def run_all_outputs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every output of one run; one status row per table."""
    status, _ = run.run_all_outputs(
        spark, read_sources(spark, folder), _scratch_root(spark, "runs"), as_of_date(spark)
    )
    return status


def run_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full export and return the manifest it wrote, read back."""
    _, run_dir = run.run_all_outputs(
        spark, read_sources(spark, folder), _scratch_root(spark, "runs"), as_of_date(spark)
    )
    return spark.read.schema(run.MANIFEST_SCHEMA).json(f"{run_dir}/manifest")


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the market-share table as published CSV and return the written lines."""
    share = prod.market_share(_fact(spark, folder))
    path = run.new_run_folder(_scratch_root(spark, "exports")) + "/market_share"
    order = ["anio", F.col("market_share_pct").desc_nulls_last(), "empresa_grupo"]
    sinks.write_csv(share, path, order)
    return sinks.read_lines(spark, path)


# --- incremental maintenance ----------------------------------------------

# Load time up to which the stored fact table is first built, before the
# later loads are merged in.
INCREMENTAL_CUTOFF = "2024-01-01"


def incremental_fact_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from loads up to a cut-off, then upsert every later load.

    The result equals the fact table rebuilt from all rows.
    """
    sources = read_sources(spark, folder)
    rules = rules_from_table(sources.holding_rules)
    canonical = canonical_rows_full(sources)
    store = incremental.FactStore(spark, run.new_run_folder(_scratch_root(spark, "fact-store")))
    incremental.upsert_until(store, canonical, INCREMENTAL_CUTOFF)
    incremental.upsert_until(store, canonical, None)
    return store.fact(rules)


# --- decline curves and forecasts -----------------------------------------


def _history(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows up to the cut-off date, written once: fits, curves and sums all read them."""
    checkpoint_dir(spark)
    fact = _fact(spark, folder).select(
        "prioridad", "fila", "pozo_id", "fecha", "empresa_grupo", "yacimiento",
        "petroleo_m3", "gas_mm3", "agua_m3", "boe",
    )
    return forecast.history_until(fact, as_of_date(spark)).checkpoint()


def decline_curve_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hyperbolic decline parameters of every well."""
    history = forecast.history_until(_fact(spark, folder), as_of_date(spark))
    return forecast.decline_curve_fit(wells.well_cohort_age(history))


def eur_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ultimate oil recovery by cohort and holding."""
    history = _history(spark, folder)
    fits = forecast.decline_curve_fit(wells.well_cohort_age(history))
    return forecast.eur_estimate(history, fits)


def production_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Next twelve months of oil, gas and water of every active well."""
    aged = wells.well_cohort_age(_history(spark, folder))
    fits = forecast.decline_curve_fit(aged)
    curves = wells.cohort_decline_curves(aged)
    return forecast.production_forecast(aged, fits, curves, as_of_date(spark))


# First month that the backtest forecasts.
BACKTEST_ORIGIN = "2025-07-01"


def forecast_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every active well's oil forecast from an earlier month, next to what was reported.

    The total error is reported beside that of repeating each well's latest oil.
    """
    fact = run.written_once(_fact(spark, folder).select("pozo_id", "fecha", "petroleo_m3", "gas_mm3", "boe"))
    tested = run.written_once(forecast.forecast_backtest(fact, BACKTEST_ORIGIN))
    root = run.new_run_folder(_scratch_root(spark, "backtest"))
    sinks.write_csv(forecast.forecast_error(tested), f"{root}/forecast_error", ["pozos"])
    return tested.drop("petroleo_simple")


def source_stage_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, kept by the play filter and removed as duplicates, per source file."""
    from wellspark.plans.fact import stage_counts

    return stage_counts(_plan(spark, folder))


# --- single operators -----------------------------------------------------
# Each of these exposes one step of the consolidation over the whole input.


def multi_source_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every readable source read, normalized and filtered on its own; counts per source."""
    return source_stage_counts_job(spark, folder)


def union_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """The four normalized sources unioned by column name (absent columns NULL)."""
    return canonical_rows_job(spark, folder)


def normalize_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header names of each raw CSV file, without byte-order mark, trimmed and lower-cased."""
    files = csv_text.scan_files(_csv_lines(spark, folder))
    return files.select("archivo", F.posexplode("columnas").alias("posicion", "columna"))


def date_from_year_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month dates of the historical file built from its year and month columns."""
    sources = read_sources(spark, folder, names=("prod_hist",), with_rules=False)
    return canonical_rows_full(sources).select("archivo", "fila", "fecha")


def calendar_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and 'yyyy-MM' label of every fact row."""
    return _fact(spark, folder).select("pozo_id", "fecha", "anio", "mes", "anio_mes")


def boe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Barrels of oil equivalent of every fact row."""
    return _fact(spark, folder).select("pozo_id", "fecha", "petroleo_m3", "gas_mm3", "boe")


def gas_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gas volume in cubic metres of every fact row."""
    return _fact(spark, folder).select("pozo_id", "fecha", "gas_mm3", "gas_m3")


def water_cut_job(spark: SparkSession, folder: str) -> DataFrame:
    """Water share of produced liquid of every fact row."""
    return _fact(spark, folder).select("pozo_id", "fecha", "petroleo_m3", "agua_m3", "water_cut_pct")


def gas_oil_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gas-oil ratio of every fact row."""
    return _fact(spark, folder).select("pozo_id", "fecha", "gas_m3", "petroleo_m3", "gor")


def well_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Maturity stage of every producing well group."""
    return prod.well_efficiency(_fact(spark, folder)).select(
        "pozo_id", "empresa_grupo", "yacimiento", "water_cut_prom", "etapa_pozo"
    )


def ordered_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly production in its published row order (month, then holding)."""
    return prod.monthly_production(_fact(spark, folder)).orderBy("anio_mes", "empresa_grupo")


def pipeline_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled run: every output written; one status row per table."""
    return run_all_outputs_job(spark, folder)
