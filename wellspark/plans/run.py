"""The scheduled job: build the fact table once, write every output and the manifest.

Each run writes into a new folder of its own under the output root, so a
table that fails can never leave an older file of its name behind, and
readers of a finished run see a complete set. The fact table is written once
to the shared checkpoint folder: every output reads only the columns it needs
of that copy, and a lost executor costs a re-read, not a rebuild from the raw
sources.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.config import Limits
from wellspark.plans import production as prod
from wellspark.plans import quality as dq
from wellspark.plans import wells
from wellspark.plans.fact import FactPlan, plan_fact, stage_counts
from wellspark.session import checkpoint_dir
from wellspark.sources.sinks import write_by_year, write_csv, write_json_object
from wellspark.sources.tables import Sources

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "ejecutado_utc string, periodo_desde string, periodo_hasta string, registros bigint, "
    "pozos bigint, empresas bigint, yacimientos bigint, tablas map<string,bigint>, fuente string"
)


@dataclass
class _Output:
    build: Callable[[DataFrame], DataFrame]
    order: list
    single_file: bool = True


def _outputs(as_of, top_n: int) -> dict[str, _Output]:
    return {
        "monthly_production": _Output(prod.monthly_production, ["anio_mes", "empresa_grupo"]),
        # Fields and producing wells grow in number, so their tables are written in parallel.
        "field_production": _Output(
            prod.field_production,
            [F.col("boe").desc(), "yacimiento", "empresa_grupo", "anio"],
            single_file=False,
        ),
        "top_wells": _Output(
            lambda f: prod.top_wells(prod.well_lifetime_totals(f), top_n), ["rank"]
        ),
        "well_efficiency": _Output(
            prod.well_efficiency, ["pozo_id", "empresa_grupo", "yacimiento"], single_file=False
        ),
        "market_share": _Output(
            prod.market_share,
            ["anio", F.col("market_share_pct").desc_nulls_last(), "empresa_grupo"],
        ),
        "new_wells": _Output(
            lambda f: wells.new_wells(wells.well_first_seen(f)), ["anio_mes_inicio", "empresa_grupo"]
        ),
        "cohort_decline_curves": _Output(
            lambda f: wells.cohort_decline_curves(wells.well_cohort_age(f)), ["cohorte", "mes_vida"]
        ),
    }


def new_run_folder(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{root.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def written_once(fact: DataFrame) -> DataFrame:
    """The fact rows written to the shared checkpoint folder and read back from there."""
    spark = fact.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/fact-{uuid.uuid4().hex}"
    fact.write.parquet(path)
    return spark.read.schema(fact.schema).parquet(path)


def publish_fact(plan: FactPlan, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the fact table by year and, beside it, what became of the rows of every source.

    Returns the internal fact rows, stored for further outputs, and the written table. The report
    `sources` has rows read, kept by the play filter and removed as duplicates per file, and names
    the sources that were left out or came without some of their columns.
    """
    fact = written_once(plan.fact)
    table = write_by_year(fact.select(*plan.published), f"{folder}/fact_table")
    problems = fact.sparkSession.createDataFrame(
        sorted(plan.problems.items()), "archivo string, problema string"
    )
    counts = stage_counts(plan, fact).unionByName(problems, allowMissingColumns=True)
    write_csv(counts, f"{folder}/sources", ["archivo"])
    return fact, table


def run_all_outputs(
    spark: SparkSession,
    sources: Sources,
    output_root: str,
    as_of: dt.date | None = None,
    top_n: int = Limits.top_n,
    source_label: str = "production tables",
) -> tuple[DataFrame, str]:
    """`run_outputs` on the production tables. Fails when none of them is readable."""
    sources.require_any()
    return run_outputs(spark, plan_fact(sources), output_root, as_of, top_n, source_label)


def run_outputs(
    spark: SparkSession,
    plan: FactPlan,
    output_root: str,
    as_of: dt.date | None = None,
    top_n: int = Limits.top_n,
    source_label: str = "production tables",
) -> tuple[DataFrame, str]:
    """Write the fact table, seven analytical tables, the quality report and the manifest.

    Returns (status, run folder): one status row per table with ok, rows
    written and the error message of a failed table. Fails when no row
    survives the consolidation.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run_dir = new_run_folder(output_root)
    fact, table = publish_fact(plan, run_dir)
    fact_rows = table.count()
    if fact_rows == 0:
        raise RuntimeError("no row survived the consolidation")
    status: list[tuple[str, bool, int | None, str | None]] = [("fact_table", True, fact_rows, None)]

    outputs = _outputs(as_of, top_n) | {
        "data_quality_report": _Output(lambda f: dq.data_quality_report(f, as_of), ["chequeo"])
    }
    for name, out in outputs.items():
        try:
            rows = write_csv(out.build(fact), f"{run_dir}/{name}", out.order, out.single_file)
            status.append((name, True, rows, None))
        except Exception as exc:  # one failing table must not stop the others
            log.exception("table %s failed", name)
            status.append((name, False, None, str(exc)))

    written = {name: rows for name, ok, rows, _ in status if ok}
    write_json_object(manifest(fact, written, started, source_label), f"{run_dir}/manifest")

    result = spark.createDataFrame(
        status, "tabla string, ok boolean, filas bigint, error string"
    )
    return result, run_dir


def manifest(
    fact: DataFrame, written: dict[str, int], started: dt.datetime, source_label: str
) -> DataFrame:
    """One-row record of a run: time, covered period, fact counts, rows per table, source."""
    tables = F.create_map(
        *[x for name, rows in written.items() for x in (F.lit(name), F.lit(rows).cast("long"))]
    ) if written else F.create_map().cast("map<string,bigint>")
    return prod.dataset_summary(fact).select(
        F.lit(started.isoformat(timespec="seconds")).alias("ejecutado_utc"),
        "periodo_desde",
        "periodo_hasta",
        "registros",
        "pozos",
        "empresas",
        "yacimientos",
        tables.alias("tablas"),
        F.lit(source_label).alias("fuente"),
    )
