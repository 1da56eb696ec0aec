"""Structured Streaming jobs over production rows arriving as files in load order.

Sources: one landing folder per production table (prod_hist, prod_annual,
prod_sigla, prod_free) that receives parquet files as loads arrive. The four
file streams are normalized with the same row-local expressions as the batch
path and unioned into one stream of canonical rows.

Sinks and state:
- The fact table is upserted per micro-batch into a `FactStore`. Each commit
  records the micro-batch id, so a batch replayed after a stop is skipped:
  together with the stream checkpoint no row is lost or applied twice.
- Monthly production is a derived table updated per micro-batch: only the
  months the store wrote for it are recomputed (reading only their years), so late rows and revisions move volumes between months and holdings
  without any lateness cut-off.
- New wells come from a per-well streaming aggregate (first month, holding of
  the first row read), kept in Spark's state store and upserted per batch.
- Rule counts and daily loads are native streaming aggregations (state kept
  by Spark, complete output mode) with no watermark, since no row may be
  dropped for lateness; their state is bounded by sources x rules and
  sources x load days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.config import Limits
from wellspark.functions.dates import month_label
from wellspark.functions.holdings import Rule, holding_of
from wellspark.operators.canonical import NORMALIZERS, priority_map
from wellspark.operators.consolidate import filter_play
from wellspark.plans import production as prod
from wellspark.plans import wells
from wellspark.plans.audit import rule_breaches
from wellspark.plans.incremental import FactStore, VersionedTable
from wellspark.sources.tables import PRODUCTION_SCHEMAS

PRODUCTION_TABLES = tuple(PRODUCTION_SCHEMAS)


def canonical_stream(
    spark: SparkSession,
    landing: str,
    source_files: DataFrame,
    tables: tuple[str, ...] = PRODUCTION_TABLES,
    max_files_per_trigger: int = 8,
) -> DataFrame:
    """One stream of canonical rows from the landing folder of each production table."""
    priorities = priority_map(source_files)
    parts = []
    for name in tables:
        raw = (
            spark.readStream.schema(PRODUCTION_SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{landing.rstrip('/')}/{name}")
        )
        parts.append(NORMALIZERS[name](raw, priorities))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _start(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    if handler is not None:
        writer = writer.foreachBatch(handler)
    return writer.start()


def start_fact_ingest(
    rows: DataFrame, store: FactStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert every micro-batch of canonical rows into the stored fact table.

    With a `ConflictStore` this keeps the conflicting versions of well-months current instead.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id=batch_id)

    return _start(rows, checkpoint, upsert, available_now=available_now)


def _months(rows: DataFrame | None) -> list[str]:
    """Month labels of stored rows (bounded by the calendar, so collected)."""
    if rows is None:
        return []
    label = F.coalesce(F.date_format("fecha", "yyyy-MM"), F.lit("NaT"))
    return [r[0] for r in rows.select("fecha").distinct().select(label).collect()]


def start_monthly_production(
    rows: DataFrame,
    store: FactStore,
    monthly: VersionedTable,
    rules: list[Rule],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep production per month and holding current as rows stream in."""

    def update(batch: DataFrame, batch_id: int) -> None:
        if monthly.already_applied(batch_id):
            return
        store.merge(batch, batch_id=batch_id)
        months = _months(store.last_written())
        if not months:
            return
        years = sorted({"-1" if m == "NaT" else str(int(m[:4])) for m in months})
        fact = store.enriched(rules, years)
        fresh = prod.monthly_production(fact.where(F.col("anio_mes").isin(months)))
        old = monthly.read()
        kept = fresh if old is None else old.where(~F.col("anio_mes").isin(months)).unionByName(fresh)
        monthly.commit(kept, batch_id=batch_id)

    return _start(rows, checkpoint, update, available_now=available_now)


def start_new_wells(
    rows: DataFrame,
    first_seen: VersionedTable,
    rules: list[Rule],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each well's first month and credited holding current as rows stream in.

    Both are a per-well streaming aggregate over the play rows, with no read
    of the fact table: the first month is the minimum date over all rows
    (the set of well-months only grows, and the month is part of the key),
    and the credited holding is that of the well's earliest row in
    (prioridad, fila) order, which always wins its own key and always has a
    holding. State is one row per well; update mode hands each micro-batch
    only the wells it changed, which replace their stored rows.
    """
    first = F.min(
        F.struct(
            F.col("prioridad").alias("p"),
            F.col("fila").alias("f"),
            holding_of(F.col("empresa"), rules).alias("h"),
        )
    )
    per_well = (
        filter_play(rows)
        .where(F.col("pozo_id").isNotNull())
        .groupBy("pozo_id")
        .agg(F.min("fecha").alias("primer_mes"), first.alias("_first"))
        .select(
            "pozo_id",
            "primer_mes",
            month_label(F.col("primer_mes")).alias("anio_mes_inicio"),
            F.col("_first.h").alias("empresa_grupo"),
        )
    )

    def update(changed: DataFrame, batch_id: int) -> None:
        if first_seen.already_applied(batch_id):
            return
        old = first_seen.read()
        kept = changed if old is None else old.join(changed.select("pozo_id"), "pozo_id", "left_anti").unionByName(changed)
        first_seen.commit(kept, batch_id=batch_id)

    return _start(per_well, checkpoint, update, "update", available_now)


def new_wells_from(first_seen: VersionedTable) -> DataFrame:
    return wells.new_wells(first_seen.read())


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete output: every batch carries the whole result, so rewriting
        # it is idempotent under replay.
        batch.write.mode("overwrite").parquet(path)

    return write


def start_quality_counts(
    rows: DataFrame,
    quarantine_path: str,
    counts_path: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Write quarantined rows as they arrive and keep rule counts per source file."""
    flagged = rows.withColumn("reglas", rule_breaches(as_of))
    bad = flagged.where(F.size("reglas") > 0)
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    quarantine = (
        quarantine.trigger(availableNow=True) if available_now else quarantine.trigger(
            processingTime="1 minute"
        )
    ).start()
    counts = bad.select("archivo", F.explode("reglas").alias("regla")).groupBy("archivo", "regla").agg(
        F.count(F.lit(1)).alias("filas")
    )
    counter = _start(
        counts, f"{checkpoint}/counts", _overwrite(counts_path), "complete", available_now
    )
    return quarantine, counter


def load_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def late_rows(fecha: Column, dia: Column, days: int = Limits.late_days) -> Column:
    """Rows whose period lies more than `days` before the load day's month start."""
    return F.datediff(F.trunc(dia, "month"), fecha) > days


def daily_loads(rows: DataFrame, days: int = Limits.late_days) -> DataFrame:
    """Rows loaded per source and UTC load day, and how many of them were late."""
    return (
        rows.withColumn("dia", load_day(F.col("cargado")))
        .groupBy("archivo", "dia")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count_if(F.coalesce(late_rows(F.col("fecha"), F.col("dia"), days), F.lit(False))).alias(
                "atrasadas"
            ),
        )
    )


def start_daily_loads(
    rows: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep rows loaded per source per day as a streaming aggregate."""
    return _start(daily_loads(rows), checkpoint, _overwrite(output_path), "complete", available_now)
