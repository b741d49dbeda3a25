"""Reporting and analytics commands. Results are saved under ``reports/`` in the warehouse."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from stayledger.analytics import dashboard, guests, lifecycle, sketches, stays
from stayledger.analytics.reports import STANDARD_REPORTS
from stayledger.cli import options
from stayledger.models import cancellation, forecast, pricing, recommendations, segments
from stayledger.operators.dimensions import Dimensions
from stayledger.plans.maintenance import read_full_history
from stayledger.plans.reporting import save_report, save_reports
from stayledger.quality import fact_audits, load_audits, quarantine, raw_audits
from stayledger.schemas import FACT
from stayledger.sources.sql_catalog import publish_schema
from stayledger.sources.warehouse import Warehouse
from stayledger.streaming import fact_jobs, raw_jobs
from stayledger.streaming.job import StreamJob

ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = STANDARD_REPORTS | {
    "chain_concentration": partial(dashboard.concentration, attribute="chain_name"),
    "city_concentration": partial(dashboard.concentration, attribute="city"),
    "stay_length_distribution": dashboard.stay_lengths,
    "dashboard_cube": dashboard.filter_cube,
    "revenue_trend": dashboard.channel_trend,
    "top_properties_per_city": dashboard.top_properties,
    "net_revenue_by_month": lifecycle.net_revenue,
    "booking_status_history": lifecycle.status_periods,
    "status_transitions": lifecycle.transitions,
    "cancellation_by_lead_time": lifecycle.cancellations_by_lead_time,
    "rebooking_chains": lifecycle.rebookings,
    "nightly_rooms_and_rate": stays.nightly_occupancy,
    "booking_pace": stays.pace,
    "overlapping_stays": stays.overlaps,
    "nightly_rate_outliers": stays.rate_outliers,
    "guest_cohorts": guests.cohorts,
    "destination_rank": guests.destination_pull,
    "approx_booking_reach": sketches.booking_reach,
    "approx_value_quantiles": sketches.value_quantiles,
    "booking_volume_forecast": forecast.backtest,
    "guest_segments": segments.segment_guests,
    "property_recommendations": recommendations.recommend,
    "fact_rule_audit": fact_audits.stored_rule_failures,
    "fact_day_coverage": fact_audits.day_coverage,
}
MODELS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "cancellation_risk": cancellation.score_bookings,
    "booking_value_model": pricing.expected_amounts,
}
RAW_AUDITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rule_failure_counts": raw_audits.rule_failures,
    "dropped_status_rows": raw_audits.silently_dropped,
    "standardized_values": raw_audits.spellings,
    "raw_column_profile": raw_audits.column_profile,
    "column_width_audit": raw_audits.width_overruns,
    "late_and_resent_rows": raw_audits.arrival_patterns,
}
LOAD_AUDITS: dict[str, Callable[[DataFrame, Dimensions], DataFrame]] = {
    "accepted_bookings": load_audits.accepted_events,
    "rejected_bookings": load_audits.rejected_events,
    "load_reconciliation": load_audits.reconciliation,
    "circuit_breaker_thresholds": load_audits.threshold_effects,
    "orphan_keys": load_audits.missing_members,
    "dimension_key_audit": load_audits.faulty_keys,
}
STREAM_JOBS: dict[str, type[StreamJob]] = {
    "drop_resent": raw_jobs.DropResent,
    "quality_monitor": raw_jobs.QualityMonitor,
    "current_bookings": fact_jobs.CurrentBookings,
    "daily_kpis": fact_jobs.DailyKpis,
    "cancellation_windows": fact_jobs.CancellationWindows,
    "quick_cancellations": fact_jobs.QuickCancellations,
}


def register(add_command: options.AddCommand) -> None:
    """Register this module's subcommands and their options."""
    report_cmd = add_command(report)
    analyse_cmd = add_command(analyse)
    score_cmd = add_command(score)
    analyse_cmd.add_argument(
        "names", nargs="+", choices=ANALYSES, metavar="NAME", help="any of %(choices)s"
    )
    score_cmd.add_argument("name", choices=MODELS)
    score_cmd.add_argument(
        "--test-from",
        required=True,
        type=date.fromisoformat,
        help="first day not learned from",
    )
    outlook_cmd = add_command(outlook)
    outlook_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="last day to learn from"
    )
    for command in (report_cmd, analyse_cmd, score_cmd, outlook_cmd):
        command.add_argument(
            "--with-archive", action="store_true", help="read archived fact rows too"
        )
    add_command(rolling_guests).add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="sketch only these days anew"
    )

    audit_cmd = add_command(audit)
    audit_cmd.add_argument(
        "names",
        nargs="+",
        choices=RAW_AUDITS | LOAD_AUDITS,
        metavar="NAME",
        help="any of %(choices)s",
    )
    options.add_raw_source(audit_cmd)
    options.add_dimension_tables(audit_cmd)
    add_command(explain_quarantine).add_argument(
        "--seed", type=int, default=0, help="of the sample for review"
    )

    stream_cmd = add_command(stream)
    stream_cmd.add_argument("name", choices=STREAM_JOBS)
    stream_cmd.add_argument(
        "--source",
        required=True,
        help="folder in which Parquet files of raw or fact rows arrive",
    )
    stream_cmd.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in steps of so many files",
    )
    stream_cmd.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep looking for new files, such as every '1 minute'",
    )

    sql_cmd = add_command(sql)
    sql_cmd.add_argument(
        "statements", nargs="*", help="Spark SQL statements, whose first rows are shown"
    )
    options.add_schema(sql_cmd)
    options.allow_new_warehouse(audit_cmd, stream_cmd)


def report(warehouse: Warehouse, arguments: Namespace) -> None:
    """Save the fourteen standard reports."""
    save_reports(_read_fact(warehouse, arguments), warehouse).show(truncate=False)


def analyse(warehouse: Warehouse, arguments: Namespace) -> None:
    """Run the selected analyses on the fact table and save the results."""
    fact = _read_fact(warehouse, arguments)
    for name in arguments.names:
        _save_and_show(warehouse, name, ANALYSES[name](fact))


def score(warehouse: Warehouse, arguments: Namespace) -> None:
    """Train a model on bookings before the test period and save its prediction for every booking."""
    _save_and_show(
        warehouse,
        arguments.name,
        MODELS[arguments.name](_read_fact(warehouse, arguments), arguments.test_from),
    )


def outlook(warehouse: Warehouse, arguments: Namespace) -> None:
    """Save a four-week forecast of daily bookings per channel."""
    _save_and_show(
        warehouse,
        "booking_volume_outlook",
        forecast.outlook(_read_fact(warehouse, arguments), arguments.as_of),
    )


def rolling_guests(warehouse: Warehouse, arguments: Namespace) -> None:
    """Update the daily guest sketches and save approximate rolling 28-day distinct guest counts per channel."""
    guest_sketches = sketches.store_guest_sketches(
        warehouse.read_fact(arguments.days), warehouse, arguments.days
    )
    _save_and_show(
        warehouse, "approx_rolling_guests", sketches.rolling_guests(guest_sketches)
    )


def audit(warehouse: Warehouse, arguments: Namespace) -> None:
    """Run the selected audits on raw exports and save the results, without loading the exports."""
    raw = options.raw_events(warehouse.spark, arguments)
    dimensions = options.dimensions(warehouse, arguments)
    for name in arguments.names:
        _save_and_show(
            warehouse,
            name,
            (
                RAW_AUDITS[name](raw)
                if name in RAW_AUDITS
                else LOAD_AUDITS[name](raw, dimensions)
            ),
        )


def explain_quarantine(warehouse: Warehouse, arguments: Namespace) -> None:
    """Save quarantined row counts and a review sample for each combination of root causes."""
    quarantined = warehouse.quarantine.read()
    dimensions = warehouse.dimensions()
    _save_and_show(
        warehouse,
        "quarantine_root_causes",
        quarantine.root_causes(quarantined, dimensions),
    )
    _save_and_show(
        warehouse,
        "quarantine_review_sample",
        quarantine.review_sample(quarantined, dimensions, seed=arguments.seed),
    )


def stream(warehouse: Warehouse, arguments: Namespace) -> None:
    """Run a streaming job on new files. Its checkpoint and output are stored under streams/."""
    job_class = STREAM_JOBS[arguments.name]
    spark = warehouse.spark
    lookups = [warehouse.dimensions()] if job_class is raw_jobs.QualityMonitor else []
    job = job_class(spark, f"{warehouse.root}/streams/{arguments.name}", *lookups)
    input_stream = job.arrivals_in(arguments.source, arguments.files_per_batch)
    if arguments.follow:
        job.follow(input_stream, arguments.follow).awaitTermination()
    else:
        job.catch_up(input_stream)
        job.result().show(truncate=False)


def sql(warehouse: Warehouse, arguments: Namespace) -> None:
    """Publish the star schema to the Spark SQL catalog and run any given statements."""
    publish_schema(warehouse, arguments.schema)
    for statement in arguments.statements:
        warehouse.spark.sql(statement).show(100, truncate=False)


def _read_fact(warehouse: Warehouse, arguments: Namespace) -> DataFrame:
    return (
        read_full_history(warehouse).select(FACT.names)
        if arguments.with_archive
        else warehouse.read_fact()
    )


def _save_and_show(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Save the full result as a report and show its first rows."""
    save_report(warehouse, name, df).show(truncate=False)
