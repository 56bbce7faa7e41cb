"""Timing reports: kiln run durations and review turnaround."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty, parse_timestamp
from lotcheck.functions.labels import first_word
from lotcheck.functions.measures import elapsed_seconds
from lotcheck.operators.findings import IS_FLAGGED
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.quantiles import compute_percentiles
from lotcheck.operators.review import PARSED_VERDICT
from lotcheck.reports.production import BATCH_DATE
from lotcheck.schema import ROW_ID
from lotcheck.scratch import materialize

TIME_OF_DAY_FORMATS = ("H:MM:SS", "H:MM", "H.MM")
RUN_COLUMNS = (
    "entry_time",
    "activity_id",
    "biochar_amount_kg",
    "actual_start_time",
    "actual_finish_time",
)


def kiln_runs(
    batches_df: DataFrame, formats: Sequence[str] = TIME_OF_DAY_FORMATS
) -> DataFrame:
    """Return the start, finish, duration, form entry delay and hourly output of each typed batch.

    Start and finish are parsed as timestamps, falling back to the first match in ``formats``. A
    time of day takes its date from the batch id, and a finish before the start rolls over to the
    next day. Durations are signed so that swapped values are visible; the rate is null unless the
    duration is positive.
    """
    start = parse_timestamp("actual_start_time", formats, "day")
    finish = parse_timestamp(
        "actual_finish_time", formats, "day", not_before="started_at"
    )
    run_seconds = elapsed_seconds("finished_at", "started_at")
    rate = (
        f"IF({run_seconds} > 0, double(3600 * biochar_amount_kg) / {run_seconds}, NULL)"
    )
    runs_df = batches_df
    for name, expr in (
        ("day", BATCH_DATE),
        ("started_at", start),
        ("finished_at", finish),
    ):
        runs_df = runs_df.selectExpr("*", f"{expr} AS {name}")
    return runs_df.selectExpr(
        ROW_ID,
        "activity_id",
        "started_at",
        "finished_at",
        *alias_exprs(
            run_seconds=run_seconds,
            entry_delay_seconds=elapsed_seconds("entry_time", "finished_at"),
            kg_per_hour=rate,
        ),
    )


def review_turnaround(queue_df: DataFrame) -> DataFrame:
    """Summarize the wait times of flagged entries that have a verdict, by sheet and reviewer.

    Entries that lack a timestamp, or whose resolution date precedes their detection date, are
    counted separately. Reviewers often enter only the date, so an earlier time on the same day
    counts as a wait of zero.
    """
    group_cols = ["source_sheet", "reviewed_by"]
    reviewed_df = queue_df.filter(
        f"{IS_FLAGGED} AND {PARSED_VERDICT} IS NOT NULL"
    ).selectExpr(
        *alias_exprs(
            source_sheet=first_word(or_empty("sheet")),
            reviewed_by=or_empty("reviewed_by"),
            detected=parse_timestamp("detected_at"),
            resolved=parse_timestamp("resolved_at"),
        )
    )
    is_backdated = "date(resolved) < date(detected)"
    wait = f"IF(NOT {is_backdated}, greatest({elapsed_seconds('resolved', 'detected')}, 0), NULL)"
    wait_exprs = alias_exprs(
        is_backdated=is_backdated, wait=f"CAST({wait} AS decimal(18))"
    )
    waits_df = materialize(reviewed_df.selectExpr(*group_cols, *wait_exprs))
    counts_df = aggregate(
        waits_df,
        group_cols,
        entries="count(*)",
        untimed="count_if(is_backdated IS NULL)",
        backdated="count_if(is_backdated)",
    )
    percentiles_df = compute_percentiles(
        waits_df, group_cols, "wait", {"median": 50, "p90": 90, "longest": 100}
    )
    return counts_df.join(percentiles_df, group_cols, "left").selectExpr(
        *counts_df.columns,
        *alias_exprs(median_seconds="double(median)", p90_seconds="double(p90)"),
        "bigint(longest) AS max_seconds",
    )
