"""Provider capacity analysis: utilization of rostered time and next available openings.

Shifts and slots are half-open intervals in wall-clock time and are compared regardless of clinic.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import date_literal, day_name, timeline_timestamp
from carelens.functions.ratios import ratio
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.duty import (
    BOOKED_MINUTES,
    DAY,
    HOUR,
    IS_FREE,
    MINUTE,
    minutes_where_sql,
    read_spans,
    split_into_segments,
)
from carelens.schemas import PROVIDERS
from carelens.sources.extract import read_source


def provider_capacity_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the ratio of delivered to rostered minutes per provider and week (starting Monday).

    Unlike the completion rate, this accounts for rostered time that was never booked. Overlapping
    shifts are counted once. A slot's full duration is attributed to the week of its date, even if it
    falls outside a shift, so utilization can exceed 1.
    """
    agg_columns = named_exprs(
        rostered_mins=minutes_where_sql("on_duty"),
        unbooked_mins=minutes_where_sql(IS_FREE),
        **{name: f"sum({name})" for name in BOOKED_MINUTES},
        is_rostered="any(on_duty)",
    )
    weekly = (
        split_into_segments(read_spans(spark, source_dir))
        .groupBy("provider_id", "week")
        .agg(*agg_columns)
    )
    return weekly.where("is_rostered OR booked_mins > 0").selectExpr(
        "provider_id",
        f"date_from_unix_date(week div {DAY}) AS week_start",
        "* EXCEPT (provider_id, week, is_rostered)",
        f"{ratio('delivered_mins', 'rostered_mins')} AS capacity_utilization",
    )


def provider_next_openings(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    opening_mins: int = 30,
) -> DataFrame:
    """Return each active provider's first and third openings and opening count from the day after `as_of`.

    The third next available appointment is the standard access metric, since the first is often due
    to a chance cancellation. Each contiguous block of unbooked rostered time is split into openings
    of `opening_mins` minutes, aligned to the start of the block.
    """
    cutoff = f"unix_date({date_literal(as_of + timedelta(days=1))}) * {DAY}"
    opening_micros = f"({opening_mins} * {MINUTE})"
    future_spans = read_spans(spark, source_dir).where(f"closes > {cutoff}")
    free_segments = split_into_segments(
        future_spans.selectExpr(
            "* EXCEPT (opens)", f"greatest(opens, {cutoff}) AS opens"
        )
    ).where(IS_FREE)

    # Gaps and islands: adjacent segments have the same cumulative unavailable time, which serves as the group key.
    provider_window = "OVER (PARTITION BY provider_id ORDER BY opens)"
    free_blocks = (
        free_segments.selectExpr(
            "*", f"closes - sum(closes - opens) {provider_window} AS run"
        )
        .groupBy("provider_id", "run")
        .agg(
            *named_exprs(
                opens="min(opens)", openings=f"sum(closes - opens) div {opening_micros}"
            )
        )
        .selectExpr("*", f"sum(openings) {provider_window} - openings AS earlier")
    )

    def opening_start_sql(index: int) -> str:
        start_micros = f"opens + ({index} - earlier) * {opening_micros}"
        is_in_block = f"{index} BETWEEN earlier AND earlier + openings - 1"
        return timeline_timestamp(
            f"min({start_micros}) FILTER (WHERE {is_in_block})", "MICROSECOND"
        )

    provider_openings = free_blocks.groupBy("provider_id").agg(
        *named_exprs(
            openings="sum(openings)",
            first_opening_at=opening_start_sql(0),
            third_opening_at=opening_start_sql(2),
        )
    )
    active_providers = read_source(spark, source_dir, PROVIDERS).where("active_flag")
    return active_providers.join(provider_openings, "provider_id", "left").selectExpr(
        "provider_id",
        "specialty",
        "coalesce(openings, 0) AS opening_count",
        "first_opening_at",
        "third_opening_at",
        f"datediff(CAST(third_opening_at AS date), {date_literal(as_of)}) AS days_to_third",
    )


def roster_fill_by_hour(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the booked share of rostered time by specialty, weekday and hour, for shift planning.

    Only time before `as_of` is included, since later days are still being booked. Double bookings and overlapping
    shifts are counted once, so the share is at most 1. Unmatched providers have no specialty and are excluded.
    """
    cutoff = f"unix_date({date_literal(as_of)}) * {DAY}"
    past_spans = read_spans(spark, source_dir).where(f"opens < {cutoff}")
    rostered_segments = split_into_segments(
        past_spans.selectExpr("* EXCEPT (closes)", f"least(closes, {cutoff}) AS closes")
    ).where("on_duty")
    hourly_segments = rostered_segments.selectExpr(
        "*",
        f"explode(sequence(opens - pmod(opens, {HOUR}), closes - 1, {HOUR})) AS hour",
    )
    bucket_columns = named_exprs(
        day_name=day_name(f"date_from_unix_date((hour - pmod(hour, {DAY})) div {DAY})"),
        start_hour=f"int(pmod(hour, {DAY}) div {HOUR})",
    )
    overlap_micros = f"least(closes, hour + {HOUR}) - greatest(opens, hour)"
    by_provider = hourly_segments.groupBy("provider_id", *bucket_columns).agg(
        *named_exprs(
            rostered=f"sum({overlap_micros})",
            booked=f"sum(IF(is_booked, {overlap_micros}, 0))",
        )
    )
    # Cast to decimal: summing microseconds across many providers can overflow a 64-bit integer.
    rostered_sum, booked_sum = (
        f"sum(CAST({name} AS decimal(20, 0)))" for name in ("rostered", "booked")
    )
    agg_columns = named_exprs(
        provider_count="count(*)",
        rostered_mins=f"{rostered_sum} div {MINUTE}",
        booked_mins=f"{booked_sum} div {MINUTE}",
        fill_rate=f"double({booked_sum}) / double({rostered_sum})",
    )
    with_specialty = by_provider.join(
        read_source(spark, source_dir, PROVIDERS), "provider_id"
    )
    return with_specialty.groupBy("specialty", "day_name", "start_hour").agg(
        *agg_columns
    )
