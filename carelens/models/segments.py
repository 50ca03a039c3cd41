"""Segmentation of regular patients by attendance behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from carelens.functions import named_exprs
from carelens.functions.measures import measure_expr
from carelens.plans.visits import WAS_DUE, current_visits
from carelens.schemas import APPOINTMENTS
from carelens.session import materialize
from carelens.sources.extract import read_source

_FEATURE_COLUMNS = ("no_show_share", "called_off_share")
_SEEDS = range(1, 6)


def assign_attendance_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a k-means `segment_id` to patient profiles, numbered from best attendance to worst.

    The features are ratios of small counts, so there are few distinct points. Running k-means on
    those points, weighted by patient count, solves the same problem on far fewer rows.
    """
    weighted_points = materialize(profiles.groupBy(*_FEATURE_COLUMNS).count())
    distances_sql = ", ".join(
        f"pow(no_show_share - {centroid_x!r}D, 2) + pow(called_off_share - {centroid_y!r}D, 2)"
        for centroid_x, centroid_y in sorted(
            _fit_centroids(weighted_points, num_segments), key=sum
        )
    )
    nearest_centroid_sql = f"CAST(array_position(array({distances_sql}), array_min(array({distances_sql}))) - 1 AS int)"
    return profiles.selectExpr("*", f"{nearest_centroid_sql} AS segment_id")


def patient_attendance_segments(
    spark: SparkSession, source_dir: str, segments: int = 4, min_appointments: int = 5
) -> DataFrame:
    """Cluster regular patients by no-show rate and cancel-or-reschedule rate, to target reminders.

    Only appointments with one of the four standard outcomes are included.
    """
    is_canceled_or_rescheduled = "is_canceled OR is_rescheduled"
    profiles = (
        current_visits(read_source(spark, source_dir, APPOINTMENTS))
        .where(f"{WAS_DUE} OR {is_canceled_or_rescheduled}")
        .groupBy("patient_id")
        .agg(
            *named_exprs(
                appt_count=measure_expr("appt_count"),
                no_show_share=measure_expr("no_show_rate"),
                called_off_share=f"count_if({is_canceled_or_rescheduled}) / count(*)",
            )
        )
        .where(f"appt_count >= {min_appointments}")
    )
    return assign_attendance_segments(materialize(profiles), segments)


def _fit_centroids(weighted_points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit weighted k-means and return the centroids, retrying with another seed if a cluster is empty."""
    first_points = weighted_points.select(*_FEATURE_COLUMNS).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return sorted(list(point) for point in first_points) or [[0.0, 0.0]]
    training_data = weighted_points.select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features"), "count"
    )
    for seed in _SEEDS:
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=200, tol=1e-5
        ).fit(training_data)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return [centroid.tolist() for centroid in model.clusterCenters()]
