"""Entity resolution for patients registered under more than one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.operators.components import find_connected_components
from carelens.operators.lookups import join_lookup
from carelens.operators.versions import latest
from carelens.schemas import PATIENTS
from carelens.session import materialize
from carelens.sources.extract import read_source

UNKNOWN_BIRTH_DATE = "DATE '1900-01-01'"

_DEMOGRAPHICS = ("dob", "gender", "zip_code")


def cluster_patients(patients: DataFrame) -> DataFrame:
    """Return each patient id with its cluster id (the cluster's minimum patient id) and cluster size.

    Ids match on medical record number (MRN), ignoring case and surrounding spaces, or on a known
    birth date, gender and ZIP code. Matching is transitive. To avoid pairwise comparison, ids that share
    an MRN are merged into one node, and nodes that share demographics get an edge to their minimum node.
    """
    current_patients = materialize(
        latest(patients, "patient_id").selectExpr(
            "patient_id", "lower(trim(mrn)) AS mrn", *_DEMOGRAPHICS
        )
    )
    by_mrn = (
        current_patients.where("mrn != ''")
        .groupBy("mrn")
        .agg(*named_exprs(least="min(patient_id)", ids="count(*)"))
    )
    nodes = join_lookup(
        current_patients, by_mrn.where("ids > 1"), "mrn", "left", spread_by="patient_id"
    )
    nodes = nodes.selectExpr(
        "patient_id", "coalesce(least, patient_id) AS node", *_DEMOGRAPHICS
    )

    candidates = nodes.where(f"zip_code != '' AND dob != {UNKNOWN_BIRTH_DATE}")
    by_demographics = candidates.groupBy(*_DEMOGRAPHICS).agg(
        *named_exprs(least="min(node)", greatest="max(node)")
    )
    edges = join_lookup(
        candidates,
        by_demographics.where("least < greatest"),
        _DEMOGRAPHICS,
        spread_by="patient_id",
    )
    components = find_connected_components(edges.selectExpr("node AS a", "least AS b"))

    members = join_lookup(nodes, components, "node", "left", spread_by="patient_id")
    members = materialize(
        members.selectExpr("patient_id", "coalesce(component, node) AS component")
    )
    clusters = members.groupBy("component").agg(
        *named_exprs(cluster_id="min(patient_id)", cluster_size="count(*)")
    )
    return join_lookup(members, clusters, "component", spread_by="patient_id").drop(
        "component"
    )


def duplicate_patient_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster patient ids that likely belong to the same person, so attendance is not split across ids."""
    return cluster_patients(read_source(spark, source_dir, PATIENTS))
