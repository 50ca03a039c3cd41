"""Catalog registration of the star schema's tables for SQL users."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import label_at
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.star import DIM_DATE, DIMENSIONS, FACT
from carelens.schemas import APPOINTMENT_UPDATES
from carelens.sources.extract import read_inputs
from carelens.sources.layer import Layer
from carelens.warehouse.incremental import merge_appointments
from carelens.warehouse.layout import MART, Warehouse
from carelens.warehouse.mart import build_mart
from carelens.warehouse.raw import take_deliveries
from carelens.warehouse.views import (
    catalog_name,
    publish_mart,
    publish_views,
    read_published_view,
)

# Each foreign key column of the fact table, paired with the dimension table it references.
_FOREIGN_KEYS = (
    ("date_key", DIM_DATE),
    ("booked_date_key", DIM_DATE),
    *((dimension.key, dimension.table) for dimension in DIMENSIONS),
)


def compute_key_coverage(mart: Layer) -> DataFrame:
    """Compute referential integrity counts for each foreign key in one scan of the published facts.

    Fact and dimension rows are unioned and counted per key value, which avoids a join and any need for skew handling.
    """
    key_columns = ", ".join(column for column, _ in _FOREIGN_KEYS)
    fact_keys_df = read_published_view(mart, FACT).selectExpr(
        f"posexplode(array({key_columns})) AS (link, value)", "is_no_show"
    )
    dimension_key_dfs = (
        read_published_view(mart, table).selectExpr(
            f"{index} AS link", f"{table.id_column} AS value", "true AS listed"
        )
        for index, (_, table) in enumerate(_FOREIGN_KEYS)
    )
    # A placeholder row keeps each foreign key in the result even if both tables are empty.
    placeholders_df = mart.spark.range(len(_FOREIGN_KEYS), numPartitions=1).selectExpr(
        "int(id) AS link"
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [fact_keys_df, *dimension_key_dfs, placeholders_df],
    )
    key_counts_df = combined_df.groupBy("link", "value").agg(
        *named_exprs(
            facts="count(is_no_show)",
            no_shows="count_if(is_no_show)",
            listed="count(listed)",
        )
    )
    agg_exprs = named_exprs(
        key_column=label_at("link", [column for column, _ in _FOREIGN_KEYS]),
        table_name=label_at(
            "link", [catalog_name(table) for _, table in _FOREIGN_KEYS]
        ),
        dimension_rows="sum(listed)",
        used_rows="sum(IF(facts > 0, listed, 0))",
        matched_facts="sum(IF(listed > 0, facts, 0))",
        unmatched_facts="sum(IF(listed > 0, 0, facts))",
        no_show_count="sum(IF(listed > 0, no_shows, 0))",
    )
    return key_counts_df.groupBy("link").agg(*agg_exprs).drop("link")


def mart_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    schema: str = MART,
) -> DataFrame:
    """Register the fact table and five dimensions in the catalog, merge the updates and report foreign key coverage.

    The views, such as dm.FactAppointment, reflect the merge and every later load. They replace any of
    the same name in `schema`, even in a trial run without a `target`. Only date keys can be unmatched.
    """
    warehouse = Warehouse(spark, target, schema)
    mart = warehouse.mart()
    build_mart(mart, read_inputs(spark, source_dir), as_of)
    publish_views(mart, warehouse.schema)
    merge_appointments(
        mart, *take_deliveries(warehouse, source_dir, APPOINTMENT_UPDATES)
    )
    publish_mart(mart)
    return compute_key_coverage(mart)
