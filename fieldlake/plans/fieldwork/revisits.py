"""Households that were probably interviewed more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lower,
    struct,
    when,
)

from fieldlake.folders import materialize_derived, materialize, scratch_folder
from fieldlake.functions.casts import to_number
from fieldlake.functions.keys import root_id
from fieldlake.functions.text import is_answered
from fieldlake.operators.approval import is_approved
from fieldlake.operators.components import connected_components
from fieldlake.operators.joins import join_on, join_aggregates
from fieldlake.operators.proximity import find_similar_neighbours
from fieldlake.operators.reuse import compute_once
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS

MAX_DISTANCE_METRES = 25.0
MAX_NAME_EDIT_DISTANCE = 2

_SITE_COLUMNS = ("export_id", "root_uuid", "latitude", "longitude", "name")


def _get_geolocated_households(landing: Landing) -> DataFrame:
    answer_columns = ("household_headname", "latitude", "longitude", "unique_code")
    households = compute_once(
        landing.rows(HOUSEHOLDS, *HOUSEHOLDS.root_columns, *answer_columns),
        root_uuid=root_id(HOUSEHOLDS.root, HOUSEHOLDS.uuid),
        name=when(is_answered("household_headname"), lower("household_headname")),
        latitude=to_number("latitude"),
        longitude=to_number("longitude"),
    )
    # A device without a GPS fix reports (0, 0).
    has_valid_coordinates = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    return households.where(
        f"root_uuid IS NOT NULL AND name IS NOT NULL AND {has_valid_coordinates}"
    )


def _find_similar_pairs(households: DataFrame) -> DataFrame:
    # Deduplicate copies of a submission to one point for the search, then join the matches back to the original rows.
    points = households.groupBy(*_SITE_COLUMNS).agg(F.min("row_id").alias("point_id"))
    pairs = find_similar_neighbours(
        points, "export_id", MAX_DISTANCE_METRES, MAX_NAME_EDIT_DISTANCE
    )
    pairs = pairs.where("one.root_uuid != other.root_uuid")
    for side in ("one", "other"):
        side_df = households.select(
            *_SITE_COLUMNS, struct("row_id", "unique_code").alias(f"{side}_row")
        )
        pairs = join_on(
            pairs.withColumns({name: col(side)[name] for name in _SITE_COLUMNS}),
            side_df,
            _SITE_COLUMNS,
        )
    return pairs.selectExpr(
        "least(one_row.row_id, other_row.row_id) AS first_row_id",
        "greatest(one_row.row_id, other_row.row_id) AS second_row_id",
        "export_id",
        "metres",
        "name_edits",
        "coalesce(one_row.unique_code = other_row.unique_code, false) AS same_code",
    )


def near_duplicate_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of distinct submissions in each latest export with nearby coordinates and similar household head names.

    Names and coordinates are persisted only for the duration of the job.
    """
    households = _get_geolocated_households(Landing.at(spark, data_dir).latest())
    return materialize_derived(
        households.select(*_SITE_COLUMNS, "row_id", "unique_code"), _find_similar_pairs
    )


def _build_clusters(edges: DataFrame, scratch_dir: str) -> DataFrame:
    components = connected_components(
        edges, "first_unique_code", "first_phone_no", scratch_dir
    )
    members = join_on(edges, components, ["node"], "left").withColumn(
        "cluster_id", coalesce("component", "node")
    )
    clusters = join_aggregates(
        members,
        members,
        ["cluster_id"],
        cluster_size=count("*"),
        approved_rows=count_if("approved"),
    )
    return clusters.where("cluster_size > 1").select(
        "row_id", "export_id", "cluster_id", "cluster_size", "approved_rows"
    )


def revisit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households in each latest export that are transitively linked by household code or phone number.

    Each code and phone number is a node identified by its lowest row id. A row adds only the edge between its two
    nodes, so a frequent value adds no extra edges, and rows with no shared values are excluded from the graph.
    """
    match_keys = ("unique_code", "phone_no")
    households = (
        Landing.at(spark, data_dir)
        .latest()
        .rows(HOUSEHOLDS, *match_keys, HOUSEHOLDS.status)
    )
    # Values with no digit from 1 to 9 are placeholders, so treat them as null.
    cleaned_df = compute_once(
        households,
        **{name: when(col(name).rlike("[1-9]"), col(name)) for name in match_keys},
    )
    df = cleaned_df.withColumn("approved", is_approved(HOUSEHOLDS))
    for name in match_keys:
        df = join_aggregates(
            df, cleaned_df, ["export_id", name], **{f"first_{name}": F.min("row_id")}
        )
    edges = df.withColumn("node", least("first_unique_code", "first_phone_no")).where(
        "node IS NOT NULL"
    )
    with scratch_folder(spark) as scratch_dir:
        return materialize(
            _build_clusters(
                materialize(edges.drop(*match_keys, HOUSEHOLDS.status), scratch_dir),
                scratch_dir,
            )
        )
