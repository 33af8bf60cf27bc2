"""Streaming tables that are updated incrementally from incoming treatment rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fieldlake.operators.approval import filter_approved
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.issues import to_findings, mask_findings
from fieldlake.operators.joins import join_on, union_all
from fieldlake.operators.rules import (
    Rule,
    answered,
    evaluate_rules,
    has,
    required,
    get_rule_columns,
    summarize_rule_results,
)
from fieldlake.sinks.warehouse import Publication, Warehouse
from fieldlake.streaming.feed import (
    arriving_sheet,
    publish_aggregate,
    publish_batches,
    await_queries,
)
from fieldlake.surveys.sheets import HOUSEHOLDS, TREATMENTS

ARRIVED = "silver/live_arrivals"
LINKED = "gold/live_treatments"
FINDINGS = "issues/live_treatments"
TALLIES = "monitor/treatment_rules"

HOUSEHOLD_COLUMNS = (
    *HOUSEHOLDS.root_columns,
    HOUSEHOLDS.status,
    "unique_code",
    "community_name",
)
CHILD_COLUMNS = (TREATMENTS.uuid, TREATMENTS.status, "child_idd", "drug_offer")

MONITORED_RULES = (
    required("m1", "drug_offer"),
    required("m2", "swallow", when=has("drug_offer", "yes")),
    required("m3", "not_offered", when=has("drug_offer", "no")),
    required("m4", "child_reaction1", when=has("ns_reaction", "yes")),
    required("m5", "card_image_url", when=answered("card_image")),
)
RULE_COLUMNS = get_rule_columns(MONITORED_RULES)


def _union_approved_rows(households: DataFrame, treatments: DataFrame) -> DataFrame:
    """Union the approved rows of both sheets into one stream. Each row has either a `household` or a `child` struct."""
    parents = with_root(filter_approved(households, HOUSEHOLDS)).selectExpr(
        "export_id",
        "_uuid AS uuid",
        "struct(row_id, root_uuid, unique_code AS household_code, community_name AS settlement_code) AS household",
    )
    children = filter_approved(treatments, TREATMENTS).selectExpr(
        "export_id",
        "_submission__uuid AS uuid",
        "struct(row_id, child_idd AS child_id, drug_offer) AS child",
    )
    return union_all([parents, children])


def _join_children_to_households(
    child_source_df: DataFrame, household_source_df: DataFrame
) -> DataFrame:
    children = child_source_df.where("child IS NOT NULL").drop("household")
    households = household_source_df.where("household IS NOT NULL").drop("child")
    return join_on(children, households, ["export_id", "uuid"]).selectExpr(
        "child.row_id AS child_row_id",
        "household.row_id AS household_row_id",
        "export_id",
        "household.root_uuid",
        "household.household_code",
        "household.settlement_code",
        "child.child_id",
        "child.drug_offer",
    )


def _link_batch(batch_df: DataFrame, publication: Publication) -> None:
    """Stage a micro-batch and append the child-household pairs that it completes."""
    new_df = publication.append(ARRIVED, batch_df)
    existing_df = publication.warehouse.read(ARRIVED, partitions=new_df)
    publication.append(
        LINKED,
        union_all(
            [
                _join_children_to_households(new_df, union_all([existing_df, new_df])),
                _join_children_to_households(existing_df, new_df),
            ]
        ),
    )


def start_link_stream(
    households: DataFrame,
    treatments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join each approved child to its approved household and append the result to `LINKED` once both have arrived.

    Either side can arrive arbitrarily late, so every row must be retained. A stream-stream join would
    keep them all in its state store, with a skewed household in a single partition. Rows are staged in the
    `ARRIVED` table instead, where a micro-batch reads only its own export partitions and a hot key can be split.
    """
    approved_df = _union_approved_rows(households, treatments)
    warehouse.create(ARRIVED, approved_df.schema, partition="export_id")
    warehouse.create(
        LINKED,
        _join_children_to_households(approved_df, approved_df).schema,
        partition="export_id",
    )
    return publish_batches(
        approved_df, warehouse, "live_treatments", _link_batch, every
    )


def start_validation_streams(
    treatments: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[Rule] = MONITORED_RULES,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append every masked finding to `FINDINGS`, and keep running counts per export and rule in `TALLIES`."""
    findings = to_findings(
        mask_findings(evaluate_rules(treatments, rules)),
        layer="stream",
        sheet=TREATMENTS.name,
    )

    def append_findings(batch_df: DataFrame, publication: Publication) -> None:
        publication.append(
            FINDINGS, batch_df.withColumn("_run_id", lit(publication.run_id))
        )

    return (
        publish_batches(
            findings, warehouse, "treatment_findings", append_findings, every
        ),
        publish_aggregate(
            summarize_rule_results(treatments, rules),
            warehouse,
            TALLIES,
            ["export_id", "rule_id"],
            every,
        ),
    )


def stream_repeat_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed households and treatments separately and return the joined rows."""
    warehouse = Warehouse.fresh(spark)
    households = arriving_sheet(spark, data_dir, HOUSEHOLDS.name, HOUSEHOLD_COLUMNS)
    await_queries(
        start_link_stream(
            households,
            arriving_sheet(spark, data_dir, TREATMENTS.name, CHILD_COLUMNS),
            warehouse,
        )
    )
    return warehouse.read(LINKED)


def stream_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed treatments through the skip-logic rules and return the counts per export and rule."""
    warehouse = Warehouse.fresh(spark)
    await_queries(
        *start_validation_streams(
            arriving_sheet(spark, data_dir, TREATMENTS.name, RULE_COLUMNS), warehouse
        )
    )
    return warehouse.read(TALLIES)
