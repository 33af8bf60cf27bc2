"""Campaign reach per household, aggregated across all of its repeat sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldlake.folders import materialize, materialize_all, scratch_folder
from fieldlake.functions.recodes import is_selected
from fieldlake.functions.text import has_choice
from fieldlake.operators.approval import is_approved
from fieldlake.operators.hierarchy import ROOT_JOIN_KEYS, with_root
from fieldlake.sinks.families import temporary_families, temporary_root_index
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS, ROSTERS, TREATMENTS

_QUESTIONS = {
    ROSTERS: ["is_eligible"],
    NETS: ["under_mosquito_net"],
    TREATMENTS: ["drug_offer", "swallow"],
}


def household_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible children, treatments and nets for each approved household in the latest coverage exports.

    Field teams use this to plan return visits. The four sheets are stored as `FamilyTables` for bucketed joins.
    """
    landing = Landing.at(spark, data_dir).latest().of(COVERAGE)
    households = with_root(
        landing.rows(HOUSEHOLDS, *HOUSEHOLDS.link_columns, "unique_code")
    )
    repeat_dfs = {
        sheet: landing.rows(sheet, sheet.uuid, *questions)
        for sheet, questions in _QUESTIONS.items()
    }
    count_specs = {
        "eligible_children": (ROSTERS, is_selected("is_eligible")),
        "children_offered": (TREATMENTS, has_choice("drug_offer", "yes")),
        "children_treated": (TREATMENTS, has_choice("swallow", "yes")),
        "nets_owned": (NETS, lit(True)),
        "nets_used": (NETS, has_choice("under_mosquito_net", "yes")),
    }
    with scratch_folder(spark) as scratch_dir, temporary_root_index(
        households, repeat_dfs.values()
    ) as root_index:
        linked_dfs = {
            HOUSEHOLDS: households.withColumn("_approved", is_approved(HOUSEHOLDS))
        }
        linked_dfs |= {
            sheet: root_index.with_root(df) for sheet, df in repeat_dfs.items()
        }
        with temporary_families(
            materialize_all(spark, linked_dfs, scratch_dir)
        ) as family_tables:
            partial_counts = family_tables.with_counts(**count_specs).where("_approved")
            by_household = partial_counts.groupBy(
                *ROOT_JOIN_KEYS, col("unique_code").alias("household_code")
            )
            return materialize(
                by_household.agg(*(F.sum(name).alias(name) for name in count_specs))
            )
