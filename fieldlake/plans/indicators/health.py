"""Drug coverage, child mortality and antibiotic use, computed from approved rows in each round's latest export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lower, try_divide, when

from fieldlake.functions.casts import to_integer
from fieldlake.functions.recodes import is_selected
from fieldlake.functions.text import has_choice
from fieldlake.operators.approval import filter_approved, filter_by_approved_roots
from fieldlake.operators.hierarchy import (
    ROOT_JOIN_KEYS,
    HOUSEHOLD_JOIN_KEYS,
    inherit,
    with_household_root,
    with_root,
)
from fieldlake.operators.joins import join_on, union_all
from fieldlake.operators.places import decode_places
from fieldlake.operators.ranking import first_per_key
from fieldlake.operators.reuse import compute_once
from fieldlake.sources.landing import Landing
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.mortality import MORTALITY
from fieldlake.surveys.pharmacy import PHARMACY
from fieldlake.surveys.sheets import (
    CHILDREN,
    HOUSEHOLDS,
    PHARMACIES,
    PREGNANCIES,
    TREATMENTS,
)

PLAUSIBLE_BIRTH_YEARS = (1980, 2026)
COHORT_YEARS = 5

# Inclusive upper bound on age at death, in completed months, for each mortality category.
MAX_DEATH_AGE_MONTHS = {
    "neonatal_deaths": 0,
    "infant_deaths": 11,
    "under_five_deaths": 59,
}


def _count_treatments_by_ward(landing: Landing) -> DataFrame:
    """Count children and treatments per ward. Aggregate by place code first, so only a few rows need decoding."""
    place_columns = ["lgas", "wards"]
    households = landing.rows(
        HOUSEHOLDS,
        HOUSEHOLDS.uuid,
        HOUSEHOLDS.status,
        *place_columns,
        context=["round_name"],
    )
    approved_households = first_per_key(
        filter_approved(households, HOUSEHOLDS), ["export_id", HOUSEHOLDS.uuid]
    ).drop("row_id")
    children = landing.rows(
        TREATMENTS, TREATMENTS.uuid, TREATMENTS.status, "drug_offer", "swallow"
    )
    was_offered = has_choice("drug_offer", "yes")
    counts_by_code = (
        join_on(
            filter_approved(children, TREATMENTS),
            approved_households,
            HOUSEHOLD_JOIN_KEYS,
        )
        .groupBy("round_name", *place_columns)
        .agg(
            count("*").alias("child_count"),
            count_if(was_offered).alias("offered_count"),
            count_if(was_offered & has_choice("swallow", "yes")).alias(
                "swallowed_count"
            ),
        )
    )
    decoded = decode_places(counts_by_code, landing.locations, place_columns)
    return decoded.fillna("(blank)", place_columns).withColumnsRenamed(
        {"lgas": "lga", "wards": "ward"}
    )


def treatment_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the unweighted share of children who were offered and swallowed the drug by ward, district and round."""
    area_columns = ["round_name", "lga", "ward"]
    count_columns = ["child_count", "offered_count", "swallowed_count"]
    area_level = expr(
        "CASE grouping_id() WHEN 0 THEN 'ward' WHEN 1 THEN 'lga' ELSE 'round' END AS area_level"
    )
    return (
        _count_treatments_by_ward(Landing.at(spark, data_dir).latest().of(COVERAGE))
        .groupingSets([area_columns, area_columns[:2], area_columns[:1]], *area_columns)
        .agg(area_level, *(F.sum(name).alias(name) for name in count_columns))
        .fillna("(all)", area_columns)
        .selectExpr(
            "area_level",
            *area_columns,
            *count_columns,
            "swallowed_count / child_count AS coverage_rate",
        )
    )


def _get_live_births(landing: Landing) -> DataFrame:
    """Return live births in approved households, with `born_in` (birth year), `died` and `months_at_death`."""
    outcome_col = "q114_pregnancy_outcome"
    year_col = "q120i_pregnancy_end_year"
    alive_col = "q124_child_alive"
    age_col = "q127a_age_at_death_months"
    pregnancies = landing.rows(
        PREGNANCIES,
        *PREGNANCIES.root_columns,
        outcome_col,
        year_col,
        alive_col,
        age_col,
        context=["round_name"],
    )
    births = compute_once(
        pregnancies,
        born_in=when(has_choice(outcome_col, "alive"), to_integer(year_col)),
        died=has_choice(alive_col, "no"),
        months_at_death=to_integer(age_col),
    ).where(col("born_in").between(*PLAUSIBLE_BIRTH_YEARS))
    households = with_root(landing.rows(HOUSEHOLDS, *HOUSEHOLDS.link_columns))
    return filter_by_approved_roots(
        with_household_root(births, households), filter_approved(households, HOUSEHOLDS)
    )


def child_deaths_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live births and child deaths per round and birth cohort. The under-five rate ignores right-censoring."""
    died = col("died")
    months_at_death = col("months_at_death")
    return (
        _get_live_births(Landing.at(spark, data_dir).latest().of(MORTALITY))
        .groupBy(
            "round_name", expr(f"born_in - born_in % {COHORT_YEARS} AS cohort_start")
        )
        .agg(
            count("*").alias("birth_count"),
            count_if(died).alias("death_count"),
            *(
                count_if(died & months_at_death.between(0, max_age)).alias(name)
                for name, max_age in MAX_DEATH_AGE_MONTHS.items()
            ),
        )
        .withColumn(
            "under_five_per_1000", expr("1000 * under_five_deaths / birth_count")
        )
    )


def _get_antibiotic_use(landing: Landing) -> DataFrame:
    """Return antibiotic use flags for each child, with the district of the first matching approved household."""
    antibiotics_col = "given_child_antibiotics"
    households = with_root(
        landing.rows(HOUSEHOLDS, *HOUSEHOLDS.link_columns, "lga_name")
    )
    children = with_household_root(
        landing.rows(CHILDREN, *CHILDREN.root_columns, antibiotics_col), households
    )
    return inherit(
        children, filter_approved(households, HOUSEHOLDS), ROOT_JOIN_KEYS, ["lga_name"]
    ).select(
        lower("lga_name").alias("lga"),
        has_choice(antibiotics_col, "yes", "no").alias("asked"),
        has_choice(antibiotics_col, "yes").alias("dosed"),
    )


def _get_antibiotic_supply(landing: Landing) -> DataFrame:
    """Return antibiotic supply flags for each shop approved under its export's approval policy."""
    columns = (PHARMACIES.status, "lgas", "stock_azithromycin", "selling")
    shops = landing.rows(
        PHARMACIES, *columns, context=["round_name", "blank_is_approved"]
    )
    approved_shops = filter_approved(shops, PHARMACIES, col("blank_is_approved"))
    return decode_places(approved_shops, landing.locations, ["lgas"]).select(
        lower("lgas").alias("lga"),
        is_selected("stock_azithromycin").alias("stocks"),
        has_choice("selling", "no").alias("sells_freely"),
    )


def antibiotic_use_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize children's antibiotic use, drug-shop stock and non-prescription sales per district."""
    landing = Landing.at(spark, data_dir).latest()
    return (
        union_all(
            [
                _get_antibiotic_use(landing.of(AMR)),
                _get_antibiotic_supply(landing.of(PHARMACY)),
            ]
        )
        .where("lga IS NOT NULL")
        .groupBy("lga")
        .agg(
            count_if("asked").alias("child_count"),
            count_if("dosed").alias("dosed_count"),
            try_divide(count_if("dosed"), count_if("asked")).alias("dosed_share"),
            count("stocks").alias("shop_count"),
            count_if("stocks").alias("azithromycin_shops"),
            count_if("sells_freely").alias("no_prescription_shops"),
        )
    )
