"""The drug campaign coverage survey: households, with sibling repeat sheets for child rosters, bed nets and treatments."""

from __future__ import annotations

from fieldlake.functions.keys import open_ended_id
from fieldlake.functions.recodes import make_flag_recode
from fieldlake.functions.text import age_part, name_part
from fieldlake.model import ApprovalPolicy, Field, MultiSelectOptions, Survey
from fieldlake.operators.rules import forbidden, has, required, yes_no
from fieldlake.surveys.common import HOUSEHOLD_FIELDS, REPEAT_FIELDS, form, options
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS, ROSTERS, TREATMENTS

NET_UNUSED_REASONS = ("too_hot", "torn", "other_room", "other")
NOT_OFFERED_REASONS = ("unaware", "away", "other_medicine", "other")

_yes_no = make_flag_recode("yes", "no")

_LOCATION_FIELDS = (
    Field("state", "states", max_length=20),
    Field("lga", "lgas", max_length=40),
    Field("ward", "wards", max_length=50),
    Field("community", "community_name", max_length=100),
)

COVERAGE = Survey(
    name="coverage",
    inherited=(
        "concatenated_id",
        "household_code",
        "household_number",
        "state",
        "lga",
        "ward",
        "community",
        "cycle",
    ),
    place_codes=("states", "lgas", "wards", "community_name"),
    approval=ApprovalPolicy.CASCADE,
    labels_exports=True,
    truncates_numbers=True,
    upserts_bronze=True,
    needs_every_sheet=True,
    options={
        NETS: [MultiSelectOptions("no_sleep_net_*", _yes_no)],
        TREATMENTS: [MultiSelectOptions("not_offered_*", _yes_no)],
    },
    fields={
        HOUSEHOLDS: form(
            *_LOCATION_FIELDS,
            *HOUSEHOLD_FIELDS,
            Field("concatenated_id", ("_uuid", "_index"), combine=open_ended_id),
            Field("cycle", "export_cycle"),
            Field("household_age", "age_hhead", type="smallint"),
            Field("household_no_category", "hh_category"),
            Field("no_consent_reason"),
            Field("radio"),
            Field("bicycle"),
            Field("computer"),
            Field("no_eligible_children", type="smallint"),
            Field("number_nets", type="smallint"),
            Field("willingness"),
            Field("min_amount", type="int"),
            Field("max_amount", type="int"),
        ),
        ROSTERS: (
            *REPEAT_FIELDS,
            Field("child_id"),
            Field("child_name", identifier=True, max_length=30),
            Field("age_eligible", type="smallint"),
            Field("is_eligible", recode=_yes_no),
        ),
        NETS: (
            *REPEAT_FIELDS,
            Field("net_id"),
            Field("got_net_when", "net_received", max_length=25),
            Field("net_location", "where_net", max_length=25),
            Field("other_net_location", "other_where_net", max_length=40),
            Field("net_sleep", "under_mosquito_net", max_length=20),
            Field("no_sleep_net"),
            Field("other_net"),
        ),
        TREATMENTS: (
            *REPEAT_FIELDS,
            Field("child_id", "child_idd"),
            Field("child_code", "unique_code2", max_length=24),
            Field(
                "child_name", "child_names11", name_part, identifier=True, max_length=30
            ),
            Field("child_age", "child_names11", age_part, "smallint"),
            Field("child_gender", "sex_eligible"),
            Field("child_drug", "drug_offer"),
            Field("not_offered"),
            Field("other_not_offered"),
            Field("child_swallowed", "swallow"),
            Field("ns_reaction"),
            Field("reaction_type", "child_reaction1", max_length=50),
            Field("card_avail"),
            Field("card_image", identifier=True),
            Field("card_image_url", "card_image_URL", identifier=True),
        ),
    },
)

_PARTNER_HOUSEHOLD_FIELDS = (Field("household_code", "unique_code"), *_LOCATION_FIELDS)
_PARTNER_INDEX_FIELDS = (
    Field("row_index", "_index"),
    Field("row_index_main", "_index_main"),
)

# Columns of the denormalized partner extracts: one row per child asked about the drug, and one per net.
PARTNER_COLUMNS = {
    TREATMENTS: (
        *_PARTNER_HOUSEHOLD_FIELDS,
        Field("child_name", "child_names11", name_part),
        Field("child_age", "child_names11", age_part),
        Field("drug_offer"),
        Field("swallow"),
        *_PARTNER_INDEX_FIELDS,
    ),
    NETS: (
        *_PARTNER_HOUSEHOLD_FIELDS,
        *map(
            Field,
            (
                "net_id",
                "net_received",
                "where_net",
                "under_mosquito_net",
                "no_sleep_net",
            ),
        ),
        *options("no_sleep_net", NET_UNUSED_REASONS, _yes_no),
        Field("other_net"),
        *_PARTNER_INDEX_FIELDS,
    ),
}

# Validation rules for the answers used to compute coverage.
DRUG_RULES = (
    required("t2", "drug_offer"),
    required("t3", "swallow", when=has("drug_offer", "yes")),
    forbidden("t4", "swallow", when=has("drug_offer", "no")),
)

PARTNER_RULES = {
    TREATMENTS: (
        required("t1", "child_names11"),
        *DRUG_RULES,
        required("t5", "other_not_offered", when=has("not_offered", "other")),
        forbidden("t6", "card_image", when=~has("card_avail", "yes")),
        yes_no("t7", "not_offered_unaware"),
    ),
    NETS: (
        required("n1", "no_sleep_net", when=has("under_mosquito_net", "no")),
        forbidden("n2", "other_net", when=~has("no_sleep_net", "other")),
        yes_no("n3", "no_sleep_net_too_hot"),
    ),
}
