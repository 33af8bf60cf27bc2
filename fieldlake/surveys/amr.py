"""The antibiotic-use survey: households, their mothers, and each mother's children under five."""

from __future__ import annotations

from fieldlake.functions.recodes import flag_to_yes_no
from fieldlake.model import Field, Survey
from fieldlake.surveys.common import (
    FAMILY_FIELDS,
    HOUSEHOLD_FIELDS,
    REPEAT_FIELDS,
    WOMAN_FIELDS,
)
from fieldlake.surveys.sheets import CHILDREN, HOUSEHOLDS, MOTHERS

AMR = Survey(
    name="amr",
    inherited=("state", "lga", "ward", "community", "cycle"),
    orphans_per_row=True,
    fields={
        HOUSEHOLDS: (
            Field("state", "state_name"),
            Field("lga", "lga_name"),
            Field("ward", "ward_name"),
            Field("community", "community_label"),
            *HOUSEHOLD_FIELDS,
            *FAMILY_FIELDS,
            Field("bicycle"),
            Field("computer"),
        ),
        MOTHERS: (
            *WOMAN_FIELDS,
            Field("father_name", "fathername", identifier=True),
            Field("mother_signature_url", "mother_signature_URL", identifier=True),
            Field("no_children", "mother_no_u5", type="int"),
        ),
        CHILDREN: (
            *REPEAT_FIELDS,
            Field("household_code", "householdid"),
            Field("mother_code", "motherid"),
            Field("child_code", "child_id"),
            Field("child_name", identifier=True),
            Field("child_dob", type="date"),
            Field("child_age", "c_age"),
            Field("child_gender"),
            Field("child_weight", source=()),
            Field("delivery_place", "place_of_delivery"),
            Field(
                "breastfeeding", "current_feeding_mode/breastfeeding", flag_to_yes_no
            ),
            Field("formula", "current_feeding_mode/formula", flag_to_yes_no),
            Field("immunization", "immunization_status"),
            Field("no_ari", "ari_count", type="int"),
            Field("no_afi", "fever", type="int"),
            Field("no_ad", "diarrhea_child", type="int"),
            Field("given_child_antibiotics"),
            Field("prescriber", "who_prescribe_drugs"),
            Field("sample_date", type="date"),
            Field("sample_barcode", "sample_barcode_no"),
        ),
    },
)
