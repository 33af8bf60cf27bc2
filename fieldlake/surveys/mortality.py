"""The child-mortality survey: households, their women, and each woman's past pregnancies."""

from __future__ import annotations

from fieldlake.functions.recodes import (
    Recode,
    capitalize_first,
    date_text,
    integer_text,
    labels,
    range_label,
    sentinel_label,
    time_of_day_text,
    underscores_to_spaces,
    wall_clock_text,
    yes_no_case,
)
from fieldlake.model import Field, Survey
from fieldlake.surveys.common import (
    ASSET_COLUMNS,
    FAMILY_FIELDS,
    HOUSEHOLD_FIELDS,
    REPEAT_FIELDS,
    WOMAN_FIELDS,
    form,
)
from fieldlake.surveys.sheets import HOUSEHOLDS, MOTHERS, PREGNANCIES


def _recode_numeric_codes(*names: str) -> Recode:
    """Return a recode that maps the codes 1, 2, 3, ... to `names`. Exports may also format them as 1.0, 2.0, 3.0."""
    return labels(
        {
            code: name
            for number, name in enumerate(names, 1)
            for code in (f"{number}", f"{number}.0")
        }
    )


# Recodes that map the form's answer codes to their published labels.
month_name = _recode_numeric_codes(
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
babies_carried = _recode_numeric_codes(
    "One baby", "Two babies", "Three babies", "Four babies"
)
pregnancy_outcome = labels(
    {
        "alive": "Born Alive",
        "dead": "Born dead",
        "miscarriage": "Miscarriage and Abortion",
    }
)
school_level = labels(
    {
        "no_school": "No school",
        "basic": "Basic",
        "middle": "Middle",
        "college": "College",
    }
)

_YES_NO_QUESTIONS = (
    "consent",
    "witness",
    "head_household",
    "education",
    "shared_toilet",
    *ASSET_COLUMNS,
)

MORTALITY = Survey(
    name="mortality",
    inherited=("state", "lga", "ward", "community"),
    fields={
        HOUSEHOLDS: form(
            # The source columns for the location differ between form versions.
            Field("state", ("states", "default_state")),
            Field("lga", ("lgas", "lga_confirm", "lgas_k"), capitalize_first),
            Field("ward", ("ward", "wards", "ward_confirm"), underscores_to_spaces),
            Field(
                "community",
                ("community_confirm", "community_name", "check_hh"),
                underscores_to_spaces,
            ),
            *HOUSEHOLD_FIELDS,
            *FAMILY_FIELDS,
            Field("household_no_category", "hh_category", range_label),
            Field("audio_url", "audio_URL", identifier=True),
            **dict.fromkeys(_YES_NO_QUESTIONS, yes_no_case),
            **dict.fromkeys(
                ("submitted_at", "start_time", "end_time"), wall_clock_text
            ),
            **dict.fromkeys(
                ("household_number", "household_age", "phone_number"), integer_text
            ),
            **dict.fromkeys(
                ("cycle", "settlement_type", "gender_head_household"), capitalize_first
            ),
            date_of_consent=date_text,
            start_clock=time_of_day_text,
            school_level=school_level,
        ),
        MOTHERS: form(
            *WOMAN_FIELDS,
            Field("birth_month", recode=month_name),
            Field("children_alive", "c_alive", integer_text, "int"),
            Field("children_dead", "c_dead", integer_text, "int"),
            Field("total_pregnancies", "p_count", integer_text, "int"),
            female_id=integer_text,
            education_level=school_level,
        ),
        PREGNANCIES: (
            *REPEAT_FIELDS,
            Field("household_code", "householdid"),
            Field("mother_code", "motherid"),
            Field("pregnancy_code", "preg_id"),
            Field("pregnancy_id", "c_id", integer_text, "int"),
            Field("pregnancy_form", "q113_pregnancy_type", babies_carried),
            Field("birth_form", "q114_pregnancy_outcome", pregnancy_outcome),
            Field("child_name", "q116_child_name", identifier=True),
            Field("child_gender", "q117_child_sex", capitalize_first),
            Field("year_ended", "q120i_pregnancy_end_year", integer_text, "int"),
            Field("month_ended", "q120ii_pregnancy_end_month", month_name),
            Field("day_ended", "q120iii_pregnancy_end_day", sentinel_label),
            Field("child_still_alive", "q124_child_alive", yes_no_case),
            Field("death_age_months", "q127a_age_at_death_months", integer_text, "int"),
            Field("child_vaccinated", "q131_child_ever_vaccinated", yes_no_case),
        ),
    },
)
