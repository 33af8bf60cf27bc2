"""Short forms of each survey, which small teams submit as spreadsheet files.

Some column headers differ from the full forms, so short forms are written to separate tables, such as
`gold/amr_short_households`, and can share a warehouse with the full forms. Any other full-form question is
also published wherever a team has included it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from fieldlake.functions.recodes import flag_to_yes_no
from fieldlake.model import Field, Sheet, Survey
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.common import form
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.mortality import MORTALITY
from fieldlake.surveys.pharmacy import PHARMACY
from fieldlake.surveys.sheets import (
    CHILDREN,
    HOUSEHOLDS,
    MOTHERS,
    NETS,
    PHARMACIES,
    PREGNANCIES,
    ROSTERS,
    TREATMENTS,
)

_AMR_MOTHERS = replace(MOTHERS, code="unique_code1")

_INTERVIEW_FIELDS = (
    Field("start_time", "start", type="timestamp_ntz"),
    Field("state", "state_name"),
    Field("lga", "lga_name"),
    Field("unique_code"),
    Field("age", type="int"),
    Field("education_type_quranic", "q_western/quranic", flag_to_yes_no),
    Field("remarks", "comment_end", identifier=True),
)


def _build_short_form(
    full_survey: Survey, overrides: Mapping[Sheet, Sequence[Field]], **policies: bool
) -> Survey:
    """Build a short form from the full survey's fields. `overrides` adds fields or replaces those with the same name."""
    base_fields = {sheet.name: fields for sheet, fields in full_survey.fields.items()}
    fields = {
        sheet: form(*base_fields[sheet.name], *sheet_overrides)
        for sheet, sheet_overrides in overrides.items()
    }
    return Survey(
        full_survey.name,
        fields,
        full_survey.options,
        f"{full_survey.name}_short",
        inherited=("state", "lga"),
        **policies,
    )


AMR_SHORT_FORM = _build_short_form(
    AMR,
    {
        HOUSEHOLDS: _INTERVIEW_FIELDS,
        _AMR_MOTHERS: [Field("mother_code", "unique_code1")],
        replace(CHILDREN, parent=_AMR_MOTHERS): [],
    },
    orphans_per_row=True,
)

MORTALITY_SHORT_FORM = _build_short_form(
    MORTALITY,
    {
        HOUSEHOLDS: _INTERVIEW_FIELDS,
        MOTHERS: [
            Field("mother_name", ("female_name", "mother_name"), identifier=True)
        ],
        PREGNANCIES: [Field("birth_date", "date_birth12", type="date")],
    },
)

COVERAGE_SHORT_FORM = _build_short_form(
    COVERAGE,
    {
        HOUSEHOLDS: _INTERVIEW_FIELDS,
        ROSTERS: [],
        NETS: [
            Field("no_sleep_net_undisclosed", "no_sleep_net/won’t_say", flag_to_yes_no)
        ],
        TREATMENTS: [],
    },
    needs_every_sheet=True,
)

PHARMACY_SHORT_FORM = _build_short_form(PHARMACY, {PHARMACIES: _INTERVIEW_FIELDS})

SHORT_FORMS = (
    AMR_SHORT_FORM,
    MORTALITY_SHORT_FORM,
    COVERAGE_SHORT_FORM,
    PHARMACY_SHORT_FORM,
)
