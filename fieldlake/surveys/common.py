"""Field definitions shared by multiple survey forms."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from fieldlake.functions.keys import strict_id
from fieldlake.functions.recodes import Recode, flag_to_yes_no
from fieldlake.model import Field

# Yes/no asset ownership questions included in every household form.
ASSET_COLUMNS = (
    "electricity",
    "television",
    "refrigerator",
    "fan",
    "electric_iron",
    "genset",
    "bank_account",
    "watch",
    "own_phone",
)

INTERVIEW_FIELDS = (
    Field("submission_id", "_id", type="bigint"),
    Field("submission_uuid", "_uuid"),
    Field("row_index", "_index", type="int"),
    Field("concatenated_id", ("_uuid", "_index"), combine=strict_id),
    Field("validation_status", "_validation_status"),
    Field("submitted_at", "_submission_time", type="timestamp_ntz"),
    Field("start_time", "starttime", type="timestamp_ntz"),
    Field("end_time", "endtime", type="timestamp_ntz"),
    Field("date_of_consent", type="date"),
    Field("consent", "signed_consent"),
    Field("enum_id"),
    Field("enumerator_name", "username", identifier=True, max_length=60),
    Field("enumerator_phone_number", "phonenumber", identifier=True, max_length=15),
    Field("settlement_type"),
    Field("latitude", type="double", identifier=True),
    Field("longitude", type="double", identifier=True),
)

HOUSEHOLD_FIELDS = (
    *INTERVIEW_FIELDS,
    Field("household_code", "unique_code", max_length=20),
    Field("household_number", "household_no", type="int"),
    Field("head_household", "household_head"),
    Field("household_name", "household_headname", identifier=True, max_length=60),
    Field("gender_head_household", "gender_hh"),
    Field("household_age", "age_hhead", type="int"),
    Field("respondent_name", "name_questionnaire", identifier=True, max_length=60),
    Field("relation_to_head", "household_relationship"),
    Field("phone_number", "phone_no", identifier=True),
    Field("school_level", "hh_education_level", max_length=20),
    *map(Field, ASSET_COLUMNS),
    Field("floor_material"),
    Field("drinking_water_source", "water_source"),
    Field("other_water_source", max_length=40),
    Field("toilet_facility"),
    Field("shared_toilet"),
    Field("no_sleeping_rooms", "bedroom", type="int"),
    Field("household_size", "no_household", type="int"),
    # Treated as PII because interviewers include names and phone numbers in their closing remarks.
    Field("remarks", "comment_end", identifier=True, max_length=200),
)

# Household fields for the two surveys that also interview the household's women.
FAMILY_FIELDS = (
    Field("cycle", "survey_cycle"),
    Field("start_clock", "start_time"),
    Field("witness"),
    Field("witness_name", identifier=True),
    Field("education", "school"),
    Field("education_type_quranic", "q_western/quranic", flag_to_yes_no),
    Field("education_type_western", "q_western/western", flag_to_yes_no),
    Field("mothers_count", type="int"),
)

REPEAT_FIELDS = (
    Field("submission_id", "_submission__id", type="bigint"),
    Field("submission_uuid", "_submission__uuid"),
    Field("row_index", "_index", type="int"),
    Field("parent_index", "_parent_index", type="int"),
    Field("concatenated_id", ("_submission__uuid", "_parent_index"), combine=strict_id),
)

WOMAN_FIELDS = (
    *REPEAT_FIELDS,
    Field("household_code", "household_id"),
    Field("mother_code", "mother_id"),
    Field("female_id", "female_position", type="int"),
    Field("mother_name", identifier=True),
    Field("mother_age", type="int"),
    Field("education_level"),
)


def form(*fields: Field, **recodes: Recode) -> tuple[Field, ...]:
    """Build a sheet's column mapping, keeping the last field with each name and assigning `recodes` by field name."""
    fields_by_name = {field.name: field for field in fields}
    fields_by_name.update(
        {
            name: replace(fields_by_name[name], recode=recode)
            for name, recode in recodes.items()
        }
    )
    return tuple(fields_by_name.values())


def options(question: str, choices: Iterable[str], recode: Recode) -> list[Field]:
    """Return a field for each 0/1 option column of a multi-select question."""
    return [
        Field(f"{question}_{choice}", f"{question}/{choice}", recode)
        for choice in choices
    ]
