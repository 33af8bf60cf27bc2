"""Sheet definitions and parent-child hierarchy for the built-in surveys."""

from __future__ import annotations

from fieldlake.model import Sheet

HOUSEHOLDS = Sheet("households")
MOTHERS = Sheet("mothers", HOUSEHOLDS, code="mother_id", own_root=True)
CHILDREN = Sheet(
    "children", MOTHERS, code="child_id", parent_code="motherid", own_root=True
)
PREGNANCIES = Sheet(
    "pregnancies",
    MOTHERS,
    code="preg_id",
    parent_code="motherid",
    own_root=True,
    repairs_parent_code=True,
)
ROSTERS = Sheet("rosters", HOUSEHOLDS, code="child_id")
NETS = Sheet("nets", HOUSEHOLDS, code="net_id")
TREATMENTS = Sheet("treatments", HOUSEHOLDS, code="child_idd")
PHARMACIES = Sheet("pharmacies")

MAIN_SHEETS = (HOUSEHOLDS, PHARMACIES)
REPEAT_SHEETS = (MOTHERS, CHILDREN, PREGNANCIES, ROSTERS, NETS, TREATMENTS)
ALL_SHEETS = (*MAIN_SHEETS, *REPEAT_SHEETS)

SURVEY_SHEETS = {
    "amr": (HOUSEHOLDS, MOTHERS, CHILDREN),
    "mortality": (HOUSEHOLDS, MOTHERS, PREGNANCIES),
    "coverage": (HOUSEHOLDS, ROSTERS, NETS, TREATMENTS),
    "pharmacy": (PHARMACIES,),
}
