"""Build ids and composite keys from cleaned cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_substr, upper


def root_id(root_uuid: Column | str, uuid: Column | str) -> Column:
    """Return a submission's stable id across edits. Fall back to its uuid, as unedited submissions may have no root."""
    return coalesce(root_uuid, concat(lit("uuid:"), uuid))


def strict_id(uuid: Column | str, index: Column | str) -> Column:
    """Build the key `uuid_index`; null if either part is null."""
    return concat(uuid, lit("_"), index)


def open_ended_id(uuid: Column | str, index: Column | str) -> Column:
    """Build the key `uuid_index`, treating a null index as empty; null if the uuid is null."""
    return strict_id(uuid, coalesce(index, lit("")))


def lenient_id(uuid: Column | str, index: Column | str) -> Column:
    """Build the key `uuid_index`, treating null parts as empty so that every row has an id."""
    return open_ended_id(coalesce(uuid, lit("")), index)


def format_key_part(part: Column | str) -> Column:
    """Format a key part for validation findings, rendering null as `None`."""
    return coalesce(part, lit("None"))


def code_prefix(code: Column | str) -> Column:
    """Extract and upper-case a household code's leading letters and the digits after them: `c2-140` becomes `C2`."""
    return upper(regexp_substr(code, lit(r"\A[A-Za-z]+[0-9]*")))
