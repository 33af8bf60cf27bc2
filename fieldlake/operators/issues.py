"""Data quality findings: a common schema for all checks, and PII masking before findings are shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from fieldlake.functions.text import holds
from fieldlake.model import Run
from fieldlake.operators.ranking import top_n_per_group
from fieldlake.operators.reuse import shared

MASK = "***"

# Column name keywords that suggest a personal identifier. The list errs toward masking.
IDENTIFIER_KEYWORDS = (
    "name",
    "phone",
    "gps",
    "geopoint",
    "latitude",
    "longitude",
    "altitude",
    "precision",
    "image",
)

# The columns of the findings schema, each with the SQL default used when a check does not set it.
FINDING_DEFAULTS = {
    "export_id": "BIGINT(NULL)",
    "layer": "STRING(NULL)",
    "sheet": "STRING(NULL)",
    "check_type": "STRING(NULL)",
    "blocking": "false",
    "rule_id": "STRING(NULL)",
    "row_id": "BIGINT(NULL)",
    "row_key": "STRING(NULL)",
    "row_count": "BIGINT(NULL)",
    "column_name": "STRING(NULL)",
    "cell_value": "STRING(NULL)",
    "value_masked": "false",
    "issue": "STRING(NULL)",
}


def to_findings(df: DataFrame, **overrides: Column | str | bool | int) -> DataFrame:
    """Conform a check's output to the findings schema, applying `overrides` (expressions or literals)."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                lit(overrides[name]).alias(name)
                if name in overrides
                else expr(name if name in existing_columns else f"{default} AS {name}")
            )
            for name, default in FINDING_DEFAULTS.items()
        )
    )


def add_run_metadata(findings: DataFrame, run: Run) -> DataFrame:
    """Prepend the run ID and start time to each finding."""
    return findings.select(
        lit(run.run_id).alias("_run_id"), lit(run.started_at).alias("logged_at"), "*"
    )


def get_blocked_exports(findings: DataFrame) -> DataFrame:
    """Return the `export_id` of every export with a blocking finding."""
    return findings.where("blocking").select("export_id").distinct()


def is_identifier_finding() -> Column:
    """Check whether a finding's `column_name` contains an identifier keyword."""
    return holds(lower("column_name").rlike("|".join(IDENTIFIER_KEYWORDS)))


def mentions_identifier() -> Column:
    """Check whether a finding's `column_name`, or any `[column]` in its message, contains an identifier keyword."""
    referenced_columns = array_join(
        regexp_extract_all(lower("issue"), lit(r"\[([^\]]*+)\]")), " "
    )
    return is_identifier_finding() | holds(
        referenced_columns.rlike("|".join(IDENTIFIER_KEYWORDS))
    )


def mask_findings(findings: DataFrame, sensitive: Column | None = None) -> DataFrame:
    """Mask the values of `sensitive` findings (default: `mentions_identifier`) and set `value_masked`.

    The message is redacted from its first single quote to its last, so an apostrophe inside a
    name cannot end the mask early.
    """
    is_masked = col("value_masked")
    redacted_message = regexp_replace("issue", "(?s)'.*'", f"'{MASK}'")
    return findings.withColumn(
        "value_masked", mentions_identifier() if sensitive is None else sensitive
    ).withColumns(
        {
            "cell_value": when(is_masked & isnotnull("cell_value"), MASK).otherwise(
                col("cell_value")
            ),
            "issue": when(is_masked, redacted_message).otherwise(col("issue")),
        }
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count findings and affected exports by layer, sheet, check type and blocking status."""
    return findings.groupBy("layer", "sheet", "check_type", "blocking").agg(
        count("*").alias("finding_count"),
        count_distinct("export_id").alias("export_count"),
    )


def digest(findings: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` findings per sheet and check, with `finding_no`, `total_findings` and `not_shown`."""
    group_keys = ["sheet", "check_type"]
    # Findings are small relative to the input, so shuffling them is cheaper than running the checks twice.
    findings = shared(findings.repartition("row_id"))
    totals = findings.groupBy(*group_keys).agg(count("*").alias("total_findings"))
    top_df = top_n_per_group(findings, group_keys, ["row_id"], limit, "finding_no")
    return top_df.join(totals, group_keys).withColumn(
        "not_shown", greatest(col("total_findings") - limit, lit(0))
    )
