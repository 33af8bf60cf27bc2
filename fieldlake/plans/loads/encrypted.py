"""Encrypted loads that store no plaintext PII (names, phone numbers, coordinates or media links) in any layer.

Identifier columns are encrypted at scan time, before any shuffle or write, and are decrypted only inside the
projection that recodes them. Gold has no identifiers and can be read without the secret. Loads from
spreadsheet files also encrypt the archived files and all unmapped columns.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from fieldlake.folders import HadoopFiles, materialize
from fieldlake.functions.casts import to_number
from fieldlake.functions.names import as_column
from fieldlake.model import Run, Sheet, Survey, source_columns
from fieldlake.operators.columns import cast_fields, long_cells
from fieldlake.operators.encryption import Cipher, get_encrypted_columns
from fieldlake.operators.joins import shuffled, union_all
from fieldlake.plans.loads.layers import ROW_IDENTITY_COLUMNS, row_identity
from fieldlake.plans.loads.load import load_survey
from fieldlake.plans.loads.refresh import HISTORY_SURVEYS
from fieldlake.plans.loads.workbooks import load_landed_files
from fieldlake.session import run_concurrently
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.field_maps import maps_followed, with_maps
from fieldlake.sources.landing import Landing
from fieldlake.surveys.short_forms import SHORT_FORMS

# Key derivation cost parameters, which slow down brute-force attacks on the secret.
_SCRYPT_PARAMS = {"n": 2**15, "r": 8, "p": 1, "maxmem": 2**26, "dklen": 64}


class InvalidSecretError(PermissionError):
    """Raised when the secret does not match the one the warehouse was first unlocked with."""


def _derive_key(secret: str, salt: str) -> tuple[bytes, str]:
    """Derive the encryption key and a verifier for the secret. The key cannot be recovered from the verifier."""
    key_material = hashlib.scrypt(
        secret.encode(), salt=bytes.fromhex(salt), **_SCRYPT_PARAMS
    )
    return key_material[:32], key_material[32:].hex()


def unlock_warehouse(warehouse: Warehouse, secret: str) -> Cipher:
    """Return the warehouse's cipher. The first call sets the secret, storing only a salt and a verifier.

    Later calls reject any other secret, so a table never mixes values encrypted with different keys.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    fs = HadoopFiles(warehouse.spark, warehouse.root)
    config_path = f"{warehouse.root}/encryption.json"
    if not fs.exists(config_path):
        salt = secrets.token_hex(16)
        with suppress(FileExistsError):
            fs.create_text(
                config_path,
                json.dumps({"salt": salt, "proof": _derive_key(secret, salt)[1]}),
            )
    config = json.loads(fs.read_text(config_path))
    key, verifier = _derive_key(secret, config["salt"])
    if not hmac.compare_digest(verifier, config["proof"]):
        raise InvalidSecretError(f"{warehouse.root} is encrypted with another secret")
    return Cipher(warehouse.spark, key)


def enable_encryption(survey: Survey, warehouse: Warehouse, secret: str) -> Survey:
    """Return a copy of the survey configured to encrypt its identifiers with this warehouse's cipher."""
    return replace(survey, cipher=unlock_warehouse(warehouse, secret))


def read_restricted(
    warehouse: Warehouse, survey: Survey, sheet: Sheet, secret: str
) -> DataFrame:
    """Read, decrypt and cast a sheet's restricted rows. The result matches what an unencrypted load stores."""
    decrypted = unlock_warehouse(warehouse, secret).decrypt(
        warehouse.read(survey.table("restricted", sheet))
    )
    identifier_fields = [field for field in survey.published(sheet) if field.identifier]
    return cast_fields(decrypted, identifier_fields, truncate=survey.truncates_numbers)


def _read_restricted_rows(
    warehouse: Warehouse, survey: Survey, sheet: Sheet
) -> DataFrame:
    """Read the restricted table. Sheets without identifiers have none and fall back to gold, which yields no cells."""
    return warehouse.read(
        survey.table("restricted" if survey.identifiers(sheet) else "gold", sheet)
    )


def _cells_with_history(
    warehouse: Warehouse, survey: Survey, sheet: Sheet, cipher: Cipher
) -> DataFrame:
    """Return a sheet's non-null identifier cells with `_history`: the row's distinct bronze value count per column.

    Rows are aggregated and joined before being exploded into cells, to avoid shuffling a key once per
    identifier. A key has one bronze row per delivery, which bounds the number of versions collected.
    """
    bronze = cipher.decrypt(warehouse.read(survey.table("bronze", sheet)))
    key_columns = ["root_uuid", "row_code"]
    identifier_fields = [field for field in survey.published(sheet) if field.identifier]
    bronze_columns = [
        name
        for name in dict.fromkeys(source_columns(identifier_fields))
        if name in bronze.columns
    ]
    version = struct(
        *(as_column(name).cast("string").alias(name) for name in bronze_columns)
    )
    versions = bronze.select(
        *row_identity(survey, sheet, bronze=True), version.alias("version")
    )
    # A key's deliveries are in different files, so map-side aggregation would only add a second sort.
    versions_by_key = (
        versions.repartition(*key_columns)
        .groupBy(*key_columns)
        .agg(collect_set("version").alias("versions"))
    )
    count_exprs = (
        size(array_compact(array_distinct(col("versions")[name])))
        for name in bronze_columns
    )
    distinct_counts = versions_by_key.select(
        *key_columns, array(*count_exprs).cast("array<bigint>").alias("counts")
    )
    restricted = _read_restricted_rows(warehouse, survey, sheet)
    encrypted_columns = get_encrypted_columns(restricted.schema)
    values = array(*map(as_column, encrypted_columns)).cast("array<string>")
    decrypted = cipher.decrypt(restricted).select(
        *row_identity(survey, sheet), "export_id", values.alias("answers")
    )
    history = map_from_arrays(lit(bronze_columns).cast("array<string>"), "counts")
    joined = decrypted.join(shuffled(distinct_counts), key_columns, "left").withColumn(
        "_history", history
    )
    cells = joined.select(
        *ROW_IDENTITY_COLUMNS,
        "export_id",
        "_history",
        posexplode("answers").alias("place", "cell_value"),
    )
    named_cells = cells.withColumn(
        "db_name", get(lit(encrypted_columns).cast("array<string>"), "place")
    )
    return named_cells.where("cell_value IS NOT NULL")


def read_identifier_values(
    warehouse: Warehouse, survey: Survey, applied_maps: DataFrame, cipher: Cipher
) -> DataFrame:
    """Return one decrypted row per restricted row and non-null identifier, with its distinct count in `bronze_values`.

    That count shows how often the value was corrected. `DOUBLE` values go in `number_value`, others in `text_value`.

    Args:
        applied_maps: the result of `maps_followed` for the loaded exports.
    """
    join_keys = ["export_id", "survey", "sheet", "db_name"]
    is_number = col("db_type").eqNullSafe("DOUBLE")
    # Materialize the maps so the optimizer sees they are small enough to broadcast and avoids shuffling the cells.
    identifier_maps = materialize(
        applied_maps.where("is_identifier").select(*join_keys, "db_type", "column_name")
    )
    values = (
        union_all(
            _cells_with_history(warehouse, survey, sheet, cipher)
            for sheet in survey.sheets
        )
        .join(identifier_maps, join_keys)
        .withColumn("text_value", when(~is_number, col("cell_value")))
        .withColumn("number_value", when(is_number, to_number("cell_value")))
        .withColumn("bronze_values", try_element_at("_history", "column_name"))
        .dropna("all", subset=["text_value", "number_value"])
    )
    return values.select(
        *ROW_IDENTITY_COLUMNS,
        "db_name",
        "export_id",
        "text_value",
        "number_value",
        "bronze_values",
    )


def encrypted_identifier_load(
    spark: SparkSession, data_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Load three surveys using `field_maps` with identifiers encrypted, and return their `read_identifier_values` rows.

    If `secret` is omitted, a random one is used and the identifiers can only be read through the returned DataFrame.
    """
    landing = Landing.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    run = Run()
    field_maps = landing.table("field_maps")
    cipher = unlock_warehouse(warehouse, secret or secrets.token_urlsafe())

    def load_encrypted_survey(base_survey: Survey) -> Survey:
        survey = replace(with_maps(base_survey, field_maps), cipher=cipher)
        load_survey(landing, survey, warehouse, run, publication=publication)
        return survey

    with warehouse.publish(run.run_id) as publication:
        surveys = run_concurrently(
            spark,
            *(partial(load_encrypted_survey, survey) for survey in HISTORY_SURVEYS),
        )
    applied_maps = maps_followed(landing.exports, field_maps)
    return union_all(
        read_identifier_values(warehouse, survey, applied_maps, cipher)
        for survey in surveys
    )


def read_restricted_cells(
    warehouse: Warehouse, survey: Survey, cipher: Cipher
) -> DataFrame:
    """Return a survey's decrypted non-null identifiers as row identity, `export_id`, `column_name` and `cell_value`."""

    def read_sheet_cells(sheet: Sheet) -> DataFrame:
        restricted = _read_restricted_rows(warehouse, survey, sheet)
        decrypted = cipher.decrypt(restricted).withColumn(
            "_row", struct(*row_identity(survey, sheet), "export_id")
        )
        return long_cells(decrypted, get_encrypted_columns(restricted.schema), ["_row"])

    non_null_cells = union_all(map(read_sheet_cells, survey.sheets)).where(
        "cell_value IS NOT NULL"
    )
    return non_null_cells.select("_row.*", "column_name", "cell_value")


def encrypted_workbook_load(
    spark: SparkSession, data_dir: str, *, secret: str | None = None
) -> DataFrame:
    """Archive and load all four surveys' landed files with encryption, and return their `read_restricted_cells` rows.

    If `secret` is omitted, a random one is used and the identifiers can only be read through the returned DataFrame.
    """
    warehouse = Warehouse.fresh(spark)
    cipher = unlock_warehouse(warehouse, secret or secrets.token_urlsafe())
    load_landed_files(
        Landing.at(spark, data_dir).table("workbooks"),
        SHORT_FORMS,
        warehouse,
        Run(),
        cipher=cipher,
    )
    cells = union_all(
        read_restricted_cells(warehouse, survey, cipher) for survey in SHORT_FORMS
    )
    return cells.withColumnRenamed("export_id", "workbook_id")
