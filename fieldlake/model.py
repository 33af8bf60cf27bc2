"""Declarative survey model: sheets, published columns and load policies."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from fieldlake import __version__
from fieldlake.functions.casts import SUPPORTED_TYPES
from fieldlake.functions.names import column_of
from fieldlake.functions.recodes import Recode
from fieldlake.operators.encryption import Cipher


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """The names that occur more than once when case is ignored, as tables ignore it."""
    return sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )


@dataclass(frozen=True)
class Sheet:
    """One sheet of an export: the main sheet, with one row per submission, or a repeat group under `parent`.

    Attributes:
        code: column that identifies a row within a submission. Forms a composite key with the root uuid.
        parent_code: foreign key column in a nested repeat that references its parent's code.
        own_root: whether a repeat's own copy of the root uuid takes precedence over the household's.
        repairs_parent_code: whether the manually entered `parent_code` is corrected from the export's row hierarchy.
    """

    name: str
    parent: Sheet | None = None
    code: str | None = None
    parent_code: str | None = None
    own_root: bool = False
    repairs_parent_code: bool = False

    @property
    def main(self) -> Sheet:
        """The top-level ancestor, or this sheet if it has no parent."""
        return self.parent.main if self.parent else self

    @property
    def uuid(self) -> str:
        """Name of the submission uuid column. The uuid changes with every edit."""
        return "_submission__uuid" if self.parent else "_uuid"

    @property
    def status(self) -> str:
        """Name of the submission's validation status column."""
        return "_submission__validation_status" if self.parent else "_validation_status"

    @property
    def root_header(self) -> str:
        """Export header of the root uuid, the submission's stable id."""
        return "_submission_meta/rootUuid" if self.parent else "meta/rootUuid"

    @property
    def root(self) -> str:
        """Name of the column holding the root uuid as exported. Values may be blank."""
        return column_of(self.root_header)

    @property
    def id_parts(self) -> tuple[str, str]:
        """The two columns of the concatenated id. For a repeat, the id identifies the parent, not the row."""
        return self.uuid, "_parent_index" if self.parent else "_index"

    @property
    def root_columns(self) -> tuple[str, ...]:
        """The columns used to resolve a row's root uuid."""
        return (
            (self.uuid, self.root) if self.own_root or not self.parent else (self.uuid,)
        )

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The columns used to resolve a row's key and its parent."""
        repeat_columns = (
            ("_parent_index", self.code, self.parent_code) if self.parent else ()
        )
        return (*self.root_columns, "_index", *filter(None, repeat_columns))

    @property
    def link_columns(self) -> tuple[str, ...]:
        """`key_columns` plus the validation status column."""
        return (*self.key_columns, self.status)


@dataclass(frozen=True)
class Field:
    """The source-to-target mapping for one published column.

    Attributes:
        source: source header in the export; defaults to `name`. Multiple headers are
            passed to `combine`; an empty tuple produces an all-null column.
        type: data type in gold, one of `casts.SUPPORTED_TYPES`. Silver columns are always strings.
        identifier: whether the column is PII and therefore belongs in the restricted layer.
        max_length: declared maximum length, for targets that limit string length.
        combine: merges multiple sources into one value; defaults to the first non-blank value.
        by_header: whether the source is used only for exports whose form has the exact header.
        fallback: with `by_header`, the field to use for all other exports. Its own recode applies.
        unverified: whether the mapping still needs review. If so, every run emits a warning.
    """

    name: str
    source: str | tuple[str, ...] | None = None
    recode: Recode | None = None
    type: str = "string"
    identifier: bool = False
    max_length: int | None = None
    combine: Callable[..., Column] = coalesce
    by_header: bool = False
    fallback: Field | None = None
    unverified: bool = False

    def __post_init__(self) -> None:
        if self.type not in SUPPORTED_TYPES:
            raise ValueError(
                f"Field {self.name!r} has type {self.type!r}; expected one of {SUPPORTED_TYPES}"
            )

    @property
    def headers(self) -> tuple[str, ...]:
        """The field's source headers in the export."""
        source = self.name if self.source is None else self.source
        return (source,) if isinstance(source, str) else source

    @property
    def columns(self) -> tuple[str, ...]:
        """The field's source columns in the sheet."""
        return tuple(map(column_of, self.headers))

    @property
    def choices(self) -> tuple[Field, ...]:
        """This field and its fallbacks, in order of precedence."""
        return (self, *self.fallback.choices) if self.fallback else (self,)


@dataclass(frozen=True)
class MultiSelectOptions:
    """The 0/1 indicator columns of a multi-select question. All matches are published under their source names.

    Attributes:
        pattern: glob pattern for the columns, such as `stock_*`. Columns already mapped by a `Field` are skipped.
        unless: exclusion patterns for columns that match `pattern` but are not options.
    """

    pattern: str
    recode: Recode
    unless: tuple[str, ...] = ("*_specified",)


class ApprovalPolicy(Enum):
    """Controls which rows are promoted to the gold layer."""

    ROOT = "every row of an approved submission, whatever a repeat's own status says"
    LENIENT = "the same, and submissions without a status where the export allows that"
    CASCADE = "approved submissions, and those of their repeat rows that are approved themselves"


@dataclass(frozen=True)
class Survey:
    """A questionnaire and its publishing configuration.

    Attributes:
        fields: column mappings for each sheet, parents before children.
        options: per sheet, columns published by pattern, so a new answer choice does not need a new field.
        table_prefix: prefix for table names; defaults to `name`.
        inherited: main-sheet fields that are copied to every repeat row.
        place_codes: main-sheet columns whose codes are replaced with labels from the survey round's lookup list.
        labels_exports: whether the columns from `places.derive_export_labels` are added as main-sheet sources.
        truncates_numbers: whether `3.7` is loaded into an integer column as 3 instead of null.
        upserts_bronze: whether bronze is upserted by key instead of retaining every delivery.
        needs_every_sheet: whether to block an export that leaves any gold sheet empty.
        orphans_per_row: whether a missing parent is logged once per row instead of once per key.
        standardized: per sheet, the headers whose 1/0 values are published as `yes`/`no`.
        private_columns: per sheet, additional PII columns that are not the source of any published identifier.
        cipher: encrypts identifiers and their sources in every layer. By default they are stored in plaintext.
        accepts_new_headers: whether bronze stores unknown columns in its overflow map instead of rejecting them.
    """

    name: str
    fields: Mapping[Sheet, Sequence[Field]]
    options: Mapping[Sheet, Sequence[MultiSelectOptions]] = field(default_factory=dict)
    table_prefix: str | None = None
    inherited: tuple[str, ...] = ()
    place_codes: tuple[str, ...] = ()
    approval: ApprovalPolicy = ApprovalPolicy.ROOT
    labels_exports: bool = False
    truncates_numbers: bool = False
    upserts_bronze: bool = False
    needs_every_sheet: bool = False
    orphans_per_row: bool = False
    standardized: Mapping[Sheet, Sequence[str]] = field(default_factory=dict)
    private_columns: Mapping[Sheet, Sequence[str]] = field(default_factory=dict)
    cipher: Cipher | None = None
    accepts_new_headers: bool = False

    def __post_init__(self) -> None:
        for index, sheet in enumerate(self.sheets):
            if sheet.parent not in (self.sheets[:index] or (None,)):
                raise ValueError(
                    f"{self.name}: sheet {sheet.name!r} must follow its parent, after one main sheet"
                )
            if duplicates := find_duplicate_names(
                column.name for column in self.fields[sheet]
            ):
                raise ValueError(
                    f"{self.name}: sheet {sheet.name!r} publishes {duplicates} more than once"
                )
            self.key(sheet)
        self.pick(self.main, *self.inherited)

    @property
    def sheets(self) -> tuple[Sheet, ...]:
        """All sheets, parents before children."""
        return tuple(self.fields)

    @property
    def main(self) -> Sheet:
        """The main sheet, with one row per submission."""
        return self.sheets[0]

    @property
    def repeats(self) -> tuple[Sheet, ...]:
        """The repeat group sheets."""
        return self.sheets[1:]

    def key(self, sheet: Sheet) -> tuple[str, ...]:
        """Return a sheet's published key columns. The code stays a string: a cast could make `1` and `01` collide."""
        return (
            ("root_uuid", self.plain_name(sheet, sheet.code))
            if sheet.code
            else ("root_uuid",)
        )

    def plain_name(self, sheet: Sheet, source: str) -> str:
        """Return the name of the field that publishes the `source` column unchanged."""
        for column in self.fields[sheet]:
            if (
                column.columns == (source,)
                and column.type == "string"
                and not (column.recode or column.identifier)
            ):
                return column.name
        raise ValueError(
            f"{self.name}: sheet {sheet.name!r} must publish its column {source!r} as plain text"
        )

    def pick(self, sheet: Sheet, *names: str) -> list[Field]:
        """Look up a sheet's fields by name and return them in the requested order."""
        fields_by_name = {column.name: column for column in self.fields[sheet]}
        if unknown := [name for name in names if name not in fields_by_name]:
            raise ValueError(
                f"{self.name}: sheet {sheet.name!r} does not publish {unknown}"
            )
        return [fields_by_name[name] for name in names]

    def published(self, sheet: Sheet) -> list[Field]:
        """Return a sheet's own and inherited fields. Inherited fields take precedence on name conflicts."""
        inherited = self.pick(self.main, *self.inherited) if sheet.parent else []
        return list(
            {
                column.name: column for column in (*self.fields[sheet], *inherited)
            }.values()
        )

    def identifiers(self, sheet: Sheet) -> list[str]:
        """Return the names of the published PII columns."""
        return [column.name for column in self.published(sheet) if column.identifier]

    def identifying_columns(self, sheet: Sheet) -> list[str]:
        """Return the sheet's source PII columns, excluding link columns because joins depend on them."""
        sources = source_columns(
            column for column in self.fields[sheet] if column.identifier
        )
        join_keys = (*sheet.link_columns, sheet.root)
        return [
            name
            for name in dict.fromkeys([*sources, *self.private_columns.get(sheet, ())])
            if name not in join_keys
        ]

    def table(self, layer: str, sheet: Sheet) -> str:
        """Name of a sheet's table in one layer, such as `gold/amr_children`."""
        return f"{layer}/{self.table_prefix or self.name}_{sheet.name}"

    @property
    def issue_table(self) -> str:
        """Name of the table that logs the survey's data quality issues."""
        return self.log_table("issues")

    def log_table(self, kind: str) -> str:
        """Return the name of a survey-level log table covering all sheets, such as `counts/amr`."""
        return f"{kind}/{self.table_prefix or self.name}"

    @property
    def receipt_table(self) -> str:
        """Name of the table that records erased submissions, shared by all forms of the survey."""
        return f"receipts/{self.name}"


def source_headers(fields: Iterable[Field]) -> list[str]:
    """Return the distinct export headers read by `fields` and their fallbacks."""
    candidates = (candidate for column in fields for candidate in column.choices)
    return list(
        dict.fromkeys(
            header for candidate in candidates for header in candidate.headers
        )
    )


def source_columns(fields: Iterable[Field]) -> list[str]:
    """Return the distinct sheet columns read by `fields` and their fallbacks."""
    return list(dict.fromkeys(map(column_of, source_headers(fields))))


@dataclass(frozen=True)
class Run:
    """Lineage metadata attached to all output of a run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    source_system: str = "form_server"
    code_version: str = __version__
