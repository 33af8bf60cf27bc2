"""Persist the outputs of coverage pipeline steps and track the completed steps per export."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, array_except, coalesce, lit

from fieldlake.model import Sheet, Survey
from fieldlake.sinks.warehouse import (
    TableNotFoundError,
    Publication,
    Warehouse,
    partition_names,
)

# Direct and transitive upstream dependencies of each step.
STEP_DEPENDENCIES = {1: (), 2: (1,), 3: (1,), 4: (1, 3), 5: (1, 2), 6: (1, 2, 3, 4, 5)}

_MAX_EXPORTS_IN_ERROR = 5


class MissingStepError(TableNotFoundError):
    """Raised when a required upstream step's output is missing or stale for an export."""


@dataclass(frozen=True)
class StepOutputStore:
    """Stores step outputs for the given `exports` under `steps/<step>/` in a warehouse.

    Outputs are partitioned by export, so runs over different exports do not affect each other. Saving a step
    again invalidates all of its downstream outputs.
    """

    warehouse: Warehouse
    survey: Survey
    exports: DataFrame

    def read(self, step: int, name: str) -> DataFrame:
        """Read these exports' partitions of a step output."""
        return self.warehouse.read(self._table(step, name), self._partitions)

    def sheets(self, step: int) -> dict[Sheet, DataFrame]:
        """Read the sheets saved by a step."""
        return {sheet: self.read(step, sheet.name) for sheet in self.survey.sheets}

    def write(
        self, publication: Publication, step: int, name: str, df: DataFrame
    ) -> DataFrame:
        """Overwrite these exports' partitions of a step output and return the stored rows."""
        return publication.replace_partitions(
            self._table(step, name), df, "export_id", self._partitions
        )

    def require(self, *steps: int) -> None:
        """Raise `MissingStepError` unless every export has up-to-date outputs for all of `steps`."""
        missing_steps = self._progress().select(
            "export_id", array_except(lit(list(steps)), "done").alias("steps")
        )
        if missing_by_export := dict(
            map(
                tuple,
                missing_steps.where("size(steps) > 0").take(_MAX_EXPORTS_IN_ERROR),
            )
        ):
            raise MissingStepError(
                f"Some exports lack current outputs of earlier steps, such as {missing_by_export}"
            )

    @contextmanager
    def saving(self, step: int, run_id: str) -> Iterator[Publication]:
        """Check a step's dependencies, then publish the block's writes together with the step's completion status."""
        if STEP_DEPENDENCIES[step]:
            self.require(*STEP_DEPENDENCIES[step])
        invalidated_steps = [
            step,
            *(
                downstream
                for downstream, dependencies in STEP_DEPENDENCIES.items()
                if step in dependencies
            ),
        ]
        completed_steps = array_append(
            array_except("done", lit(invalidated_steps)), step
        )
        with self.warehouse.publish(run_id) as publication:
            yield publication
            progress = self._progress().withColumn("done", completed_steps)
            if (
                existing_progress := self.warehouse.find(self._progress_table)
            ) is not None:
                progress = progress.unionByName(
                    existing_progress.join(self.exports, "export_id", "left_anti")
                )
            publication.replace(self._progress_table, progress)

    @cached_property
    def _partitions(self) -> frozenset[str]:
        return partition_names(self.exports, "export_id")

    @property
    def _progress_table(self) -> str:
        return self.survey.table("steps", Sheet("progress"))

    def _table(self, step: int, name: str) -> str:
        return self.survey.table(f"steps/{step}", Sheet(name))

    def _progress(self) -> DataFrame:
        exports = self.exports.select("export_id")
        empty_array = array().cast("array<int>")
        if (progress := self.warehouse.find(self._progress_table)) is None:
            return exports.withColumn("done", empty_array)
        return exports.join(progress, "export_id", "left").withColumn(
            "done", coalesce("done", empty_array)
        )
