"""A staging folder for step outputs, from which downstream steps read the latest output of each round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fieldlake.operators.ranking import last_per_key
from fieldlake.sinks.warehouse import TableNotFoundError, Warehouse

_PARTITION_COLUMNS = ["round_name", "_save_no", "export_id"]


class StageFolder:
    """An append-only store of a step's outputs, with one partition per output.

    An output contains the rows of one export and belongs to that export's round.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = Warehouse(spark, folder)

    def save(self, df: DataFrame, run_id: str) -> None:
        """Save rows that have `round_name` and `export_id`. Exports saved together count as written in id order."""
        with self._store.publish(run_id) as publication:
            previous_outputs = self._store.find("outputs")
            save_no = (
                1
                if previous_outputs is None
                else 1 + (previous_outputs.agg(F.max("_save_no")).first()[0] or 0)
            )
            versioned_df = df.withColumn("_save_no", lit(save_no))
            saved_df = publication.append(
                "rows",
                versioned_df,
                partition="concat_ws('-', _save_no, export_id, round_name)",
            )
            publication.append(
                "outputs", saved_df.select(*_PARTITION_COLUMNS).distinct()
            )

    def latest(self, rounds: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of each round's latest output. Raises `TableNotFoundError` if a requested round has none."""
        latest_outputs = last_per_key(
            self._store.read("outputs"), ["round_name"], ["_save_no", "export_id"]
        )
        if rounds is not None:
            latest_outputs = latest_outputs.where(col("round_name").isin(list(rounds)))
            saved_rounds = {
                output.round_name for output in latest_outputs.take(len(rounds))
            }
            if missing_rounds := sorted(set(rounds) - saved_rounds):
                raise TableNotFoundError(
                    f"{self._store.root} has no output for {missing_rounds}"
                )
        return self._store.read("rows", partitions=latest_outputs).drop("_save_no")
