"""Select submissions for supervisor review using stratified sampling and rejection risk scores."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    hour,
    isnull,
    lit,
    sha2,
    substring,
    when,
)

from fieldlake.folders import (
    materialize_derived,
    materialize,
    new_scratch_path,
    scratch_folder,
)
from fieldlake.functions.casts import to_number
from fieldlake.functions.text import has_choice, holds, is_answered
from fieldlake.operators.approval import APPROVED, REJECTED
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.ranking import first_per_key, add_running_totals
from fieldlake.plans.fieldwork.timing import (
    MINUTE_MS,
    WORKING_HOURS,
    get_interview_timings,
)
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS

SAMPLING_INTERVAL = 10
_STRATUM_KEY = ("round_name", "enum_id")

# Thresholds for converting duration and GPS precision into binary model features.
DURATION_STEPS_MINUTES = (5, 10, 15, 20, 30, 240)
PRECISION_STEPS_METRES = (10, 30, 100)
CORE_QUESTIONS = ("unique_code", "household_headname", "age_hhead", "settlement_type")


def _draw_stratified_sample(tickets: DataFrame) -> DataFrame:
    hashed_df = tickets.withColumns(
        {"digest": sha2("root_uuid", 256), "tickets": lit(1)}
    )
    ranked_df = add_running_totals(
        hashed_df, _STRATUM_KEY, "digest", substring("digest", 1, 3), ["tickets"]
    )
    return ranked_df.where(
        f"(tickets_so_far - 1) * {SAMPLING_INTERVAL} < tickets_in_group"
    ).selectExpr(
        *tickets.columns,
        "tickets_in_group AS stratum_size",
        "tickets_so_far AS draw_no",
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of each interviewer's submissions per round, rounded up.

    Selects the submissions with the lowest SHA-256 hash of their root id, so the sample is reproducible and
    independent of the answers. Hashes are uniform, so their prefixes split a large stratum into even buckets.
    """
    landing = Landing.at(spark, data_dir).latest()
    households = landing.rows(
        HOUSEHOLDS, *HOUSEHOLDS.root_columns, "enum_id", context=["round_name"]
    )
    submissions = first_per_key(
        with_root(households).where("root_uuid IS NOT NULL"), ["root_uuid", "export_id"]
    )
    return materialize_derived(
        submissions.fillna({"enum_id": "(blank)"}).select(
            "row_id", *_STRATUM_KEY, "root_uuid"
        ),
        _draw_stratified_sample,
    )


def _build_signal_columns() -> list[Column]:
    """Build the boolean interview features. None uses the validation status, which would leak the label."""
    return [
        *(
            col("duration_ms") < minutes * MINUTE_MS
            for minutes in DURATION_STEPS_MINUTES
        ),
        isnull("duration_ms"),
        ~hour("start_local").between(*WORKING_HOURS),
        *(col("metres") > metres for metres in PRECISION_STEPS_METRES),
        isnull("metres"),
        has_choice("signed_consent", "yes"),
        *(~is_answered(name) for name in CORE_QUESTIONS),
    ]


def extract_interview_signals(landing: Landing) -> DataFrame:
    """Return each household's `signals` features and `rejected` label, which is null until a supervisor decides."""
    timings = get_interview_timings(
        landing, HOUSEHOLDS.status, "_gps_precision", "signed_consent", *CORE_QUESTIONS
    )
    status = col(HOUSEHOLDS.status)
    return timings.withColumn("metres", to_number("_gps_precision")).select(
        "row_id",
        "export_id",
        when(status.isin(APPROVED, REJECTED), status == REJECTED).alias("rejected"),
        array(*map(holds, _build_signal_columns())).alias("signals"),
    )


def _build_feature_vector() -> Column:
    return array_to_vector(col("signals").cast("array<double>"))


def train_rejection_model(interviews: DataFrame, model_path: str) -> None:
    """Fit a logistic regression to the labelled rows from `extract_interview_signals` and save it.

    Rows with the same features and label are aggregated into one weighted row, so the households are
    scanned once regardless of the number of iterations. One synthetic all-false row per class keeps
    the fit defined when the training data is empty or contains only one class.
    """
    spark = interviews.sparkSession
    observed_df = (
        interviews.where("rejected IS NOT NULL")
        .groupBy("signals", "rejected")
        .agg(count("*").alias("weight"))
    )
    synthetic_df = spark.range(2, numPartitions=1).selectExpr(
        f"array_repeat(false, {len(_build_signal_columns())}) AS signals",
        "id = 1 AS rejected",
        "1L AS weight",
    )
    with scratch_folder(spark) as scratch_dir:
        weighted_df = materialize(observed_df.unionByName(synthetic_df), scratch_dir)
        train_df = weighted_df.withColumns(
            {
                "features": _build_feature_vector(),
                "label": col("rejected").cast("double"),
            }
        )
        LogisticRegression(
            weightCol="weight", regParam=0.001, maxIter=30, tol=1e-4
        ).fit(train_df).save(model_path)


def score_rejection_risk(interviews: DataFrame, model_path: str) -> DataFrame:
    """Replace `signals` with `risk`, the rejection probability predicted by the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        interviews.withColumn("features", _build_feature_vector())
    )
    return predictions.select(
        *interviews.drop("signals").columns,
        vector_to_array("probability")[1].alias("risk"),
    )


def rejection_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on supervisor decisions from the amr and mortality surveys, then score every coverage submission."""
    landing = Landing.at(spark, data_dir).latest()
    model_path = new_scratch_path(spark, "model")
    train_rejection_model(
        extract_interview_signals(landing.where("survey IN ('amr', 'mortality')")),
        model_path,
    )
    return score_rejection_risk(
        extract_interview_signals(landing.where("survey = 'coverage'")), model_path
    )
