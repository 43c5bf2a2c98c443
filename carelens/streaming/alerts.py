"""Streaming alerts for emergency patients with a recent housing flag.

A stream-stream join would pair each of a patient's admissions with each of their flags. Instead,
both feeds are deduplicated and flags are joined to admission days, so a flag matches at most
91 rows regardless of how many admissions the patient has.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.dates import to_day
from carelens.operators.joins import KeySet, spread_join
from carelens.plans.rules import HOMELESSNESS, HOUSING_UNSTABLE, is_emergency
from carelens.session import materialize, new_scratch_path
from carelens.sources.schemas import ENCOUNTERS, SOCIAL_FLAGS
from carelens.sources.stored import StoredTable
from carelens.streaming.feeds import Pace, process_changes, read_feed

ALERT_DAYS = 90
MAX_EVENT_WRITES = 64
ADMISSION_KEY = ["encounter_id", "patient_id", "admit_date"]
ALERT_SCHEMA = (
    "encounter_id string, patient_id string, admit_date timestamp_ntz, matched_flags bigint, "
    "latest_flag_date date"
)


def alert_events(encounters: DataFrame, flags: DataFrame) -> DataFrame:
    """Union emergency admissions and active housing flags, dropping events with a null date."""
    admissions = encounters.filter(is_emergency()).select(
        *ADMISSION_KEY, to_day("admit_date").alias("day")
    )
    is_active_housing = F.col("is_active") & F.col("flag_type").isin(
        HOMELESSNESS, HOUSING_UNSTABLE
    )
    housing_flags = flags.filter(is_active_housing).select(
        "flag_id", "patient_id", F.col("flag_date").alias("day")
    )
    return admissions.unionByName(housing_flags, allowMissingColumns=True).dropna(
        subset="day"
    )


def _period_index(day: Column) -> Column:
    return F.floor(F.unix_date(day) / (ALERT_DAYS + 1))


def _explode_by_period(events: DataFrame) -> DataFrame:
    """Explode each event into one row per patient period it can alert in (at most two)."""
    lookahead_days = F.when(F.col("flag_id").isNull(), 0).otherwise(ALERT_DAYS)
    indices = F.sequence(
        _period_index(F.col("day")), _period_index(F.date_add("day", lookahead_days))
    )
    period = F.struct("patient_id", "number").alias("period")
    return events.withColumn("number", F.explode(indices)).select(
        *events.columns, period
    )


def _get_event_days_for_periods(periods: DataFrame) -> KeySet:
    """Return the event days that can affect alerts in ``periods``, so reads can skip the rest."""
    start_day = (F.col("number") * (ALERT_DAYS + 1)).cast("int")
    days = F.sequence(
        *(
            F.date_from_unix_date(start_day + offset)
            for offset in (-ALERT_DAYS, ALERT_DAYS)
        )
    )
    period_indices = periods.select("period.number").distinct()
    return KeySet(period_indices.select(F.explode(days).alias("day")).distinct())


def _find_alerts(events: DataFrame) -> DataFrame:
    """Return admissions with a recent housing flag, given events exploded by period."""
    is_flag = F.col("flag_id").isNotNull()
    patient_day = F.struct("period", "day")
    admissions = (
        events.filter(~is_flag).select(*ADMISSION_KEY, "period", "day").distinct()
    )
    flags = events.filter(is_flag).select(
        "flag_id", "period", F.col("day").alias("raised")
    )
    admission_days = admissions.select("period", "day").distinct()
    flagged_days = (
        spread_join(flags, admission_days, "period", "inner", salt=["flag_id"])
        .filter(F.datediff("day", "raised").between(0, ALERT_DAYS))
        .groupBy(patient_day.alias("patient_day"))
        .agg(
            F.count_distinct("flag_id").alias("matched_flags"),
            F.max("raised").alias("latest_flag_date"),
        )
    )
    admissions = admissions.withColumn("patient_day", patient_day)
    return spread_join(
        admissions, flagged_days, "patient_day", "inner", salt=ADMISSION_KEY
    )


def stream_flagged_emergency_alerts(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert one alert per flagged admission, regardless of arrival order, and return the table."""
    output = output or new_scratch_path(spark)
    event_stream = alert_events(
        read_feed(spark, folder, ENCOUNTERS, pace),
        read_feed(spark, folder, SOCIAL_FLAGS, pace),
    )
    events_table = StoredTable(
        spark, f"{output}/alert_events", event_stream.schema, sorted_by="day"
    )
    alerts_table = StoredTable(
        spark, f"{output}/emergency_alerts", ALERT_SCHEMA, key=ADMISSION_KEY
    )

    def process_batch(batch_df):
        # Matching ignores duplicates, so appending a replayed batch is safe.
        events_table.append(batch_df.distinct())
        events_table.compact(MAX_EVENT_WRITES)
        affected_periods = KeySet(
            _explode_by_period(batch_df).select("period").distinct()
        )
        candidate_events = events_table.matching(
            _get_event_days_for_periods(affected_periods.ids)
        )
        alerts_table.upsert(
            _find_alerts(
                materialize(
                    affected_periods.restrict(_explode_by_period(candidate_events))
                )
            )
        )

    return process_changes(event_stream, process_batch, alerts_table, pace)
