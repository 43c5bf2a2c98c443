"""Visit sequence analysis: episodes, history at admission, post-discharge returns and pathways.

Each analysis orders a patient's visits by time, and the data can be heavily skewed by patient.
Instead of windowing over a patient's raw encounters, they use ``with_running_aggregates`` or
pre-aggregate to one row per patient and calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.dates import to_day
from carelens.functions.numbers import indicator
from carelens.operators.joins import spread_join
from carelens.operators.ordered import (
    running_max,
    running_min,
    with_running_aggregates,
    total,
)
from carelens.operators.ranking import latest_versions
from carelens.plans.features import VISIT_COUNT_COLUMNS, visit_type_conditions
from carelens.plans.labels import HORIZON_DAYS
from carelens.plans.lookback import WINDOW_MONTHS
from carelens.plans.rules import is_emergency, is_listed
from carelens.session import materialize
from carelens.sources.records import Records, open_records
from carelens.sources.schemas import FACILITY_RULES

RETURN_DAYS = 30
PATHWAY_STEPS = 10


def get_current_admissions(records: Records) -> DataFrame:
    """Return the latest version of each encounter, dropping it if it has no admission time."""
    return latest_versions(records["encounters"], "encounter_id").dropna(
        subset="admit_date"
    )


def merge_overlapping_stays(records: Records) -> DataFrame:
    """Merge each patient's overlapping or contiguous encounters into one row per episode."""
    stays = get_current_admissions(records).select(
        "patient_id",
        "encounter_id",
        "admit_date",
        F.greatest("admit_date", "discharge_date").alias("end"),
    )
    is_continuation = F.coalesce(F.col("admit_date") <= F.col("reached"), F.lit(False))
    episode_start = F.when(~is_continuation, F.col("admit_date"))
    running_df = with_running_aggregates(
        stays,
        ["patient_id"],
        ["admit_date", "encounter_id"],
        {"reached": running_max("end")},
        {"last_opening": running_max(episode_start)},
    )
    return (
        running_df.groupBy(
            "patient_id",
            F.coalesce(episode_start, "last_opening").alias("episode_start"),
        )
        .agg(F.max("end").alias("episode_end"), F.count("*").alias("encounters"))
        .withColumn(
            "los_days", F.datediff(to_day("episode_end"), to_day("episode_start"))
        )
    )


def _compute_daily_history(
    admissions: DataFrame, months_by_col: dict[str, int]
) -> DataFrame:
    """Compute counts over prior days and the previous admission day, per patient and admission day.

    A lookback count is the running total before the admission day minus the running total before
    the window's first day, so totals are evaluated at each admission day and each window start.
    """
    daily_counts = admissions.groupBy("patient_id", "day").agg(
        *(F.sum(name).alias(name) for name in months_by_col)
    )
    offsets_df = daily_counts.withColumn(
        "months_back", F.explode(F.lit([0, *WINDOW_MONTHS]))
    )
    is_admit_day = F.col("months_back") == 0
    prior_window = (
        Window.partitionBy("patient_id")
        .orderBy(F.unix_date(F.add_months("day", -F.col("months_back"))))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running_totals = offsets_df.select(
        "patient_id",
        "day",
        "months_back",
        F.max(F.when(is_admit_day, F.col("day"))).over(prior_window).alias("last_day"),
        *(
            F.sum(F.when(is_admit_day, F.col(name))).over(prior_window).alias(name)
            for name in months_by_col
        ),
    )

    def get_at_offset(name, months_back):
        return F.max(F.when(F.col("months_back") == months_back, F.col(name)))

    def count_in_window(name):
        return F.zeroifnull(get_at_offset(name, 0)) - F.zeroifnull(
            get_at_offset(name, months_by_col[name])
        )

    return running_totals.groupBy("patient_id", "day").agg(
        get_at_offset("last_day", 0).alias("last_day"),
        *(count_in_window(name).alias(f"{name}_before") for name in months_by_col),
    )


def compute_history_at_admission(records: Records) -> DataFrame:
    """Compute utilization features per encounter from the patient's strictly earlier encounters."""
    windows = {f"encounters_{months}mo": months for months in WINDOW_MONTHS}
    visit_types = visit_type_conditions(records)
    admissions = get_current_admissions(records).select(
        "encounter_id",
        "patient_id",
        "admit_date",
        to_day("admit_date").alias("day"),
        *(F.lit(1).alias(name) for name in windows),
        *(indicator(condition).alias(name) for name, condition in visit_types.items()),
    )
    admissions = materialize(
        admissions.withColumn("patient_day", F.struct("patient_id", "day"))
    )
    daily_history = _compute_daily_history(
        admissions, windows | dict.fromkeys(visit_types, 12)
    )
    daily_history = daily_history.withColumn(
        "patient_day", F.struct("patient_id", "day")
    )

    # Encounters tied on admission time all use the running totals of the first tied row.
    is_first = ~F.col("admit_date").eqNullSafe(F.col("previous"))
    first_totals = {
        name: F.when(is_first, F.col(f"{name}_rows")) for name in VISIT_COUNT_COLUMNS
    }
    intraday_totals = with_running_aggregates(
        admissions,
        ["patient_id", "day"],
        ["admit_date", "encounter_id"],
        {
            "previous": running_max("admit_date"),
            **{f"{n}_rows": total(n) for n in VISIT_COUNT_COLUMNS},
        },
        {f"{name}_first": running_max(value) for name, value in first_totals.items()},
    )

    def count_prior_same_day(name):
        return F.coalesce(first_totals[name], f"{name}_first")

    has_prior_same_day = count_prior_same_day(next(iter(windows))) > 0
    recency = F.when(has_prior_same_day, 0).otherwise(F.datediff("day", "last_day"))
    history = daily_history.drop("patient_id", "day")
    joined_df = spread_join(
        intraday_totals,
        history,
        "patient_day",
        "inner",
        salt=["encounter_id"],
        like=admissions,
    )
    return joined_df.select(
        "encounter_id",
        "patient_id",
        "admit_date",
        *(
            (F.col(f"{name}_before") + count_prior_same_day(name)).alias(name)
            for name in VISIT_COUNT_COLUMNS
        ),
        recency.alias("days_since_last_encounter"),
    )


def count_returns_after_discharge(records: Records) -> DataFrame:
    """Count emergency discharges, and those with each follow-up type, per facility and disposition.

    Discharges and follow-ups are combined into one event timeline. Scanning it in reverse
    chronological order finds each discharge's next follow-up without a self-join.
    """
    visits = get_current_admissions(records).withColumn(
        "listed", is_listed(records, FACILITY_RULES)
    )
    is_ed_discharge = is_emergency() & (F.col("discharge_date") >= F.col("admit_date"))
    is_follow_up = is_emergency() | F.col("listed")
    is_discharge = F.col("leaving")
    is_admission = ~F.col("leaving")
    events = (
        visits.withColumn("leaving", F.explode(F.lit([True, False])))
        .filter(F.when(is_discharge, is_ed_discharge).otherwise(is_follow_up))
        .select(
            "patient_id",
            "encounter_id",
            "leaving",
            F.when(is_discharge, F.col("discharge_date"))
            .otherwise(F.col("admit_date"))
            .alias("at"),
            F.when(
                is_discharge, F.struct("facility_name", "discharge_disposition")
            ).alias("group"),
            F.when(is_admission & is_emergency(), F.col("admit_date")).alias(
                "emergency_at"
            ),
            F.when(is_admission & F.col("listed"), F.col("admit_date")).alias(
                "outcome_at"
            ),
        )
    )
    events_with_follow_ups = with_running_aggregates(
        events,
        ["patient_id"],
        [F.desc("at"), F.desc("leaving"), "encounter_id"],
        {
            "next_emergency": running_min("emergency_at"),
            "next_outcome": running_min("outcome_at"),
        },
    )

    def count_within_days(follow_up_col, days):
        return F.count_if(
            F.col(follow_up_col) <= F.col("at") + F.make_dt_interval(F.lit(days))
        )

    return (
        events_with_follow_ups.filter(is_discharge)
        .groupBy("group.facility_name", "group.discharge_disposition")
        .agg(
            F.count("*").alias("discharges"),
            count_within_days("next_emergency", RETURN_DAYS).alias("returned_30d"),
            count_within_days("next_outcome", HORIZON_DAYS).alias(
                "homeless_facility_90d"
            ),
        )
    )


def compute_pathway_probabilities(
    records: Records, steps: int = PATHWAY_STEPS
) -> DataFrame:
    """Compute the probability of reaching a homeless facility within one and ``steps`` visits.

    Returns one row per care setting (facility and service line). Consecutive visits define a
    Markov chain over the settings, with listed facilities as absorbing states.
    """
    order_cols = ["admit_date", "encounter_id"]
    visits = (
        get_current_admissions(records)
        .dropna(subset=["facility_name", "service_line"])
        .withColumn("is_listed", is_listed(records, FACILITY_RULES))
        .withColumn("target", F.struct("facility_name", "service_line", "is_listed"))
        .select("patient_id", *order_cols, "target")
    )
    previous = running_max(F.struct(*order_cols, "target"))
    visit_pairs = with_running_aggregates(
        visits, ["patient_id"], order_cols, {"previous": previous}
    )
    # A first visit is a transition with a null source, so every setting appears as a target.
    transitions = materialize(
        visit_pairs.groupBy(F.col("previous.target").alias("source"), "target").count()
    )

    absorbing_prob = F.when(F.col("target.is_listed"), 1.0)

    def propagate_backward(df, target_prob):
        weighted = F.col("count") * F.coalesce(absorbing_prob, target_prob, F.lit(0.0))
        return df.groupBy(F.col("source").alias("target")).agg(
            F.sum("count").alias("transitions"),
            (F.sum(weighted) / F.sum("count")).alias("chance"),
        )

    one_step_probs = n_step_probs = propagate_backward(transitions, F.lit(0.0))
    for _ in range(steps - 1):
        n_step_probs = propagate_backward(
            transitions.join(n_step_probs, "target", "left"), F.col("chance")
        )

    return (
        transitions.select("target")
        .distinct()
        .join(
            one_step_probs.withColumnRenamed("chance", "first_chance"), "target", "left"
        )
        .join(n_step_probs.drop("transitions"), "target", "left")
        .select(
            "target.*",
            F.zeroifnull("transitions").alias("transitions"),
            F.coalesce(absorbing_prob, "first_chance", F.lit(0.0)).alias("reach_1"),
            F.coalesce(absorbing_prob, "chance", F.lit(0.0)).alias(f"reach_{steps}"),
        )
    )


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return continuous care episodes, so transfers and overlapping stays count as one visit."""
    return merge_overlapping_stays(open_records(spark, folder))


def encounter_lookback_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return utilization features as of each admission, for scoring patients on arrival."""
    return compute_history_at_admission(open_records(spark, folder))


def emergency_discharge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report 30-day returns and 90-day homeless facility visits after emergency discharges."""
    return count_returns_after_discharge(open_records(spark, folder))


def care_pathway_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Report each care setting's probability of leading to a homeless facility within 10 visits."""
    return compute_pathway_probabilities(open_records(spark, folder))
