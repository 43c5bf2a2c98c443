"""Incrementally maintained per-patient views over feeds of versioned records.

A new version may close a flag or reassign a note to another patient. These jobs store the selected
version of each key and a small aggregate state per patient. Each micro-batch adds its accepted
versions to the state and retracts the rows they supersede. A patient's state is rebuilt from their
stored rows only when a row cannot be retracted.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.numbers import indicator
from carelens.notes.citations import MAX_CITATIONS, SUMMARY_QUERY
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.index import NoteIndex
from carelens.notes.search import distance_to
from carelens.operators.joins import Cohort, KeySet, spread_join
from carelens.operators.ranking import (
    first_versions,
    latest_versions,
    superseding_versions,
    top_k_per_group,
)
from carelens.plans.features import SOCIAL_NEED_FLAGS
from carelens.session import materialize, new_scratch_path
from carelens.sources.schemas import NOTES, SOCIAL_FLAGS
from carelens.sources.stored import StoredTable
from carelens.streaming.feeds import Pace, process_changes, read_feed

# Subtracting a larger severity, or NaN, from a floating-point sum may not restore its prior value.
MAX_RETRACTABLE_SEVERITY = 1000


class IncrementalView(NamedTuple):
    """Operations for incrementally maintaining per-patient state.

    ``changes`` maps each row to a delta that adds it (sign 1) or retracts it (sign -1).
    ``merged`` aggregates states and deltas into one row per patient. ``is_stuck`` is evaluated on
    a row joined to its patient's state and is true if the row cannot be retracted.
    """

    changes: Callable[[DataFrame, int], DataFrame]
    merged: Callable[[DataFrame], DataFrame]
    is_stuck: Column


def _maintain_view(
    stream_df: DataFrame,
    select_updates: Callable[[DataFrame, DataFrame], DataFrame],
    versions_table: StoredTable,
    view: IncrementalView,
    folder: str,
    pace: Pace,
) -> DataFrame:
    """Maintain one row per key in ``versions_table`` and the state of ``view`` in ``folder``."""
    spark, [key] = stream_df.sparkSession, versions_table.key
    schema = view.merged(view.changes(versions_table.read(), 1)).schema
    state_table = StoredTable(
        spark, folder, schema, ["patient_id"], sorted_by="patient_id"
    )

    def retract_superseded(superseded_df, updates_df):
        states = state_table.matching(
            Cohort(spark, updates_df.unionByName(superseded_df))
        )
        joined_df = spread_join(
            superseded_df, states, "patient_id", "inner", salt=[key]
        )
        rebuild_cohort = Cohort(spark, joined_df.filter(view.is_stuck))
        yield rebuild_cohort.exclude(
            states.unionByName(view.changes(superseded_df, -1))
        )
        if rebuild_cohort.size:
            unchanged_df = rebuild_cohort.restrict(versions_table.read()).join(
                updates_df, key, "left_anti"
            )
            yield view.changes(unchanged_df, 1)

    def process_batch(batch_df):
        existing_df = materialize(
            versions_table.matching(KeySet(batch_df.select(key).distinct()))
        )
        updates_df = materialize(select_updates(batch_df, existing_df))
        base_states = retract_superseded(
            existing_df.join(updates_df, key, "left_semi"), updates_df
        )
        states = materialize(
            reduce(DataFrame.unionByName, base_states, view.changes(updates_df, 1))
        )
        versions_table.upsert(updates_df)
        state_table.upsert(view.merged(states), versions_table.version())

    # State writes are labelled with the table version they reflect. Rebuild the state if it is
    # stale, which happens if the job stopped between the two writes or another job added rows.
    if versions_table.exists() and not state_table.has(versions_table.version()):
        state_table.replace(
            view.merged(view.changes(versions_table.read(), 1)),
            versions_table.version(),
        )
    return process_changes(stream_df, process_batch, state_table, pace)


def _compute_flag_deltas(flags: DataFrame, sign: int) -> DataFrame:
    is_active = F.col("is_active")
    severity = F.when(is_active, F.col("severity_score"))
    conditions = {
        "flags": F.lit(True),
        "active_flags": is_active,
        **{
            name: is_active & (F.col("flag_type") == flag_type)
            for name, flag_type in SOCIAL_NEED_FLAGS.items()
        },
        "severities": severity.isNotNull(),
    }
    counts = (
        (indicator(condition) * sign).alias(name)
        for name, condition in conditions.items()
    )
    return flags.select(
        "patient_id", *counts, (F.zeroifnull(severity) * sign).alias("severity")
    )


def _sum_states(states: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in states.columns[1:])
    return states.groupBy("patient_id").agg(*sums)


def _compute_note_deltas(distance: Column, notes: DataFrame, sign: int) -> DataFrame:
    hits = F.when(
        F.lit(sign > 0), F.array(F.struct(distance.alias("distance"), "note_id"))
    )
    return notes.select(
        "patient_id", F.lit(sign).alias("indexed_notes"), hits.alias("hits")
    )


def _merge_nearest_hits(states: DataFrame) -> DataFrame:
    hits = states.select("patient_id", F.explode("hits").alias("hit"))
    top_hits = top_k_per_group(hits, ["patient_id"], ["hit"], MAX_CITATIONS).groupBy(
        "patient_id"
    )
    top_hits = top_hits.agg(F.sort_array(F.collect_list("hit")).alias("hits"))
    return _sum_states(states.drop("hits")).join(
        top_hits.hint("merge"), "patient_id", "left"
    )


def stream_social_flag_state(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track social needs as flags are created, rescored and closed, and return the stored state."""
    output = output or new_scratch_path(spark)
    key = SOCIAL_FLAGS.key
    flags = StoredTable(
        spark, f"{output}/current_flags", SOCIAL_FLAGS.ddl, [key], sorted_by=key
    )
    select_updates = partial(superseding_versions, key=key, choose=latest_versions)
    view = IncrementalView(
        _compute_flag_deltas,
        _sum_states,
        F.abs("severity_score") > MAX_RETRACTABLE_SEVERITY,
    )
    flag_stream = read_feed(spark, folder, SOCIAL_FLAGS, pace)
    states = _maintain_view(
        flag_stream, select_updates, flags, view, f"{output}/social_needs", pace
    )
    return states.filter(F.col("flags") > 0).select(
        "patient_id",
        "active_flags",
        *(indicator(F.col(name) > 0).alias(name) for name in SOCIAL_NEED_FLAGS),
        F.try_divide("severity", "severities").alias("avg_sdoh_severity"),
    )


def stream_note_retrieval(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = Pace(),
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Index incoming notes, update each patient's citations and return the stored state.

    The index keeps a note's earliest version, even if it arrives after an addendum. New notes are
    ranked against the stored top hits. A patient's search is rerun only when a cited note is
    retracted.
    """
    output = output or new_scratch_path(spark)
    index = NoteIndex(spark, output, encoder)

    def select_updates(batch_df, existing_df):
        return index.embedded(
            superseding_versions(batch_df, existing_df, "note_id", first_versions)
        )

    compute_deltas = partial(_compute_note_deltas, distance_to(SUMMARY_QUERY, encoder))
    view = IncrementalView(
        compute_deltas,
        _merge_nearest_hits,
        F.array_contains("hits.note_id", F.col("note_id")),
    )
    note_stream = read_feed(spark, folder, NOTES, pace)
    states = _maintain_view(
        note_stream, select_updates, index.table, view, f"{output}/note_citations", pace
    )
    return states.filter(F.col("indexed_notes") > 0).select(
        "patient_id",
        "indexed_notes",
        F.col("hits.note_id").alias("source_note_ids"),
        F.array_min("hits.distance").alias("best_distance"),
    )
