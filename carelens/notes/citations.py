"""Retrieve the notes that a summary cites and build the summarization prompt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.index import embed_notes, with_date_as_text
from carelens.notes.search import RANKING_COLUMNS, distance_to, search_each_patient
from carelens.operators.ordered import with_running_k_smallest
from carelens.operators.ranking import top_k_per_group
from carelens.plans.rules import is_emergency
from carelens.session import materialize
from carelens.sources.records import read_table

# A summary cites up to this many of the patient's notes, ranked by distance to SUMMARY_QUERY.
MAX_CITATIONS = 10
SUMMARY_QUERY = (
    "Patient history including housing status, social determinants of health, "
    "psychiatric conditions, substance use, emergency visits, and discharge planning"
)
# Topics that a summary should cover.
TOPICS = (
    "housing status and homelessness risk factors",
    "social determinants of health",
    "psychiatric and substance use history",
    "recent emergency department visits",
    "discharge planning and follow-up needs",
)
# Maps each line label in the prompt context to the note field that follows it.
CONTEXT_LINES = {
    "Note Type: ": "note_type",
    "Date: ": "note_date",
    "Content: ": "note_text",
}

PROMPT_PREFIX = (
    "You are briefing a care team. These notes come from one patient's chart.\n\n"
)
PROMPT_SUFFIX = (
    "\n\nWrite a concise, structured summary of this patient's risk factors, with one heading for "
    f"each of: {'; '.join(TOPICS)}. Use only what the notes say, and say so where they are silent."
)


def cited_notes(index_df: DataFrame, encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Return the cited ``notes`` and their ids, nearest first, for each patient in the index."""
    hits_df = with_date_as_text(
        search_each_patient(index_df, SUMMARY_QUERY, MAX_CITATIONS, encoder)
    )
    note = F.struct("rank", "note_id", *CONTEXT_LINES.values())
    return (
        hits_df.groupBy("patient_id")
        .agg(F.sort_array(F.collect_list(note)).alias("notes"))
        .withColumn("source_note_ids", F.col("notes.note_id"))
    )


def format_context(notes: Column) -> Column:
    """Format full notes as labelled blocks separated by blank lines. Null fields are left empty."""

    def format_note(note):
        lines = (
            F.concat_ws("", F.lit(label), note[field])
            for label, field in CONTEXT_LINES.items()
        )
        return F.concat_ws("\n", *lines)

    return F.array_join(F.transform(notes, format_note), "\n\n")


def build_prompt(
    context: Column, prefix: str = PROMPT_PREFIX, suffix: str = PROMPT_SUFFIX
) -> Column:
    """Build an LLM prompt by wrapping ``context`` in a prefix and suffix."""
    return F.concat(F.lit(prefix), context, F.lit(suffix))


def compute_topic_coverage(
    index_df: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Find each patient's nearest note per topic and flag whether their summary cites it."""
    distances_df = materialize(
        index_df.select(
            "patient_id",
            "note_id",
            distance_to(SUMMARY_QUERY, encoder).alias("distance"),
            F.array(*(distance_to(topic, encoder) for topic in TOPICS)).alias(
                "by_topic"
            ),
        )
    )
    citations_df = (
        top_k_per_group(distances_df, ["patient_id"], RANKING_COLUMNS, MAX_CITATIONS)
        .groupBy("patient_id")
        .agg(F.collect_list("note_id").alias("cited"))
    )
    topic_hits = (
        F.struct(
            F.col("by_topic")[i].alias("distance"),
            "note_id",
            F.lit(topic).alias("topic"),
        )
        for i, topic in enumerate(TOPICS)
    )
    nearest_df = distances_df.groupBy("patient_id").agg(
        F.array(*map(F.min, topic_hits)).alias("best")
    )
    is_cited = F.array_contains("cited", F.col("note_id")).alias("is_cited")
    return (
        nearest_df.join(citations_df, "patient_id")
        .select("patient_id", "cited", F.inline("best"))
        .select("patient_id", "topic", "note_id", "distance", is_cited)
    )


def find_admission_citations(
    index_df: DataFrame, encounters: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Select citations for each distinct admission from the patient's strictly earlier notes.

    Notes and admissions are unioned into one timeline with a running top ten, so the cost scales
    with the sum of their row counts rather than the product.
    """
    admissions_df = (
        encounters.select("encounter_id", "patient_id", F.col("admit_date").alias("at"))
        .dropna(subset="at")
        .distinct()
    )
    hit = F.struct(distance_to(SUMMARY_QUERY, encoder).alias("distance"), "note_id")
    notes = index_df.dropna(subset="note_date").select(
        "patient_id", F.col("note_date").alias("at"), hit.alias("hit")
    )
    timeline_df = materialize(
        admissions_df.unionByName(notes, allowMissingColumns=True)
    )
    order_by = ["at", F.asc_nulls_first("hit"), "encounter_id"]
    return (
        with_running_k_smallest(
            timeline_df, ["patient_id"], order_by, "hit", MAX_CITATIONS
        )
        .filter(F.col("hit").isNull())
        .select(
            "encounter_id",
            "patient_id",
            F.col("at").alias("admit_date"),
            F.col("seen").alias("earlier_notes"),
            F.col("smallest.note_id").alias("source_note_ids"),
        )
    )


def summary_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the LLM context and prompt from each patient's cited notes."""
    citations_df = cited_notes(embed_notes(read_table(spark, folder, "clinical_notes")))
    context = format_context(F.col("notes")).alias("context")
    context_df = citations_df.select("patient_id", "source_note_ids", context)
    return context_df.withColumn("prompt", build_prompt(F.col("context")))


def summary_topic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the single summary query retrieves each patient's nearest note per topic."""
    return compute_topic_coverage(
        embed_notes(read_table(spark, folder, "clinical_notes"))
    )


def admission_note_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notes that a summary would have cited as of each emergency admission."""
    index_df = embed_notes(read_table(spark, folder, "clinical_notes"))
    emergencies_df = read_table(spark, folder, "encounters").filter(is_emergency())
    return find_admission_citations(index_df, emergencies_df)
