"""Vector search over notes by cosine distance.

Functions that take an ``index_df`` accept the rows of a persisted ``NoteIndex`` or the output of
``embed_notes``, along with the encoder that produced them. Ties are broken by ascending id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.numbers import is_finite
from carelens.functions.vectors import (
    to_sparse_query,
    cosine_distance,
    query_literal,
    squared_norm,
    vector_sum,
)
from carelens.notes.encoders import (
    DEFAULT_ENCODER,
    Encoder,
    encode_query,
    with_embedding,
)
from carelens.notes.index import (
    METADATA_COLUMNS,
    NoteIndex,
    embed_notes,
    with_date_as_text,
)
from carelens.operators.cells import CellIndex
from carelens.operators.joins import Cohort, KeySet, LookupTable, spread_join
from carelens.operators.neighbors import find_nearest_neighbors, limit_duplicate_vectors
from carelens.operators.ranking import first_versions, top_k_per_group
from carelens.session import create_literal_df, materialize
from carelens.sources.records import read_table

DEFAULT_TOP_K = 5
RANKING_COLUMNS = ("distance", "note_id")

EVICTION_QUERY = "eviction hearing over unpaid rent, needs shelter bed"
HOUSING_QUERY = "unstable housing, eviction or homelessness"

# Approximate search probes effort * sqrt(cell count) cells. A short query is far from every
# centroid, so it needs more probes than a patient's summed note embeddings do.
SEARCH_EFFORT, NEIGHBOR_EFFORT = 4.0, 1.0

REQUEST_COLUMNS = ("query_text", "patient_id")


def distance_to(text: str, encoder: Encoder = DEFAULT_ENCODER) -> Column:
    """Return the cosine distance from each indexed note to the query ``text``."""
    return cosine_distance(
        F.col("embedding"), F.col("norm"), encode_query(text, encoder)
    )


def search(
    index_df: DataFrame,
    text: str,
    k: int = DEFAULT_TOP_K,
    patient_id: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Return the ``k`` nearest notes with their metadata, optionally filtered to one patient."""
    if patient_id is not None:
        index_df = index_df.filter(F.col("patient_id") == patient_id)
    hits_df = (
        index_df.withColumn("distance", distance_to(text, encoder))
        .orderBy(*RANKING_COLUMNS)
        .limit(k)
    )
    return with_date_as_text(hits_df).select(
        F.row_number().over(Window.orderBy(*RANKING_COLUMNS)).alias("rank"),
        "note_id",
        "note_text",
        F.struct(*METADATA_COLUMNS).alias("metadata"),
        "distance",
    )


def search_each_patient(
    index_df: DataFrame,
    text: str,
    k: int = DEFAULT_TOP_K,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Return each patient's ``k`` nearest notes as index rows with ``distance`` and ``rank``."""
    distances_df = index_df.withColumn("distance", distance_to(text, encoder))
    return top_k_per_group(distances_df, ["patient_id"], RANKING_COLUMNS, k)


def search_many(
    index_df: DataFrame,
    texts_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    effort: float | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Return the ``k`` nearest notes per distinct ``query_text``; approximate if ``effort`` is set."""
    queries_df = _embed_queries(texts_df, encoder)
    items_df = index_df.select("note_id", "patient_id", "embedding").toDF(
        "item_id", "patient_id", "vector"
    )
    if effort is None:
        hits_df = find_nearest_neighbors(queries_df, items_df, k)
    else:
        hits_df = CellIndex.build(items_df).search(queries_df, k, effort)
    hits_df = hits_df.withColumnsRenamed(
        {"query_id": "query_text", "item_id": "note_id"}
    )
    return hits_df.select("query_text", "rank", "note_id", "patient_id", "distance")


def search_patient_notes(
    index_df: DataFrame,
    requests_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Return the patient's ``k`` nearest notes for each distinct ``(patient_id, query_text)``."""
    request_keys = ["patient_id", "query_text"]
    request_lookup = LookupTable(
        requests_df.select(request_keys).dropna().distinct(), "patient_id"
    )
    vectors_df = _embed_queries(request_lookup.table, encoder)
    queries_df = vectors_df.select("query_id", to_sparse_query(F.col("vector"))).toDF(
        "query_text", "query"
    )
    pairs_df = request_lookup.join(
        index_df.select("note_id", "patient_id", "embedding", "norm")
    )
    pairs_df = LookupTable(queries_df, "query_text", row_weight=encoder.dimension).join(
        pairs_df
    )
    distance = cosine_distance(F.col("embedding"), F.col("norm"), F.col("query"))
    distances_df = pairs_df.select(*request_keys, "note_id", distance.alias("distance"))
    hits_df = top_k_per_group(distances_df, request_keys, RANKING_COLUMNS, k)
    return hits_df.select(*request_keys, "rank", "note_id", "distance")


def run_search_requests(
    index: NoteIndex,
    requests_df: DataFrame,
    k: int = DEFAULT_TOP_K,
    effort: float | None = None,
) -> DataFrame:
    """Run search requests against a persisted index and return hits with text and metadata.

    Each request has a ``query_text`` and optional ``patient_id`` and ``n_results``, which default
    to all patients and ``k`` when null or absent. Requests are deduplicated, keeping the largest
    limit. If ``effort`` is set, searches without a patient filter probe only the nearest cells.
    """
    empty_df = create_literal_df(
        requests_df.sparkSession, [], "patient_id string, n_results int"
    )
    requests_df = requests_df.unionByName(empty_df, allowMissingColumns=True).dropna(
        subset="query_text"
    )
    result_limit = F.max(F.coalesce("n_results", F.lit(k))).alias("wanted")
    requests_df = materialize(requests_df.groupBy(*REQUEST_COLUMNS).agg(result_limit))
    max_k_by_scope = dict(
        requests_df.groupBy(F.isnull("patient_id")).max("wanted").collect()
    )

    hits_schema = "query_text string, patient_id string, rank int, note_id string, distance double"
    hits_df = create_literal_df(requests_df.sparkSession, [], hits_schema)
    if patient_k := max_k_by_scope.get(False):
        hits_df = hits_df.unionByName(
            search_patient_notes(index.read(), requests_df, patient_k, index.encoder)
        )
    if global_k := max_k_by_scope.get(True):
        queries_df = _embed_queries(
            requests_df.filter(F.isnull("patient_id")), index.encoder
        )
        if effort is None:
            global_hits_df = find_nearest_neighbors(
                queries_df, index.vectors(), global_k
            )
        else:
            global_hits_df = index.cells().search(queries_df, global_k, effort)
        global_hits_df = global_hits_df.withColumnsRenamed(
            {"query_id": "query_text", "item_id": "note_id"}
        )
        hits_df = hits_df.unionByName(global_hits_df, allowMissingColumns=True)

    # Fetch note text only for the hits, so the search itself never reads that column.
    limits_df = requests_df.select(
        F.struct(*REQUEST_COLUMNS).alias("request"), "wanted"
    )
    hits_df = hits_df.join(limits_df, F.struct(*REQUEST_COLUMNS) == F.col("request"))
    hits_df = materialize(hits_df.filter(F.col("rank") <= F.col("wanted")))
    notes_df = with_date_as_text(
        index.table.matching(KeySet(hits_df.select("note_id").distinct()))
    )
    notes_df = notes_df.select(
        "note_id", "note_text", F.struct(*METADATA_COLUMNS).alias("metadata")
    )
    return spread_join(
        hits_df, notes_df, "note_id", "inner", salt=REQUEST_COLUMNS
    ).select(
        "query_text",
        F.col("patient_id").alias("filter_patient_id"),
        *("rank", "note_id", "note_text", "metadata", "distance"),
    )


def find_similar_patients(
    index_df: DataFrame, k: int = DEFAULT_TOP_K, effort: float = NEIGHBOR_EFFORT
) -> DataFrame:
    """Find each patient's ``k`` approximate nearest neighbors among the other patients.

    Patients are compared by the cosine distance between their summed note embeddings.
    """
    sums_df = materialize(
        index_df.groupBy("patient_id").agg(vector_sum(F.col("embedding")).alias("sum"))
    )
    nonzero_df = sums_df.filter((F.array_min("sum") != 0) | (F.array_max("sum") != 0))
    queries_df = nonzero_df.toDF("query_id", "vector")
    items_df = limit_duplicate_vectors(nonzero_df.toDF("item_id", "vector"), k + 1)
    hits_df = CellIndex.build(items_df).search(queries_df, k + 1, effort)
    neighbors_df = hits_df.filter(F.col("item_id") != F.col("query_id"))
    return top_k_per_group(
        neighbors_df, ["query_id"], ["distance", "item_id"], k
    ).select(
        F.col("query_id").alias("patient_id"),
        "rank",
        F.col("item_id").alias("similar_patient_id"),
        "distance",
    )


def _embed_queries(texts_df: DataFrame, encoder: Encoder) -> DataFrame:
    embedded_df = with_embedding(
        texts_df.select("query_text").dropna().distinct(), "query_text", encoder
    )
    return embedded_df.select("query_text", "embedding").toDF("query_id", "vector")


def _build_index_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return embed_notes(read_table(spark, folder, "clinical_notes"))


def _read_diagnosis_queries(spark: SparkSession, folder: str) -> DataFrame:
    diagnoses_df = read_table(spark, folder, "diagnoses")
    return diagnoses_df.select(F.col("diagnosis_description").alias("query_text"))


def note_search(
    spark: SparkSession,
    folder: str,
    text: str = EVICTION_QUERY,
    k: int = DEFAULT_TOP_K,
    patient_id: str | None = None,
) -> DataFrame:
    """Return the notes nearest to a query, with their text and metadata."""
    return search(_build_index_from_folder(spark, folder), text, k, patient_id)


def stored_note_search(
    spark: SparkSession,
    folder: str,
    text: str | DataFrame,
    k: int = DEFAULT_TOP_K,
    patient_id: str | None = None,
    effort: float | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Search the index persisted in ``folder`` without re-embedding any notes.

    ``text`` is a single query or a DataFrame of requests (see ``run_search_requests``). An encoder
    that does not match the index raises ``ValueError``. A missing index returns no hits.
    """
    if isinstance(text, str):
        text = create_literal_df(
            spark, [(text, patient_id)], "query_text string, patient_id string"
        )
    elif patient_id is not None:
        text = text.withColumn("patient_id", F.lit(patient_id))
    return run_search_requests(NoteIndex(spark, folder, encoder), text, k, effort)


def note_search_per_patient(
    spark: SparkSession, folder: str, text: str = HOUSING_QUERY, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each patient's ``k`` nearest notes to a query."""
    hits_df = search_each_patient(_build_index_from_folder(spark, folder), text, k)
    return hits_df.select(
        "patient_id", "rank", "note_id", "note_type", "note_date", "distance"
    )


def note_search_batch(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Find the exact nearest notes for each diagnosis description."""
    return search_many(
        _build_index_from_folder(spark, folder),
        _read_diagnosis_queries(spark, folder),
        k,
    )


def note_search_approx(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_TOP_K,
    effort: float = SEARCH_EFFORT,
) -> DataFrame:
    """Find approximate nearest notes for each diagnosis description, avoiding a brute-force scan."""
    hits_df = search_many(
        _build_index_from_folder(spark, folder),
        _read_diagnosis_queries(spark, folder),
        k,
        effort,
    )
    return hits_df.drop("patient_id")


def flag_evidence_search(
    spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the patient's best-matching notes for each active social flag, for staff to verify."""
    flags_df = read_table(spark, folder, "social_flags").filter("is_active")
    requests_df = flags_df.withColumnRenamed("flag_type", "query_text")
    # Deduplicate before filtering by patient, since an addendum may have a different patient_id.
    deduplicated_df = first_versions(
        read_table(spark, folder, "clinical_notes"), "note_id"
    )
    notes_df = materialize(
        Cohort(spark, flags_df).restrict(
            deduplicated_df["note_id", "patient_id", "note_text"]
        )
    )
    hits_df = search_patient_notes(
        with_embedding(notes_df, "note_text"), requests_df, k
    )
    return hits_df.withColumnRenamed("query_text", "flag_type")


def similar_patients_approx(
    spark: SparkSession,
    folder: str,
    k: int = DEFAULT_TOP_K,
    effort: float = NEIGHBOR_EFFORT,
) -> DataFrame:
    """Find similar patients for each patient by approximate search over note embeddings."""
    return find_similar_patients(_build_index_from_folder(spark, folder), k, effort)


def supplied_vector_search(
    spark: SparkSession,
    folder: str,
    query: Sequence[float] | None = None,
    k: int = DEFAULT_TOP_K,
    dimension: int = 64,
) -> DataFrame:
    """Return the ``k`` nearest precomputed vectors per label from a folder's ``embeddings`` table.

    Vectors with the wrong dimension or with null or non-finite values are excluded. ``query``
    defaults to the valid vector with the smallest id.
    """
    schema = "vec_id bigint, embedding array<float>, label int"
    vectors_df = spark.read.schema(schema).parquet(f"{folder}/embeddings.parquet")
    vector = F.col("embedding")
    valid_df = vectors_df.filter(
        (F.size(vector) == dimension) & F.forall(vector, is_finite)
    )
    if query is None:
        first_row = valid_df.orderBy("vec_id").first()
        query = first_row.embedding if first_row else [0.0] * dimension
    if len(query) != dimension:
        raise ValueError(f"the query has {len(query)} values, not {dimension}")
    distance = cosine_distance(
        vector, F.sqrt(squared_norm(vector)), query_literal(query)
    )
    distances_df = valid_df.select("label", "vec_id", distance.alias("distance"))
    hits_df = top_k_per_group(distances_df, ["label"], ["distance", "vec_id"], k)
    return hits_df.select("label", "rank", "vec_id", "distance")
