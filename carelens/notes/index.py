"""Load clinical notes and persist their embeddings in a vector index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.dates import format_timestamp
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder, with_embedding
from carelens.operators.cells import CellIndex
from carelens.operators.joins import KeySet
from carelens.operators.ordered import with_global_rank
from carelens.operators.ranking import first_versions
from carelens.session import new_scratch_path
from carelens.sources.records import read_table
from carelens.sources.schemas import NOTES
from carelens.sources.stored import StoredTable

INDEX_TABLE = "note_index"
METADATA_COLUMNS = (
    "patient_id",
    "encounter_id",
    "note_date",
    "note_type",
    "author_role",
)
NOTE_COLUMNS = ("note_id", *METADATA_COLUMNS, "note_text")


def embed_notes(notes: DataFrame, encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Embed the first version of each note, returning index rows without persisting them."""
    return with_embedding(first_versions(notes, "note_id"), "note_text", encoder)


def with_date_as_text(index_df: DataFrame) -> DataFrame:
    """Format ``note_date`` as the string used in search results and prompts."""
    return index_df.withColumn("note_date", format_timestamp(F.col("note_date")))


def open_index_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the index's backing table under ``output`` without validating its encoder."""
    schema = f"{NOTES.ddl}, embedding array<float>, norm double, encoder string"
    return StoredTable(spark, f"{output}/{INDEX_TABLE}", schema, ["note_id"], "note_id")


class NoteIndex:
    """Persistent index of note embeddings, text and metadata, built with a single encoder."""

    def __init__(
        self, spark: SparkSession, output: str, encoder: Encoder = DEFAULT_ENCODER
    ):
        """Open the index under an output folder; it is empty until notes are added."""
        self.encoder = encoder
        self.table = open_index_table(spark, output)
        self._cells_folder = f"{output}/note_cells"
        self._signature = f"{encoder.name}/{encoder.dimension}"
        first_row = self.read().select("encoder").first()
        if first_row and first_row.encoder != self._signature:
            raise ValueError(
                f"the index holds {first_row.encoder} vectors, not {self._signature}"
            )

    def read(self) -> DataFrame:
        """Return one row per indexed note."""
        return self.table.read()

    def vectors(self) -> DataFrame:
        """Return the indexed notes as ``(item_id, vector)`` rows for nearest-neighbor search."""
        return self.read().select("note_id", "embedding").toDF("item_id", "vector")

    def cells(self) -> CellIndex:
        """Return the cell index for approximate search, rebuilding and saving it if stale."""
        spark = self.table.spark
        folder = self._cells_folder
        version = self.table.version()
        items_table = StoredTable(
            spark,
            f"{folder}/items",
            "item_id string, vector array<float>, _cell long",
            (),
            "_cell",
        )
        centroids_table = StoredTable(
            spark, f"{folder}/centroids", "_cell long, vector array<double>"
        )
        if not centroids_table.has(version):
            cell_index = CellIndex.build(self.vectors())
            items_table.replace(cell_index.items.repartitionByRange("_cell"), version)
            centroids_table.replace(cell_index.centroids, version)
        return CellIndex(items_table.read(), centroids_table.read())

    def embedded(self, notes: DataFrame) -> DataFrame:
        """Embed notes and return them in the index table's schema."""
        embedded_df = with_embedding(
            notes.select(NOTES.columns), "note_text", self.encoder
        )
        return embedded_df.withColumn("encoder", F.lit(self._signature))

    def add(self, notes: DataFrame, label: str | None = None) -> None:
        """Embed and append notes with new ids. Updates to already indexed notes are ignored."""
        if self.table.exists():
            # Anti-join on ids first so a small incremental load does not shuffle stored note text.
            ids_df = notes.select("note_id").distinct()
            new_keys = KeySet(ids_df.join(self.read(), "note_id", "left_anti"))
            new_notes_df = first_versions(new_keys.restrict(notes), "note_id")
        else:
            new_notes_df = first_versions(notes, "note_id")
        self.table.append(self.embedded(new_notes_df), label)


def rank_notes_by_recency(notes: DataFrame) -> DataFrame:
    """Rank all notes by descending date, nulls first. Ties on date and id share a ``position``."""
    order_by = {"note_date": F.desc_nulls_first, "note_id": F.asc}
    return with_global_rank(notes.select(*NOTE_COLUMNS), order_by, "position").select(
        "position", *NOTE_COLUMNS
    )


def notes_load(
    spark: SparkSession, folder: str, patient_id: str | None = None
) -> DataFrame:
    """Load notes newest first, filtered by ``patient_id`` unless it is ``None``."""
    notes = read_table(spark, folder, NOTES.name)
    if patient_id is not None:
        notes = notes.filter(F.col("patient_id") == patient_id)
    return rank_notes_by_recency(notes)


def note_index_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Add the notes in ``folder`` to the index under ``output`` and return the updated index."""
    index = NoteIndex(spark, output or new_scratch_path(spark), encoder)
    index.add(read_table(spark, folder, NOTES.name))
    index_df = with_date_as_text(index.read())
    return index_df.select("note_id", "embedding", "note_text", *METADATA_COLUMNS)
