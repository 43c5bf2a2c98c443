"""Ingestion of JSON Lines extracts into tables, with schema validation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import materialize
from carelens.sources.schemas import Table, default_value
from carelens.sources.stored import StoredTable, get_stored_table

# By default, the JSON reader would parse "2024" as 2024-01-01.
_STRICT_DATE_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}
_STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?\z"

# Accepted JSON types per column type. Doubles accept strings only for NaN and infinity.
_JSON_TYPES = {
    "string": "STRING",
    "date": "STRING",
    "timestamp_ntz": "STRING",
    "boolean": "BOOLEAN",
    "double": "BIGINT|DECIMAL.*|DOUBLE|STRING",
    "array<string>": "ARRAY<(STRING|VOID)>",
}


def _matches_json_type(name: str, dtype: str) -> Column:
    """Return whether a field's JSON value strictly matches ``dtype``, without type coercion."""
    json_type = F.schema_of_variant(
        F.try_variant_get("document", f"$.{name}", "variant")
    )
    matches = json_type.rlike(f"^({_JSON_TYPES[dtype]})$")
    return (
        matches & F.col("given")[name].rlike(_STRICT_TIMESTAMP_PATTERN)
        if dtype == "timestamp_ntz"
        else matches
    )


def parse_lines(lines: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Parse each ``line`` into the table's typed columns, with a rejection ``reason`` if invalid.

    Parsing with the schema yields null for missing fields, explicit nulls and type mismatches.
    A second parse as a string map distinguishes these cases, and a third as a variant gives each
    value's JSON type.
    """
    parsed_df = lines.select(
        "line",
        F.from_json("line", table.ddl, _STRICT_DATE_OPTIONS).alias("typed"),
        F.from_json("line", "map<string, string>").alias("given"),
        F.try_parse_json("line").alias("document"),
    )
    typed, raw = F.col("typed"), F.col("given")
    columns = []
    errors = [F.when(raw.isNull() | F.isnull("document"), "not a JSON object")]
    for field in table.schema:
        name = field.name
        dtype = field.dataType.simpleString()
        value = F.when(F.map_contains_key(raw, name), typed[name])
        columns.append(value.otherwise(default_value(field, load_time)).alias(name))
        if name in table.required:
            errors.append(F.when(raw[name].isNull(), f"{name} is missing"))
        type_mismatch = raw[name].isNotNull() & (
            typed[name].isNull() | ~_matches_json_type(name, dtype)
        )
        errors.append(F.when(type_mismatch, f"{name} is not a {dtype}"))
    return parsed_df.select("line", F.coalesce(*errors).alias("reason"), *columns)


def get_rejects_table(
    spark: SparkSession, output_dir: str, table: Table
) -> StoredTable:
    """Return the table of rejected lines and rejection reasons from the latest load."""
    return StoredTable(
        spark, f"{output_dir}/{table.name}_rejected", "line string, reason string"
    )


def load_extract(
    spark: SparkSession,
    extract_path: str,
    table: Table,
    output_dir: str,
    load_time: datetime,
) -> DataFrame:
    """Overwrite a table with an extract's valid rows and return it, quarantining invalid lines."""
    parsed_df = parse_lines(
        spark.read.text(extract_path).toDF("line"), table, load_time
    )
    is_rejected = F.col("reason").isNotNull()
    parsed_df = materialize(
        parsed_df.withColumn("line", F.when(is_rejected, F.col("line")))
    )
    get_rejects_table(spark, output_dir, table).replace(parsed_df.filter(is_rejected))
    target_table = get_stored_table(spark, output_dir, table)
    target_table.replace(parsed_df.filter(~is_rejected))
    return target_table.read()
