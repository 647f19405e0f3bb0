"""Search-load envelopes: JSON texts that carry an array of index entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinspark.sources.scratch import stored

ENVELOPE_SCHEMA = "ingest_data struct<gmeta: array<string>>, _corrupt_record string"


def envelope_entries(envelopes: DataFrame, ord: str = "envelope_no", text: str = "envelope", id_field: str = "subject") -> DataFrame:
    """One row per entry: the envelope's ``ord``, the entry's place in it, its id and itself as JSON text.

    An entry keeps all of its members, null ones too. Envelopes that are
    not valid JSON have no entries; entries without an id have a null one.
    """
    read = F.from_json(F.col(text), ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    whole = envelopes.select(ord, read.alias("_e")).filter(F.col("_e._corrupt_record").isNull())
    entries = whole.select(ord, F.posexplode("_e.ingest_data.gmeta").alias("entry_no", "entry"))
    return entries.select(ord, "entry_no", F.get_json_object("entry", f"$.{id_field}").alias(id_field), "entry")


def unloadable(envelopes: DataFrame, ord: str = "envelope_no", text: str = "envelope", id_field: str = "subject") -> DataFrame:
    """(``ord``, ``entry_no``, ``reason``) of broken envelopes (no ``entry_no``) and of entries without an id."""
    read = F.from_json(F.col(text), ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    broken = envelopes.filter(F.col(text).isNull() | read["_corrupt_record"].isNotNull())
    nameless = envelope_entries(envelopes, ord, text, id_field).filter(F.coalesce(F.col(id_field), F.lit("")) == "")
    return broken.select(ord, F.lit(None).cast("int").alias("entry_no"), F.lit("not valid JSON").alias("reason")).unionByName(
        nameless.select(ord, "entry_no", F.lit(f"no {id_field}").alias("reason"))
    )


def final_documents(
    entries: DataFrame, ord: str = "envelope_no", id_field: str = "subject", index: str = "pathology", doc_type: str = "reports"
) -> DataFrame:
    """The index after all entries are loaded in order: the last entry of each id, whole."""
    named = entries.filter(F.col(id_field) != "")
    last = named.groupBy(id_field).agg(F.max_by("entry", F.struct(ord, "entry_no")).alias("source"))
    return last.select(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"), F.col(id_field).alias("_id"), "source")


def document_fields(documents: DataFrame, id_col: str = "_id", text: str = "source") -> DataFrame:
    """One row per string, number, boolean or null anywhere in JSON documents, whatever their shape.

    ``path`` is the value's JSON Pointer, ``kind`` one of ``string``,
    ``number``, ``boolean`` and ``null``; ``value`` holds strings and
    booleans, ``number`` numbers. Objects and arrays are opened level by
    level, all documents at once. Texts that aren't valid JSON give no row.
    """
    schema = F.schema_of_variant("item")
    kind = (
        F.when(schema.startswith("OBJECT") | schema.startswith("ARRAY"), "container").when(schema == "VOID", "null")
        .when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").otherwise("number")
    )
    level = documents.select(id_col, F.lit("").alias("path"), F.try_parse_json(text).alias("item")).filter("item IS NOT NULL")
    levels = []
    while True:
        level = stored(level.withColumn("kind", kind))
        levels.append(level.filter("kind <> 'container'"))
        containers = level.filter("kind = 'container'")
        if containers.isEmpty():
            break
        members = containers.lateralJoin(documents.sparkSession.tvf.variant_explode(F.col("item").outer()))
        name = F.replace(F.replace(F.col("key"), F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        step = F.concat("path", F.lit("/"), F.coalesce(name, F.col("pos").cast("string")))
        level = members.select(id_col, step.alias("path"), F.col("value").alias("item"))
    fields = levels[0]
    for more in levels[1:]:
        fields = fields.unionByName(more)
    written = F.when(F.col("kind").isin("string", "boolean"), F.try_variant_get("item", "$", "string"))
    number = F.when(F.col("kind") == "number", F.try_variant_get("item", "$", "double"))
    return fields.select(id_col, "path", "kind", written.alias("value"), number.alias("number"))
