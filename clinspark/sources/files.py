"""Readers and writers for delimited, JSON, text and framed files.

Writers fail when their folder exists, unless another ``mode`` is asked for.

Readers attach an explicit position column where row order matters, taken at
the scan (file path, byte offset of the split, row within the split), so
order survives any later shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.operators.reports import frame_tab

# Strings the pandas CSV reader treats as missing by default; read as null here too.
PANDAS_NA_VALUES = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def with_position(df: DataFrame, out: str = "ord") -> DataFrame:
    """Add a sortable position: (file path, split start, row id within the read)."""
    return df.withColumn(
        out,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ),
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    infer: bool = False,
    na_values: Sequence[str] | None = tuple(PANDAS_NA_VALUES),
    multiline: bool = True,
    ord: str | None = "ord",
) -> DataFrame:
    """CSV/TSV with a header; all strings unless ``infer``; listed NA strings become null."""
    df = spark.read.csv(path, header=True, sep=sep, escape='"', inferSchema=infer, multiLine=multiline)
    if na_values:
        nas = list(na_values)
        df = df.select(*[F.when(F.col(f"`{c}`").isin(nas), None).otherwise(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`")
                         for c, t in df.dtypes])
    return with_position(df, ord) if ord else df


def write_delimited(df: DataFrame, path: str, sep: str = ",", columns: Sequence[str] | None = None, mode: str = "error") -> None:
    """Delimited text with a header in a fixed column order; nulls as empty fields."""
    out = df.select(*columns) if columns else df
    (out.write.mode(mode).option("header", True).option("sep", sep).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_headed_lines(lines: DataFrame, header: str, path: str, mode: str = "error") -> None:
    """Text ``lines`` (one column, ``value``) with ``header`` as the first line of every part file."""

    def headed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"value": [header]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    lines.mapInArrow(headed, "value string").write.mode(mode).text(path)


def read_json_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """One row per element of the top-level array (or per line) of each ``*.json`` file."""
    reader = spark.read.option("multiLine", True).option("pathGlobFilter", "*.json")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_envelope(
    spark: SparkSession,
    path: str,
    array_path: str = "ingest_data.gmeta",
    id_field: str = "subject",
    multiline: bool = True,
    schema=None,
) -> DataFrame:
    """One row per entry of each envelope's array, keyed by ``id_field``; the entry kept as JSON.

    ``multiline`` reads one (possibly pretty-printed) envelope per file;
    without it every line is an envelope and large files split across
    tasks. A ``schema`` skips the inference pass over the input.
    """
    reader = spark.read.option("multiLine", multiline).option("pathGlobFilter", "*.json")
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.json(path)
    entries = raw.select(F.explode(F.col(array_path)).alias("e"))
    return entries.select(F.col(f"e.{id_field}").cast("string").alias(id_field), F.to_json("e").alias("entry"))


def write_json_records(df: DataFrame, path: str, mode: str = "error") -> None:
    """JSON Lines, one object per row; null fields are omitted."""
    df.write.mode(mode).json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (docref, line_no, text), line numbers from 1 per file."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("docref"), "value")
    return files.select("docref", F.posexplode(F.split("value", "\n", -1)).alias("_i", "text")).select(
        "docref", (F.col("_i") + 1).cast("int").alias("line_no"), "text"
    )


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Framed report files as (file_id, file_name, raw_text), ready for block cutting."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("raw_text"),
    )


def write_framed(parsed_docs: DataFrame, path: str, mode: str = "error") -> None:
    """Framed text files that the block reader accepts unchanged."""
    # Each framed report ends with a line break, which the text writer adds back.
    framed = F.regexp_replace(F.col("framed"), r"\n\z", "")
    frame_tab(parsed_docs).select(framed.alias("value")).write.mode(mode).text(path)


def write_documents(
    df: DataFrame, path: str, name_col: str = "name", text_col: str = "text", mode: str = "error", per_folder: bool = False
) -> None:
    """Write each named document whole.

    By default as keyed Parquet rows (name, text), which scales to any
    number of names; ``per_folder`` gives one folder per name instead, for
    small sets that a person browses.
    """
    out = df.select(name_col, text_col)
    if per_folder:
        out.repartition(name_col).write.mode(mode).partitionBy(name_col).parquet(path)
    else:
        out.write.mode(mode).parquet(path)


def read_manifest_files(spark: SparkSession, manifest: str, root: str, name_col: int = 1) -> DataFrame:
    """Files named in a TSV manifest's second column that contain '.xml', with load status.

    A manifest name is a relative path (``dir/file``). Each file found under
    ``root`` is keyed by every trailing run of its path segments (a path of
    depth d gives d keys), so matching a name to the file whose path ends
    with ``/<name>`` is an equi-join, never a nested-loop comparison. Content
    is read as UTF-8, as UTF-16 where it begins with that byte order mark, and
    otherwise as Latin-1, which gives every byte a character.
    """
    m = spark.read.csv(manifest, sep="\t", header=True)
    names = m.select(F.col(m.columns[name_col]).alias("name")).filter(F.col("name").contains(".xml"))
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    utf8 = F.col("content").cast("string")
    wide = F.hex(F.substring("content", 1, 2)).isin("FEFF", "FFFE")
    decoded = F.when(wide, F.decode("content", "UTF-16")).when(F.is_valid_utf8(utf8), utf8).otherwise(F.decode("content", "ISO-8859-1"))
    files = listing.select("path", decoded.alias("xml"))
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    suffixes = F.transform(
        F.sequence(F.lit(1), n - 1), lambda k: F.array_join(F.slice(parts, n - k + 1, k), "/")
    )
    keys = files.select("path", F.explode(suffixes).alias("name"))
    found = names.join(keys, "name", "left").join(files, "path", "left")
    return found.select("name", "xml", F.when(F.col("xml").isNull(), "missing").otherwise("loaded").alias("status"))
