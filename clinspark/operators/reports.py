"""Framed pathology reports: cut files into blocks, parse headers, validate.

A framed file holds blocks of the form::

    S_O_H
    <tab-separated header names>
    <tab-separated header values>
    E_O_H
    <body lines>
    E_O_R

Each file is one row, so cutting and parsing are per-row expressions
(``split``, ``transform``, ``filter``, ``map_from_entries``) with no shuffle;
a table of many files is spread over tasks by Spark's file splits.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.functions.columns import computed_once, is_calendar_date, trim_unicode
from clinspark.operators.joins import salted_lookup_join
from clinspark.sources.scratch import stored

START, HEADER_END, END = "S_O_H", "E_O_H", "E_O_R"
# Cut right after a line that is exactly E_O_R (the line break is consumed).
_CUT_AFTER_END = r"(?<=(?:^|\n)E_O_R)\n"


def _lf(text: Column) -> Column:
    return F.regexp_replace(text, "\r\n", "\n")


def cut_blocks(files: DataFrame, id_col: str = "file_id", text_col: str = "raw_text") -> DataFrame:
    """One row per non-blank piece of each file, cut after every ``E_O_R`` line.

    Adds ``block_no`` (from 1 per file), ``lines``, ``accepted`` (first
    non-blank line is ``S_O_H``, no other ``S_O_H`` line, last line
    ``E_O_R``) and ``n_start``. ``E_O_R`` inside a longer line is body text.
    """
    pieces = F.filter(F.split(_lf(F.col(text_col)), _CUT_AFTER_END, -1), lambda p: p.rlike(r"\S"))
    piece_lines = F.transform(pieces, lambda p: F.split(p, "\n", -1))
    exploded = files.select(id_col, F.posexplode(piece_lines).alias("_pos", "lines"))
    return judge_blocks(exploded.select(id_col, (F.col("_pos") + 1).cast("int").alias("block_no"), "lines"))


def judge_blocks(blocks: DataFrame) -> DataFrame:
    """Add ``n_start`` and ``accepted`` to blocks of ``lines`` (see ``cut_blocks``)."""
    first_line = F.get(F.filter("lines", lambda x: x.rlike(r"\S")), 0)
    n_start = F.size(F.filter("lines", lambda x: x == START))
    last_line = F.get(F.col("lines"), F.size("lines") - 1)
    accepted = (first_line == START) & (F.col("n_start") == 1) & (last_line == END)
    return blocks.withColumn("n_start", n_start.cast("int")).withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def _normalise_name(c: Column) -> Column:
    return trim_unicode(F.lower(F.replace(c, F.lit(" "), F.lit(""))))


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Accepted blocks with ``headers`` (map), ``surplus``, ``has_header_end`` and ``rtext``.

    Names are lower-cased, lose spaces and are trimmed; values are trimmed.
    A missing value is ''; the last repeated name wins. A block that ends
    before its name or value line has no names or values.
    """
    acc = blocks.filter("accepted")
    s = F.array_position("lines", START)  # 1-based
    n = F.size("lines")
    eoh = F.array_position("lines", HEADER_END)

    def header_cells(k: int, clean) -> Column:
        """Cells of the k-th line after the start marker, unless a marker stands at or before it."""
        ahead = F.slice("lines", (s + 1).cast("int"), k)
        present = (F.size(ahead) == k) & ~F.exists(ahead, lambda x: x.isin(HEADER_END, END))
        return F.when(present, F.transform(F.split(F.get(ahead, k - 1), "\t", -1), clean)).otherwise(F.array().cast("array<string>"))

    located = computed_once(
        acc,
        _names=header_cells(1, _normalise_name),
        _values=header_cells(2, trim_unicode),
        has_header_end=eoh > 0,
        rtext=F.when(eoh > 0, F.array_join(F.slice("lines", (eoh + 1).cast("int"), (n - eoh - 1).cast("int")), "\n"))
        .otherwise(
            F.when(
                n - s - 3 > 0, F.array_join(F.slice("lines", (s + 3).cast("int"), (n - s - 3).cast("int")), "\n")
            ).otherwise(F.lit(""))
        ),
    )
    entries = F.transform(
        "_names", lambda name, i: F.struct(name.alias("name"), F.coalesce(F.get(F.col("_values"), i), F.lit("")).alias("value"))
    )
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice("_names", i + 2, F.greatest(F.size("_names"), F.lit(1))), lambda x: x == e["name"]),
    )
    parsed = computed_once(
        located,
        headers=F.coalesce(F.map_from_entries(last_wins), F.create_map().cast("map<string,string>")),
        surplus=F.coalesce(F.size("_values") > F.size("_names"), F.lit(False)),
    )
    keep = [c for c in blocks.columns if c not in ("lines", "accepted", "n_start")]
    return parsed.select(*keep, "has_header_end", "rtext", "headers", "surplus")


def header(name: str) -> Column:
    """A header's value, or null when the block lacks it."""
    return F.try_element_at(F.col("headers"), F.lit(name))


def has(name: str) -> Column:
    return F.map_contains_key("headers", name)


def date_source() -> Column:
    """Header ``date`` when present, else ``principaldate``."""
    return F.when(has("date"), header("date")).otherwise(header("principaldate"))


def validation_errors() -> Column:
    """Errors in a fixed order; an empty array when the block is valid."""
    src = date_source()
    first = F.substring(src, 1, 8)
    date_ok = src.rlike(r"^[0-9]{8}( .*)?\z") & is_calendar_date(first)
    checks = [
        (~F.col("has_header_end"), "no_header_end"),
        (F.col("surplus"), "surplus_values"),
        (~has("checksum"), "no_checksum"),
        (~has("date") & ~has("principaldate"), "no_date"),
        ((has("date") | has("principaldate")) & ~F.coalesce(date_ok, F.lit(False)), "bad_date"),
        (~has("recordtype"), "no_recordtype"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def with_validation(parsed: DataFrame) -> DataFrame:
    """Add ``errors`` and the defaulted ``subtype`` and ``facility`` ('unk' when absent)."""
    return computed_once(
        parsed,
        errors=validation_errors(),
        subtype=F.when(has("subtype"), header("subtype")).otherwise(F.lit("unk")),
        facility=F.when(has("facility"), header("facility")).otherwise(F.lit("unk")),
    )


def report_date() -> Column:
    """The date that begins the date header, null unless it is a real one."""
    d = F.get(F.split(date_source(), " ", -1), 0)
    return F.when(d.rlike(r"^[0-9]{8}\z") & is_calendar_date(d), F.to_date(d, "yyyyMMdd"))


def report_datetime(parsed: DataFrame) -> DataFrame:
    """ISO ``date`` and ``HH:MM:00`` ``time`` of each report."""
    t = F.get(F.split(date_source(), " ", -1), 1)
    hhmm_ok = F.coalesce(t.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z"), F.lit(False))
    time = (
        F.when(has("time"), header("time"))
        .when(hhmm_ok, F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":00")))
        .otherwise(F.lit("00:00:00"))
    )
    return parsed.select("file_id", "block_no", report_date().alias("date"), time.alias("time"))


def report_documents(parsed: DataFrame) -> DataFrame:
    """Report documents: ids, types, text and validation errors."""
    v = with_validation(parsed)
    return v.select(
        "file_id",
        "block_no",
        header("reportid").alias("report_id"),
        header("patientid").alias("patient_id"),
        F.col("subtype").alias("rsub_type"),
        header("recordtype").alias("rtype"),
        "rtext",
        "errors",
    )


def raise_on_errors(documents: DataFrame) -> DataFrame:
    """Strict mode: fail when any report has errors; otherwise return the input."""
    bad = documents.filter(F.size("errors") > 0).select("file_id", "block_no", "errors").limit(5).collect()
    if bad:
        raise ValueError(f"reports with validation errors, e.g. {[tuple(r) for r in bad]}")
    return documents


def infer_record_type(parsed: DataFrame) -> DataFrame:
    """Letters of the checksum before its first '-', compared with the record type."""
    chk = header("checksum")
    inferred = F.regexp_replace(F.substring_index(chk, "-", 1), r"\P{L}", "")
    return parsed.filter(has("checksum")).select(
        "file_id",
        "block_no",
        chk.alias("checksum"),
        inferred.alias("inferred"),
        F.coalesce(inferred == header("recordtype"), F.lit(False)).alias("matches"),
    )


def scrub_patient_identifier(parsed: DataFrame, name: str = "mainpatientidentifier") -> DataFrame:
    """Cut a three-token identifier to its first token when that token is not all digits."""
    raw = header(name)
    tokens = F.filter(F.split(raw, r"(?U)\s+", -1), lambda x: x != "")
    first = F.get(tokens, 0)
    cut = (F.size(tokens) == 3) & ~first.rlike(r"^[0-9]+\z")
    return parsed.filter(has(name)).select(
        "file_id", "block_no", raw.alias("raw"), F.when(cut, first).otherwise(raw).alias("scrubbed")
    )


def audit_frame_markers(files: DataFrame, id_col: str = "file_id", text_col: str = "raw_text") -> DataFrame:
    """Marker lines that break the S_O_H, E_O_R alternation, per file.

    Worked inside each file's row with array functions: the file is already
    one value, so no window or shuffle is needed.
    """
    lines = F.split(_lf(F.col(text_col)), "\n", -1)
    numbered = F.transform(lines, lambda l, i: F.struct((i + 1).alias("line_no"), l.alias("marker")))
    marked = computed_once(files.select(id_col, text_col), _m=F.filter(numbered, lambda m: m["marker"].isin(START, END)))
    markers = F.col("_m")
    flagged = F.filter(
        F.transform(
            markers,
            lambda m, j: F.struct(
                m["line_no"].alias("line_no"),
                m["marker"].alias("marker"),
                F.when(j == 0, F.lit(None).cast("string")).otherwise(F.get(markers, j - 1)["marker"]).alias("prev"),
            ),
        ),
        lambda m: F.when(m["prev"].isNull(), m["marker"] == END).otherwise(m["marker"] == m["prev"]),
    )
    last = F.get(markers, F.size(markers) - 1)
    tail = F.when(
        last["marker"] == START, F.array(F.struct(last["line_no"].alias("line_no"), F.lit("missing_end").alias("marker")))
    ).otherwise(F.array().cast("array<struct<line_no:int,marker:string>>"))
    found = F.concat(F.transform(flagged, lambda m: F.struct(m["line_no"], m["marker"])), tail)
    return marked.select(id_col, F.inline(found)).select(id_col, F.col("line_no").cast("int"), "marker")


def duplicate_reports(parsed: DataFrame, attribute: str = "checksum") -> DataFrame:
    """Reports whose attribute value is held by two or more reports.

    Counts per value come from an aggregate (combined map-side) joined back
    with salts, so that a very frequent value is nowhere in one task. Texts
    are parsed once: the reports' ids and values are stored first.
    """
    keyed = stored(parsed.filter(has(attribute)).select("file_id", "block_no", header(attribute).alias(attribute)))
    counts = keyed.groupBy(attribute).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    joined = salted_lookup_join(keyed.withColumn("_spread", F.struct("file_id", "block_no")), counts, [attribute], "_spread")
    return joined.select("file_id", "block_no", attribute, F.col("n").cast("bigint"))


def attribute_cardinality(parsed: DataFrame, attribute: str = "patientid") -> DataFrame:
    """Distinct values of an attribute and the sorted distinct record types."""
    types = parsed.select(header("recordtype").alias("t")).filter(F.col("t").isNotNull()).distinct()
    per = parsed.agg(F.count_distinct(header(attribute)).cast("bigint").alias("distinct_values"))
    rt = types.agg(F.array_sort(F.collect_list("t")).alias("record_types"))
    both = per.withColumn("_one", F.lit(1)).unionByName(rt.withColumn("_one", F.lit(1)), allowMissingColumns=True)
    return both.groupBy("_one").agg(
        F.max("distinct_values").alias("distinct_values"), F.max("record_types").alias("record_types")
    ).select(F.lit(attribute).alias("attribute"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
             F.coalesce("record_types", F.array().cast("array<string>")).alias("record_types"))


def check_batch(parsed: DataFrame, other: DataFrame | None = None) -> DataFrame:
    """Whether checksums are unique, and (given a second batch) whether counts agree."""
    summary = parsed.agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(has("checksum")).cast("bigint").alias("n_with_checksum"),
        F.count_distinct(header("checksum")).alias("n_distinct"),
    )
    summary = summary.withColumn("unique", F.col("n_distinct") == F.col("n_with_checksum"))
    if other is None:
        return summary.withColumn("same_count", F.lit(None).cast("boolean"))
    other_n = other.count()
    return summary.withColumn("same_count", F.col("n_reports") == F.lit(other_n))


def edit_report_headers(parsed: DataFrame, changes: Mapping[str, str]) -> DataFrame:
    """Replace each changed attribute's value where present and append it where absent."""
    keys = list(changes)
    change_map = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(changes[k]))])
    kept = F.map_filter("headers", lambda k, v: ~k.isin(keys))
    return parsed.select("file_id", "block_no", F.map_concat(kept, change_map).alias("headers"))


def select_reports(parsed: DataFrame, wanted: Sequence[str] | DataFrame, on: str = "checksum") -> DataFrame:
    """Reports whose attribute equals a member of the caller's request set.

    ``wanted`` is a list of strings or a one-column DataFrame. It is only a
    semi-join side, so repeated members never repeat a report. A list is
    broadcast when it is short; a DataFrame is left to adaptive execution,
    which broadcasts it at run time only when its measured size is small.
    """
    if isinstance(wanted, DataFrame):
        req = wanted.select(wanted.columns[0]).toDF("v")
    else:
        members = list(dict.fromkeys(wanted))
        req = parsed.sparkSession.createDataFrame([(w,) for w in members], "v string")
        if len(members) <= 100_000:
            req = F.broadcast(req)
    keyed = parsed.withColumn("_v", header(on))
    hit = keyed.join(req, keyed["_v"] == req["v"], "left_semi")
    return hit.select("file_id", "block_no", header("checksum").alias("checksum"), header("reportid").alias("report_id"))


def new_report_metadata(parsed: DataFrame, attributes: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Distinct (checksum, attribute, value) triples not yet stored."""
    attrs = F.array(*[F.lit(a) for a in attributes])
    triples = (
        parsed.filter(has("checksum"))
        .select(header("checksum").alias("checksum"), F.explode(attrs).alias("attribute"), "headers")
        .filter(F.map_contains_key("headers", F.col("attribute")))
        .select("checksum", "attribute", trim_unicode(F.element_at("headers", F.col("attribute"))).alias("value"))
        .distinct()
    )
    if existing is not None:
        triples = triples.join(existing, ["checksum", "attribute", "value"], "left_anti")
    return triples


def frame_tab(parsed_docs: DataFrame) -> DataFrame:
    """Render reports as framed text the block reader accepts unchanged (names sorted)."""
    names = F.array_sort(F.map_keys("headers"))
    values = F.transform(names, lambda k: F.element_at(F.col("headers"), k))
    framed = F.concat(
        F.lit(START + "\n"),
        F.array_join(names, "\t"),
        F.lit("\n"),
        F.array_join(values, "\t", ""),
        F.lit("\n" + HEADER_END + "\n"),
        F.coalesce(F.col("rtext"), F.lit("")),
        F.lit("\n" + END + "\n"),
    )
    return parsed_docs.select("file_id", "block_no", framed.alias("framed"))


def frame_pipe(mrn: Column, text: Column) -> Column:
    """Pipe-style frame: one header line of a pipe, the record number and 66 pipes."""
    return F.concat(
        F.lit(START + "\n|"),
        F.coalesce(mrn, F.lit("")),
        F.lit("|" * 66),
        F.lit("\n" + HEADER_END + "\n"),
        F.coalesce(text, F.lit("")),
        F.lit("\n" + END + "\n"),
    )


def bulk_actions(docs: DataFrame, index: str = "reports", doc_type: str = "report") -> DataFrame:
    """Search-index actions: ``_index``, ``_type``, ``_id`` and the document as JSON (nulls omitted)."""
    source = F.to_json(F.struct("report_id", "patient_id", "rsub_type", "rtype", "rtext"))
    return docs.select(
        F.lit(index).alias("_index"),
        F.lit(doc_type).alias("_type"),
        F.concat_ws(":", F.col("file_id").cast("string"), F.col("block_no").cast("string")).alias("_id"),
        source.alias("source"),
    )


def filter_documents(docs: DataFrame, field: str, values: Sequence[str], limit: int | None = None) -> DataFrame:
    """Documents whose field equals one of the values; with a limit, the smallest keys."""
    out = docs.filter(F.col(field).isin(list(values)))
    if limit is not None:
        out = out.orderBy("file_id", "block_no").limit(limit)
    return out

