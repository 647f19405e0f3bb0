"""Star schema for a wide study extract: ontology, concepts, patients and facts.

The extract is a table of text columns; the data dictionary describes its
columns (label, PHI and key flags, registry code, type, category) and the
registry items supply names and descriptions for coded columns. Everything
is joins, unpivots and aggregates; concept ids are derived from the node
path, so reruns give the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinspark.functions.columns import is_number_text, trim_edges
from clinspark.operators.joins import salted_lookup_join
from clinspark.operators.ranking import number_within

# Value metadata attached to numeric leaf nodes (i2b2 ValueMetadata layout).
NUMERIC_METADATA_XML = (
    '<?xml version="1.0"?><ValueMetadata><Version>3.02</Version><DataType>PosFloat</DataType>'
    "<Oktousevalues>Y</Oktousevalues><UnitValues><NormalUnits>ratio</NormalUnits></UnitValues></ValueMetadata>"
)
ROOT_PREFIX = "\\Public Studies\\"
MISSING_TEXT = ["", "NA"]


def study_column_sources(extract: DataFrame, first: str, last: str) -> dict[str, str]:
    """Upper-cased study column name -> source column, for the columns ``first``..``last``, in order."""
    names = extract.columns
    return {c.upper(): c for c in names[names.index(first) : names.index(last) + 1]}


def study_columns(spark: SparkSession, extract: DataFrame, first: str, last: str) -> DataFrame:
    """(column_name, position, source) of the extract's columns ``first``..``last``, names upper-cased.

    Built from the schema alone: one row per column.
    """
    cols = list(study_column_sources(extract, first, last).values())
    return spark.createDataFrame(
        [(c.upper(), i + 1, c) for i, c in enumerate(cols)], "column_name string, position int, source string"
    )


def _flag(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def describe_columns(columns: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary attributes per extract column: exact-case match first, else the smallest field name."""
    cand = columns.join(dictionary, F.upper(dictionary["field_name"]) == columns["column_name"], "left")
    pick = F.min_by(
        F.struct("label", "phi", "naaccr_code", "data_type", "pk", "ontology_category"),
        F.struct(F.col("field_name") != F.col("column_name"), F.col("field_name")),
    )
    best = cand.groupBy("column_name", "position").agg(pick.alias("_d"))
    return best.select(
        "column_name",
        "position",
        F.col("_d.label").alias("label"),
        _flag(F.col("_d.phi")).alias("phi"),
        F.col("_d.naaccr_code").alias("naaccr_code"),
        F.when(F.coalesce(F.col("_d.data_type"), F.lit("")) == "", F.lit("CATEGORY")).otherwise(F.col("_d.data_type")).alias("data_type"),
        _flag(F.col("_d.pk")).alias("is_key"),
        F.col("_d.ontology_category").alias("category"),
    )


def column_mapping(described: DataFrame, registry: DataFrame, filename: str) -> DataFrame:
    """Mapping rows: file, category ('Other' when empty), column number, label and description.

    ``registry`` is the output of the registry lookup (field_name, naaccr_code,
    found, name, description) or any table with ``item, name, description``
    keyed by item number.
    """
    reg = registry.select(F.col("item").alias("_item"), F.col("name").alias("_rname"), F.col("description").alias("_rdesc"))
    item = F.when(F.col("naaccr_code").rlike(r"^[0-9]+\z"), F.col("naaccr_code").try_cast("int"))
    d = described.withColumn("_item", item).join(reg, "_item", "left")
    found = F.col("_rname").isNotNull()
    has_code = F.col("naaccr_code").isNotNull()
    label = (
        F.when(has_code & found, F.col("_rname"))
        .when(has_code, F.col("label"))
        .otherwise(F.when(F.coalesce(F.col("label"), F.lit("")) != "", F.col("label")).otherwise(F.col("column_name")))
    )
    desc = (
        F.when(has_code & found, F.when(F.coalesce(F.col("_rdesc"), F.lit("")) != "", F.col("_rdesc")).otherwise(F.col("_rname")))
        .when(has_code, F.col("label"))
        .otherwise(label)
    )
    return d.select(
        F.lit(filename).alias("filename"),
        F.when(F.coalesce(F.col("category"), F.lit("")) == "", F.lit("Other")).otherwise(F.col("category")).alias("category"),
        F.col("position").alias("column_number"),
        label.alias("label"),
        desc.alias("description"),
        "column_name",
        "data_type",
    )


def base_path(project: str, disease: str | None) -> str:
    root = f"{ROOT_PREFIX}{project}\\"
    return f"{root}{disease}\\" if disease else root


def hlevel(path: Column) -> Column:
    return (F.size(F.split(path, r"\\", -1)) - 3).cast("int")


def folder_paths(categories: Column, base: str) -> Column:
    """Paths of all folders that plus-separated ``categories`` stand for, outermost first."""
    parts = F.split(categories, r"\+", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda k: F.concat(F.lit(base), F.array_join(F.slice(parts, 1, k), "\\"), F.lit("\\"))
    )


def category_folders(categories: Column, df: DataFrame, project: str, disease: str | None) -> DataFrame:
    """Every ancestor folder path of plus-separated categories, with its level."""
    paths = folder_paths(categories, base_path(project, disease))
    out = df.filter(categories.isNotNull() & (categories != "")).select(F.explode(paths).alias("path"))
    return out.distinct().select("path", hlevel(F.col("path")).alias("level"))


def concept_id(path: Column, project: str) -> Column:
    """Project prefix, ':' and 32 hex digits of the path's SHA-256."""
    return F.concat(F.lit(project[:3] + ":"), F.substring(F.sha2(path, 256), 1, 32))


def _node(path: Column, name: Column, visual: str, tooltip: Column, column: Column, node: Column, xml: Column) -> list[Column]:
    return [
        path.alias("path"), name.alias("name"), F.lit(visual).alias("visual"), tooltip.alias("tooltip"),
        column.cast("int").alias("column_number"), node.alias("node"), xml.alias("metadataxml"),
    ]


def column_nodes(mapping: DataFrame, numeric: Sequence[str], project: str, disease: str | None) -> DataFrame:
    """Path, label and tooltip of each study column's node, with its category; one row per column after the second."""
    tooltip = F.when(F.coalesce(F.col("description"), F.lit("")) == "", F.col("label")).otherwise(F.col("description"))
    label = F.trim(F.coalesce(F.col("label"), F.col("column_name")))
    folder = F.concat(F.lit(base_path(project, disease)), F.replace(F.col("category"), F.lit("+"), F.lit("\\")), F.lit("\\"))
    return mapping.filter(F.col("column_number") > 2).select(
        "column_name", "column_number", "category", tooltip.alias("tooltip"), label.alias("label"),
        F.concat(folder, label, F.lit("\\")).alias("cpath"),
        F.col("column_name").isin(list(numeric)).alias("numeric"),
    )


def value_path() -> Column:
    """Path of a value's node below its column's ``cpath``."""
    return F.concat(F.col("cpath"), F.col("value"), F.lit("\\"))


def ontology_nodes(
    extract: DataFrame,
    mapping: DataFrame,
    sources: dict[str, str],
    numeric: Sequence[str],
    project: str,
    disease: str | None,
) -> DataFrame:
    """All nodes: project, disease, category folders, column and value nodes.

    ``mapping`` has ``column_name, column_number, category, label,
    description``; ``sources`` maps each extract column name to its source
    column. Columns 1 and 2 (subject and study) get no node, though their
    categories still make folders. Value nodes are the distinct trimmed,
    non-blank, non-'NA' values of text columns that are not all digits.
    """
    spark = extract.sparkSession
    root = base_path(project, None)
    base = base_path(project, disease)
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    top = spark.range(1).select(*_node(F.lit(root), F.lit(project), "FAS", F.lit(""), none_i, none_s, none_s))
    parts = [top]
    if disease:
        parts.append(spark.range(1).select(*_node(F.lit(base), F.lit(disease), "FA", F.lit(disease), none_i, none_s, none_s)))
    folders = category_folders(F.col("category"), mapping, project, disease)
    last = F.element_at(F.split(F.col("path"), r"\\", -1), -2)
    parts.append(folders.select(*_node(F.col("path"), last, "FA", last, none_i, none_s, none_s)))
    cols = column_nodes(mapping, numeric, project, disease)
    parts.append(
        cols.filter(~F.col("numeric")).select(*_node(F.col("cpath"), F.col("label"), "FA", F.col("tooltip"), F.col("column_number"), none_s, none_s))
    )
    parts.append(
        cols.filter(F.col("numeric")).select(
            *_node(F.col("cpath"), F.col("label"), "LA", F.col("tooltip"), F.col("column_number"), F.col("label"), F.lit(NUMERIC_METADATA_XML))
        )
    )
    text_cols = [sources[r] for r in sources if r not in numeric]
    values = (
        extract.select(*[trim_edges(F.col(c)).alias(c.upper()) for c in text_cols])
        .unpivot([], [c.upper() for c in text_cols], "column_name", "value")
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(MISSING_TEXT) & ~F.col("value").rlike(r"^[0-9]+\z"))
        .distinct()
    )
    vals = values.join(F.broadcast(cols.filter(~F.col("numeric"))), "column_name")  # one row per extract column
    parts.append(
        vals.select(
            *_node(value_path(), F.col("value"), "LA", F.col("tooltip"),
                   F.col("column_number"), F.col("value"), none_s)
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("concept_cd", concept_id(F.col("path"), project))


def unique_paths(nodes: DataFrame) -> DataFrame:
    """``nodes`` as they are; a job that reads them fails when two share a path, and so a concept id."""
    rest = [c for c in nodes.columns if c != "path"]
    grouped = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in rest])
    path = F.when(F.col("_n") == 1, F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("several ontology nodes at "), F.col("path"))).cast("string")
    )
    return grouped.select(path.alias("path"), *rest).select(*nodes.columns)


def ontology_table(nodes: DataFrame, project: str, load_ts: str) -> DataFrame:
    """The 20-column ontology (metadata) table."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    return nodes.select(
        hlevel(F.col("path")).alias("c_hlevel"),
        F.col("path").alias("c_fullname"),
        F.col("name").alias("c_name"),
        F.col("visual").alias("c_visualattributes"),
        F.lit("N").alias("c_synonym_cd"),
        F.lit("CONCEPT_CD").alias("c_facttablecolumn"),
        F.lit("CONCEPT_DIMENSION").alias("c_tablename"),
        F.lit("CONCEPT_PATH").alias("c_columnname"),
        F.col("path").alias("c_dimcode"),
        F.col("tooltip").alias("c_tooltip"),
        ts.alias("update_date"),
        ts.alias("download_date"),
        ts.alias("import_date"),
        F.lit(project).alias("sourcesystem_cd"),
        F.col("concept_cd").alias("c_basecode"),
        F.lit("LIKE").alias("c_operator"),
        F.lit("T").alias("c_columndatatype"),
        F.lit("trial:" + project).alias("c_comment"),
        F.lit("@").alias("m_applied_path"),
        F.col("metadataxml").alias("c_metadataxml"),
    )


def concept_dimension(nodes: DataFrame, project: str, load_ts: str) -> DataFrame:
    ts = F.lit(load_ts).cast("timestamp_ntz")
    return nodes.select(
        "concept_cd", F.col("path").alias("concept_path"), F.col("name").alias("name_char"),
        ts.alias("update_date"), ts.alias("download_date"), ts.alias("import_date"), F.lit(project).alias("sourcesystem_cd"),
    )


def concept_keys(nodes: DataFrame) -> DataFrame:
    """(column_number, node, concept_cd) of leaf nodes only."""
    return nodes.filter((F.col("visual") == "LA") & F.col("column_number").isNotNull()).select(
        "column_number", "node", "concept_cd"
    )


def numeric_value(c: Column) -> Column:
    t = trim_edges(c)
    return F.when(is_number_text(t), t.try_cast("double"))


def patient_dimension(
    extract: DataFrame, project: str, load_ts: str, key: str = "subj_id", ord: str = "rec_seq", start: int = 0
) -> DataFrame:
    """One patient row per extract row (no dedupe), numbered from ``start + 1`` in position order."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    numbered = number_within(extract.select(ord, key, "sex", "age", "race"), [], [ord], out="_n")
    return numbered.select(
        ord,
        (F.col("_n") + F.lit(start)).cast("bigint").alias("patient_num"),
        F.substring("sex", 1, 49).alias("sex_cd"),
        numeric_value(F.col("age")).alias("age_in_years_num"),
        F.col("race").alias("race_cd"),
        ts.alias("update_date"), ts.alias("download_date"), ts.alias("import_date"),
        F.when(F.col(key).isNotNull(), F.concat(F.lit(project + ":"), F.col(key))).alias("sourcesystem_cd"),
    )


def resolve_patients(extract: DataFrame, patients: DataFrame, project: str, key: str = "subj_id", ord: str = "rec_seq") -> DataFrame:
    """Smallest patient number per project-qualified subject, joined to each extract row; unknowns drop."""
    per = patients.filter(F.col("sourcesystem_cd").isNotNull()).groupBy("sourcesystem_cd").agg(F.min("patient_num").alias("patient_num"))
    rows = extract.filter(F.col(key).isNotNull()).select(ord, F.concat(F.lit(project + ":"), F.col(key)).alias("sourcesystem_cd"))
    # One subject may hold a large share of the rows: its rows are salted.
    # Finding hot subjects reads only the key column.
    return salted_lookup_join(rows, per, ["sourcesystem_cd"], spread=ord).select(ord, "patient_num")


def extract_cells(
    extract: DataFrame, columns: DataFrame, numeric: Sequence[str], ord: str = "rec_seq", keep: Sequence[str] = ()
) -> DataFrame:
    """Non-empty cells after the subject and study columns: (ord, *keep, column_name, column_number, value, numeric).

    Text cells that are all digits have no concept and are left out; numeric
    cells must read as numbers.
    """
    rows = columns.filter(F.col("position") > 2).collect()
    src = {r["column_name"]: r["source"] for r in rows}
    pos = {r["column_name"]: r["position"] for r in rows}
    long = extract.select(ord, *keep, *[trim_edges(F.col(s)).alias(n) for n, s in src.items()]).unpivot(
        [ord, *keep], list(src), "column_name", "value"
    )
    cells = long.filter(F.col("value").isNotNull() & ~F.col("value").isin(MISSING_TEXT))
    number = F.create_map(*[x for n, p in pos.items() for x in (F.lit(n), F.lit(p))])
    is_num = F.col("column_name").isin(list(numeric))
    cells = cells.withColumn("numeric", is_num).withColumn("column_number", F.element_at(number, F.col("column_name")))
    return cells.filter(
        (F.col("numeric") & is_number_text(F.col("value"))) | (~F.col("numeric") & ~F.col("value").rlike(r"^[0-9]+\z"))
    )


def resolve_concepts(cells: DataFrame, columns: DataFrame, project: str) -> DataFrame:
    """Leaf concept per cell: that of its value for text columns, that of its column for numeric ones.

    Concept ids are digests of node paths, so they are computed from
    ``columns`` (see :func:`column_nodes`) and the value, without a lookup.
    """
    placed = cells.join(F.broadcast(columns.select("column_number", "cpath")), "column_number")  # one row per extract column
    path = F.when(F.col("numeric"), F.col("cpath")).otherwise(value_path())
    return placed.withColumn("concept_cd", concept_id(path, project)).drop("cpath")


def patients_per_node(facts: DataFrame, columns: DataFrame, project: str, disease: str | None) -> DataFrame:
    """(path, level, n_patients) of every ontology node with a fact at or below it; each patient counts once a node.

    Folders and columns are few. A patient's are gathered as bits, so that
    patients with the same ones are counted together, and only values are
    counted patient by patient.
    """
    spark = facts.sparkSession
    top = [F.lit(p) for p in dict.fromkeys([base_path(project, None), base_path(project, disease)])]
    above = F.concat(F.array(*top), folder_paths(F.col("category"), base_path(project, disease)), F.array("cpath"))
    placed = columns.select("column_name", "cpath", above.alias("above")).filter("above IS NOT NULL").collect()  # one row per extract column
    upper = list(dict.fromkeys(path for row in placed for path in row.above))
    place = {path: divmod(k, 63) for k, path in enumerate(upper)}
    words = [f"_bits{k}" for k in range(len(upper) // 63 + 1)]

    def bits(paths: Sequence[str]) -> list[int]:
        return [sum(1 << bit for word, bit in {place[p] for p in paths} if word == k) for k in range(len(words))]

    schema = ", ".join(["column_name string, cpath string", *[f"{w} long" for w in words]])
    known = spark.createDataFrame([(row.column_name, row.cpath, *bits(row.above)) for row in placed], schema)
    # A value below one column may have the path of another column or folder; it is then that node.
    shared = [p for p in upper if any(p != row.cpath and p.startswith(row.cpath) for row in placed)]
    value = F.when(F.col("valtype_cd") == "T", F.col("tval_char"))
    cells = facts.select("patient_num", "column_name", value.alias("value")).join(F.broadcast(known), "column_name").withColumn("path", value_path())
    for path in shared:
        word, bit = place[path]
        here = F.when(F.col("path") == path, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        cells = cells.withColumn(words[word], F.col(words[word]).bitwiseOR(here))
    if shared:
        cells = cells.withColumn("path", F.when(~F.col("path").isin(shared), F.col("path")))
    gathered = [F.bit_or(w).alias(w) for w in words]
    seen = cells.groupBy("patient_num", "path").agg(*gathered)
    patient = F.struct("patient_num", F.lit(None).cast("string").alias("path"), *words)
    valued = F.struct(F.lit(None).cast("long").alias("patient_num"), "path", *[F.lit(0).cast("long").alias(w) for w in words])
    each = seen.select(F.inline(F.when(F.col("path").isNull(), F.array(patient)).otherwise(F.array(patient, valued))))
    counted = each.groupBy("patient_num", "path").agg(F.count(F.lit(1)).alias("n"), *gathered)
    alike = counted.groupBy("path", *words).agg(F.sum(F.when(F.col("path").isNull(), F.lit(1)).otherwise(F.col("n"))).alias("n"))
    nodes = F.array_compact(F.array(*[F.when(F.col(words[w]).bitwiseAND(F.lit(1 << bit)) != 0, F.lit(p)) for p, (w, bit) in place.items()]))
    paths = F.when(F.col("path").isNull(), nodes).otherwise(F.array("path")) if upper else F.array("path")
    total = alike.select("n", F.explode(paths).alias("path")).groupBy("path").agg(F.sum("n").alias("n_patients"))
    return total.select("path", hlevel(F.col("path")).alias("level"), "n_patients")


def observation_facts(cells: DataFrame, project: str, ord: str = "rec_seq", keep: Sequence[str] = ()) -> DataFrame:
    """One entity-attribute-value fact per resolved cell; cells carry their row's ``patient_num`` and the columns to ``keep``."""
    num = F.col("numeric")
    return cells.select(
        ord,
        "column_name",
        "patient_num",
        F.col("patient_num").alias("encounter_num"),
        "concept_cd",
        F.when(num, F.lit("N")).otherwise(F.lit("T")).alias("valtype_cd"),
        F.when(num, F.lit("E")).otherwise(F.col("value")).alias("tval_char"),
        F.when(num, F.col("value").try_cast("double")).alias("nval_num"),
        F.lit("@").alias("modifier_cd"),
        F.lit(1).cast("int").alias("instance_num"),
        F.lit(project).alias("sourcesystem_cd"),
        *keep,
    )


def field_catalog(described: DataFrame, mapping: DataFrame, namespace: str, key_namespace: str = "key") -> DataFrame:
    """Loader configuration catalog: namespace (key fields apart), PHI flag, name, position, type, label, definition."""
    m = mapping.select("column_name", F.col("label").alias("_label"), F.col("description").alias("definition"))
    return described.join(m, "column_name").select(
        F.when(F.col("is_key"), F.lit(key_namespace)).otherwise(F.lit(namespace)).alias("namespace"),
        "phi",
        F.col("column_name").alias("name"),
        "position",
        F.col("data_type").alias("type"),
        F.col("_label").alias("label"),
        "definition",
    )
