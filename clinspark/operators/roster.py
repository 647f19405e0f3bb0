"""Patient roster reconciliation: match incoming patients to a master roster.

An identity is ``(last_name, first_name, dob)`` after normalisation: null
taken as '', space/tab/CR/LF trimmed, names upper-cased, dob compared as
text. Both sides are normalised the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinspark.functions.columns import pad_identifier, trim_edges
from clinspark.operators.joins import salted_lookup_join
from clinspark.operators.ranking import number_within
from clinspark.sources.scratch import checkpoint_root

IDENTITY = ["last_name", "first_name", "dob"]


def normalize_identity(df: DataFrame, last: str = "last_name", first: str = "first_name", dob: str = "dob") -> DataFrame:
    """Normalised identity columns; rows whose three parts are all '' are dropped."""
    norm = df.withColumns(
        {
            "last_name": F.upper(trim_edges(F.coalesce(F.col(last), F.lit("")))),
            "first_name": F.upper(trim_edges(F.coalesce(F.col(first), F.lit("")))),
            "dob": trim_edges(F.coalesce(F.col(dob), F.lit(""))),
        }
    )
    return norm.filter((F.col("last_name") != "") | (F.col("first_name") != "") | (F.col("dob") != ""))


def split_roster(df: DataFrame, id_col: str = "study_id") -> tuple[DataFrame, DataFrame]:
    """(master rows, incoming rows): master rows carry a study id."""
    return df.filter(F.col(id_col).isNotNull()), df.filter(F.col(id_col).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], ord: str, cols: Sequence[str]) -> DataFrame:
    """Per key, ``cols`` of the row with the largest ``ord`` (an aggregate, combined map-side)."""
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(ord)).alias("_r")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def identities(df: DataFrame) -> DataFrame:
    return df.select(*IDENTITY).distinct()


def match_roster(master: DataFrame, incoming: DataFrame, ord: str) -> DataFrame:
    """Returning patients with the master's study id and record numbers (latest master row)."""
    latest = latest_per_key(master, IDENTITY, ord, ["study_id", "mrn_a", "mrn_b"])
    return latest.join(identities(incoming), IDENTITY, "left_semi")


def new_identities(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct incoming identities that no master row has (EXCEPT DISTINCT as an anti join)."""
    return identities(incoming).join(identities(master), IDENTITY, "left_anti")


def shared_identities(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct identities present on both sides."""
    return identities(incoming).join(identities(master), IDENTITY, "left_semi")


def one_character_less(text: Column) -> Column:
    """``text`` and every text that deleting one of its characters gives; two texts one edit apart share one of them."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.when(text == "", F.array(text)).otherwise(F.array_distinct(F.concat(F.array(text), shorter)))


def blocking_keys() -> Column:
    """Keys of an identity; any two identities at distance 2 or less share one.

    Two edits leave at least one of the three parts as it is. Either two
    parts agree, or one agrees and the others have one edit each, and then
    the birth date (or the last name, if the birth date agrees) still has a
    shortened form in common. Keys are hashes, so they may bring together
    more pairs than that, never fewer.
    """

    def key(name: str, *parts: Column | str) -> Column:
        return F.xxhash64(F.lit(name), *parts)

    def near(same: str, other: str) -> Column:
        return F.transform(one_character_less(F.col(other)), lambda short: key(f"{same}~", same, short))

    pairs = F.array(*[key(f"{a}+{b}", a, b) for a, b in combinations(IDENTITY, 2)])
    return F.array_distinct(F.concat(pairs, near("last_name", "dob"), near("first_name", "dob"), near("dob", "last_name")))


def resembling_patients(new: DataFrame, master: DataFrame, most: int = 2) -> DataFrame:
    """Master patients within ``most`` (2 at the most) edits of each new identity, over its three parts together.

    Returns the identity, ``study_id`` and the smallest ``distance`` to any
    of that patient's identities. Only identities that share a blocking key
    are compared.
    """
    if most > 2:
        raise ValueError("blocking keys find identities up to 2 edits apart")
    theirs = master.select("study_id", *IDENTITY).distinct().withColumn("key", F.explode(blocking_keys()))
    keyed = theirs.withColumnsRenamed({c: f"their_{c}" for c in IDENTITY})
    pairs = identities(new).withColumn("key", F.explode(blocking_keys())).join(keyed, "key")
    edits = [F.levenshtein(F.col(c), F.col(f"their_{c}"), most) for c in IDENTITY]
    near = pairs.withColumn("distance", edits[0] + edits[1] + edits[2]).filter(
        (F.least(*edits) >= 0) & (F.col("distance") <= most)
    )
    return near.groupBy(*IDENTITY, "study_id").agg(F.min("distance").alias("distance"))


def allocate_ids(new: DataFrame, start: int, order: Sequence[str], out: str = "study_id") -> DataFrame:
    """Consecutive ids ``start+1, start+2, ...`` along ``order``.

    The rows are range-partitioned on the order (boundaries from a sample,
    so ranges hold similar numbers of rows however the values cluster) and
    checkpointed, because another run of the sample may draw other
    boundaries; the
    range index never decreases along the order and serves as the bucket of
    :func:`number_within`, so no single task numbers the whole table.
    """
    ranged = new.repartitionByRange(*[F.col(c).asc() for c in order]).withColumn("_range", F.spark_partition_id())
    checkpoint_root(new.sparkSession)
    ranged = ranged.checkpoint()
    numbered = number_within(ranged, [], list(order), out="_n", bucket=F.col("_range"))
    return numbered.withColumn(out, (F.col("_n") + F.lit(start)).cast("bigint")).drop("_n", "_range")


def largest_id(master: DataFrame, id_col: str = "study_id") -> int:
    """The largest master id, or 0 for an empty master (a one-value aggregate)."""
    value = master.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def enrol_new_patients(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Import rows for new identities, ids allocated after the largest master id in identity order."""
    fresh = allocate_ids(new_identities(incoming, master), largest_id(master), IDENTITY)
    return fresh.select(
        "study_id",
        *IDENTITY,
        F.lit("0").alias("registry_complete"),
        F.lit("registry_arm_1").alias("redcap_event_name"),
        F.lit("").alias("gender"),
        F.lit("").alias("race"),
    )


def master_additions(enrolled: DataFrame, incoming: DataFrame, ord: str) -> DataFrame:
    """New patients with the record numbers of their latest incoming row, sorted by study id."""
    mrns = latest_per_key(incoming, IDENTITY, ord, ["mrn_a", "mrn_b"])
    return (
        enrolled.select("study_id", *IDENTITY)
        .join(mrns, IDENTITY, "left")
        .select("study_id", *IDENTITY, "mrn_a", "mrn_b")
        .orderBy("study_id")
    )


def reconcile(master: DataFrame, incoming: DataFrame, ord: str) -> DataFrame:
    """Every distinct incoming identity: returning (master's ids) or new (fresh ids, incoming MRNs)."""
    returning = match_roster(master, incoming, ord).withColumn("status", F.lit("returning"))
    enrolled = enrol_new_patients(master, incoming)
    added = master_additions(enrolled, incoming, ord).withColumn("status", F.lit("new"))
    cols = [*IDENTITY, "status", "study_id", "mrn_a", "mrn_b"]
    return returning.select(*cols).unionByName(added.select(*cols))


def pad_mrns(df: DataFrame, cols: Sequence[str] = ("mrn_a", "mrn_b"), width: int = 9) -> DataFrame:
    return df.withColumns({c: pad_identifier(F.col(c), width) for c in cols})


def master_with_dates(
    master: DataFrame, events: DataFrame, ord: str, event_ord: str = "event_no", slots: int = 5
) -> DataFrame:
    """Latest master row per study id with padded MRNs and the first ``slots`` surgery dates.

    Patients without any MRN are left out. ``n_dates`` counts all dates, so
    overflow beyond the slots shows. Dates are numbered per patient with the
    skew-safe :func:`number_within`; only the first slots are pivoted.
    """
    latest = pad_mrns(latest_per_key(master, ["study_id"], ord, ["mrn_a", "mrn_b"]))
    latest = latest.filter(
        (F.coalesce(F.col("mrn_a"), F.lit("")) != "") | (F.coalesce(F.col("mrn_b"), F.lit("")) != "")
    )
    dated = events.filter(F.col("date_of_surgery").isNotNull() & (F.col("date_of_surgery") != ""))
    numbered = number_within(dated, ["study_id"], [event_ord], out="_k")
    per = numbered.groupBy("study_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_dates"),
        *[F.max(F.when(F.col("_k") == i, F.col("date_of_surgery"))).alias(f"surg_date_{i}") for i in range(1, slots + 1)],
    )
    out = latest.join(per, "study_id", "left")
    return out.select(
        "study_id", "mrn_a", "mrn_b", *[f"surg_date_{i}" for i in range(1, slots + 1)],
        F.coalesce("n_dates", F.lit(0)).cast("int").alias("n_dates"),
    )


def export_records(master: DataFrame, fields: Sequence[str], ids: Sequence[int] = (), ord: str = "row_no") -> DataFrame:
    """Chosen fields of chosen master records; an empty id list means all."""
    out = master
    if ids:
        out = out.filter(F.col("study_id").isin(list(ids)))
    return out.select(ord, *fields)


def link_reports(reports: DataFrame, patients: DataFrame, number: str = "medipac_mrn") -> DataFrame:
    """Reports with the study id of every patient whose ``mrn_a`` or ``mrn_b`` is the report's record number.

    Numbers compare after padding to nine characters; empty ones match
    nothing. A report that matches a patient by both numbers gives one row.
    """
    numbers = F.array_distinct(F.array(pad_identifier("mrn_a"), pad_identifier("mrn_b")))
    known = patients.select("study_id", "n_dates", F.explode(numbers).alias("_mrn")).filter(F.col("_mrn") != "")
    # One record number may hold a large share of the reports.
    linked = salted_lookup_join(reports.withColumn("_mrn", pad_identifier(number)), known, ["_mrn"], spread="run_no")
    return linked.select("study_id", "file_name", "run_no", number, "text", "n_dates")
