import random

import pytest
from pyspark.sql import functions as F

from clinspark.operators import roster as ops
from clinspark.plans import roster
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("normalize_identity", roster.NORMALIZE_IDENTITY_SQL),
    ("match_roster", roster.MATCH_ROSTER_SQL),
    ("new_identities", roster.NEW_IDENTITIES_SQL),
    ("shared_identities", roster.SHARED_IDENTITIES_SQL),
    ("enrol_new_patients", roster.ENROL_NEW_PATIENTS_SQL),
    ("master_additions", roster.MASTER_ADDITIONS_SQL),
    ("reconcile_roster_job", roster.RECONCILE_ROSTER_JOB_SQL),
    ("pad_identifiers", roster.PAD_IDENTIFIERS_SQL),
    ("master_with_dates", roster.MASTER_WITH_DATES_SQL),
    ("patient_documents", roster.PATIENT_DOCUMENTS_SQL),
    ("export_records", roster.EXPORT_RECORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(roster, name)(spark, folder), duck_for(folder), sql)


def test_new_and_shared_partition_incoming(spark, sf_dir):
    master, incoming = roster._sides(spark, sf_dir)
    new = ops.new_identities(incoming, master)
    shared = ops.shared_identities(incoming, master)
    assert new.join(shared, ops.IDENTITY).count() == 0
    assert new.count() + shared.count() == ops.identities(incoming).count()


def test_hand_worked_roster(spark):
    master = spark.createDataFrame(
        [(1, 9, "DOE", "ALEX", "1970-01-01", "123", "")],
        "row_no long, study_id long, last_name string, first_name string, dob string, mrn_a string, mrn_b string",
    )
    incoming = spark.createDataFrame(
        [
            (2, None, " doe", "Alex\t", "1970-01-01", "777", ""),
            (3, None, "Roe", "Sam", "1980-02-02", "555", None),
            (4, None, "  ", None, "", "1", "2"),
        ],
        "row_no long, study_id long, last_name string, first_name string, dob string, mrn_a string, mrn_b string",
    )
    m = ops.normalize_identity(master)
    i = ops.normalize_identity(incoming)
    assert i.count() == 2
    matched = ops.match_roster(m, i, "row_no").collect()
    assert [(r.study_id, r.mrn_a) for r in matched] == [(9, "123")]
    enrolled = ops.enrol_new_patients(m, i).collect()
    assert [(r.study_id, r.last_name) for r in enrolled] == [(10, "ROE")]
    padded = ops.pad_mrns(spark.createDataFrame([("123", ""), ("1234567890", None)], "mrn_a string, mrn_b string")).collect()
    assert [tuple(r) for r in padded] == [("000000123", ""), ("1234567890", None)]


def test_allocated_ids_have_no_gaps_under_any_partitioning(spark):
    names = spark.range(0, 5000).select(
        F.concat(F.lit("N"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 5, "0")).alias("last_name"),
        F.lit("A").alias("first_name"), F.lit("2000-01-01").alias("dob"),
    )
    for parts in (1, 7):
        ids = ops.allocate_ids(names.repartition(parts), 100, ops.IDENTITY).orderBy("last_name").collect()
        assert [r.study_id for r in ids] == list(range(101, 5101))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_resembling_patients_are_those_of_all_pairs(spark):
    """Identities made up for the test, near each other in every way that two edits allow, empty parts among them."""
    rng = random.Random(9)
    people = [("".join(rng.choices("ABÉ", k=rng.randint(0, 5))), "".join(rng.choices("XY", k=rng.randint(0, 3))), rng.choice(["", "1970-01-12", "1970-10-12", "1971-01-21"])) for _ in range(260)]
    master = [(rng.randrange(90), *person) for person in people[:130]]
    new = people[130:]
    got = ops.resembling_patients(
        spark.createDataFrame(new, "last_name string, first_name string, dob string"),
        spark.createDataFrame(master, "study_id long, last_name string, first_name string, dob string"),
    ).collect()
    want = {}
    for person in set(new):
        for study, *parts in master:
            distance = sum(map(edits, person, parts))
            if distance <= 2:
                want[person, study] = min(distance, want.get((person, study), 2))
    assert len(got) == len(want) and {((r.last_name, r.first_name, r.dob), r.study_id): r.distance for r in got} == want
