import pytest

from clinspark.operators import chunks as ops
from clinspark.plans import chunks
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    ("assemble_reports", chunks.ASSEMBLE_REPORTS_SQL),
    ("assemble_epic_reports_job", chunks.ASSEMBLE_EPIC_REPORTS_JOB_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, name, sql, which):
    folder = sf_dir if which == "sf" else odd_dir
    assert_same(getattr(chunks, name)(spark, folder), duck_for(folder), sql)


def test_returning_number_starts_new_run(spark):
    rows = [(1, "f", "A", "x"), (2, "f", "A", "y"), (3, "f", "B", "z"), (4, "f", "A", "w"), (5, "f", "A", None)]
    df = spark.createDataFrame(rows, "chunk_no long, file_name string, medipac_mrn string, note_text string")
    out = ops.assemble_reports(df).orderBy("run_no").collect()
    assert [(r.run_no, r.medipac_mrn, r.text) for r in out] == [(1, "A", "xy"), (2, "B", "z"), (3, "A", "w")]
    framed = ops.frame_runs(ops.assemble_reports(df)).orderBy("run_no").first().framed
    assert framed == "S_O_H\n|A" + "|" * 66 + "\nE_O_H\nxy\nE_O_R\n"
