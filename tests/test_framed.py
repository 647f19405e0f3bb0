"""Framed files read in small splits give the blocks of whole files."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinspark.operators.reports import cut_blocks
from clinspark.sources import files, framed


@pytest.mark.parametrize("size", [4_000, 10_000_000])
def test_splits_do_not_change_blocks(spark, odd_dir, tmp_path, size):
    """Stored files joined to a few large ones, and made-up ones with blocks that never end or span many splits."""
    texts = pd.read_parquet(f"{odd_dir}/report_files.parquet").raw_text.tolist()
    made_up = ["", "\n\n", "E_O_R", "a\nE_O_R\n\n \nE_O_R-x\nb", "S_O_H\n" + "long line " * 40 * 30 + "\n" + "x\n" * 900 + "E_O_R\nS_O_H\nE_O_R\n", "\r\nS_O_H\r\nE_O_R\r\ntail"]
    for number, text in enumerate(["\n".join(texts[:20]), "\r\n".join(texts[20:30]), *made_up]):
        (tmp_path / f"file {number}.txt").write_bytes(text.encode())
    whole = files.read_report_files(spark, str(tmp_path))
    names = {r.file_id: r.file_name for r in whole.collect()}

    def rows(blocks):
        # A line break at the very end makes no line when lines are read one by one.
        text = F.regexp_replace(F.array_join("lines", "\n"), r"\n\z", "")
        found = [tuple(r) for r in blocks.select("file_id", "block_no", "n_start", "accepted", text).collect()]
        assert len(found) == len(set(found))
        return set(found)

    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, size)
    try:
        got = framed.read_report_blocks(spark, str(tmp_path))
        assert rows(got) == rows(cut_blocks(whole))
        assert {r.file_id: r.file_name for r in got.collect()}.items() <= names.items()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
