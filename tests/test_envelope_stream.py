"""Envelopes that arrive in any order and in any pieces give the index of the whole table."""

import json
import os
import random

import pandas as pd
import pytest

from clinspark.plans import envelopes, streams
from clinspark.streaming import envelope_stream


@pytest.fixture(params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def documents(index):
    rows = index.collect()
    found = {(r._index, r._type, r._id): json.loads(r.source) for r in rows}
    assert len(found) == len(rows)
    return found


def test_any_split_and_order_with_restarts(spark, folder, tmp_path):
    table = pd.read_parquet(f"{folder}/search_envelopes.parquet")
    numbers = list(range(len(table)))
    random.Random(7).shuffle(numbers)
    numbers += numbers[:5]  # some envelopes arrive twice
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    size = -(-len(numbers) // 5)
    for part in range(5):
        table.iloc[numbers[part * size : (part + 1) * size]].to_parquet(inbox / f"part{part}.parquet")
        if part in (0, 3, 4):
            envelope_stream.run_envelope_load(spark, str(inbox), str(tmp_path / "index"), str(tmp_path / "progress"), max_files_per_trigger=1)
    assert documents(envelope_stream.current_index(spark, str(tmp_path / "index"))) == documents(envelopes.envelope_index_job(spark, folder))
    rejected = envelope_stream.rejected_envelopes(spark, str(tmp_path / "index"))
    want = envelopes.envelopes.unloadable(envelopes.read_table(spark, folder, "search_envelopes"))
    assert sorted(map(repr, rejected.collect())) == sorted(map(repr, want.collect()))


def test_repeated_batch_changes_nothing(spark, odd_dir, tmp_path):
    """A load that stopped after it wrote a batch writes the same changes again."""
    index, changes = str(tmp_path / "index"), os.path.join(tmp_path, "index", envelope_stream.CHANGES)
    envelope_stream.run_envelope_load(spark, odd_dir, index, str(tmp_path / "progress"), glob="search_envelopes.parquet")
    before = documents(envelope_stream.current_index(spark, index))
    spark.read.parquet(changes).limit(50).write.mode("append").parquet(changes)
    assert documents(envelope_stream.current_index(spark, index)) == before


def test_stream_job(spark, odd_dir):
    assert documents(streams.envelope_index_stream(spark, odd_dir)) == documents(envelopes.envelope_index_job(spark, odd_dir))
