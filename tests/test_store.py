"""Tests that store transactions are atomic across tables and scratch data is isolated in its own directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from pitchside import files
from pitchside.session import BUCKET_BYTES
from pitchside.sources.store import PARTS_PER_COMPACTION, Store, Table, build_sum_merges
from tests.comparing import frame

pytestmark = pytest.mark.side_by_side

_SCHEMA = "id bigint, value bigint"
LATEST_TABLE = Table("latest", _SCHEMA, ("id",))
LOG_TABLE = Table("log", _SCHEMA)


def _commit_rows(store: Store, rows: list[tuple]) -> None:
    with store.transaction() as txn:
        txn.add(LOG_TABLE, frame(store.spark, rows, _SCHEMA), also_into=LATEST_TABLE)


def test_keyed_table_upserts_rows(spark, new_folder):
    store = Store(spark, str(new_folder()))
    assert store.read(LATEST_TABLE).collect() == []
    _commit_rows(store, [(1, 10), (2, 20), (3, 30)])
    _commit_rows(store, [(2, None), (4, 40)])
    reopened = Store(spark, store.folder)
    assert sorted(reopened.read(LATEST_TABLE).collect()) == [
        (1, 10),
        (2, None),
        (3, 30),
        (4, 40),
    ]
    assert reopened.read(LOG_TABLE).count() == 5

    keys_df = frame(spark, [(2,), (2,), (4,), (None,)], "id bigint")
    assert sorted(reopened.read_matching(LATEST_TABLE, keys_df).collect()) == [
        (2, None),
        (4, 40),
    ]
    assert sorted(
        reopened.read_matching(LATEST_TABLE, spark.range(3, 1000)).collect()
    ) == [(3, 30), (4, 40)]
    assert reopened.read_matching(LATEST_TABLE, keys_df.limit(0)).collect() == []


def test_interrupted_transaction_rolls_back(spark, new_folder):
    store = Store(spark, str(new_folder()))
    _commit_rows(store, [(1, 10)])
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace(LATEST_TABLE, frame(spark, [(2, 20)], _SCHEMA))
        txn.progress["step"] = 1
        assert txn.read(LATEST_TABLE).collect() == [(2, 20)]
        raise InterruptedError
    for reader in (store, Store(spark, store.folder)):
        assert (reader.read(LATEST_TABLE).collect(), reader.progress) == ([(1, 10)], {})
    assert len(store.unused_parts()) == 1


def test_conflicting_commit_from_second_writer_is_rejected(spark, new_folder):
    folder = str(new_folder())
    first_writer = Store(spark, folder)
    second_writer = Store(spark, folder)
    _commit_rows(first_writer, [(1, 10)])
    with pytest.raises(FileExistsError):
        _commit_rows(second_writer, [(1, 11)])
    assert Store(spark, folder).read(LATEST_TABLE).collect() == [(1, 10)]


def test_compaction_reduces_part_count_and_preserves_rows(spark, new_folder):
    store = Store(spark, str(new_folder()))
    rows = [(i % 5, i) for i in range(PARTS_PER_COMPACTION + 2)]
    for row in rows:
        _commit_rows(store, [row])
    assert sorted(store.read(LATEST_TABLE).collect()) == sorted(dict(rows).items())
    assert sorted(store.read(LOG_TABLE).collect()) == sorted(rows)
    assert (
        len({Path(file).parent for file in store.read(LATEST_TABLE).inputFiles()}) == 3
    )


def test_sum_merges_aggregate_writes_across_compactions(spark, new_folder):
    store = Store(spark, str(new_folder()))
    totals_table = Table("totals", _SCHEMA, ("id",), build_sum_merges("value"))
    with store.transaction() as txn:
        for i in range(PARTS_PER_COMPACTION + 2):
            txn.add(totals_table, frame(spark, [(i % 2, i)], _SCHEMA))
    reopened = Store(spark, store.folder)
    assert sorted(reopened.read(reopened.tables()["totals"]).collect()) == [
        (0, 72),
        (1, 81),
    ]


def test_key_lookup_prunes_buckets(spark, new_folder):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES, "10000")
    store = Store(session, str(new_folder()))
    table = Table("large", _SCHEMA, ("id",), found_by=("id",))
    with store.transaction() as txn:
        txn.add(table, session.range(20_000).selectExpr("id", "id AS value"))
        txn.add(table, frame(session, [(7, -7)], _SCHEMA))
    matched_df = store.read_matching(
        table, frame(session, [(7,), (8,), (None,)], "id int")
    )
    assert sorted(matched_df.collect()) == [(7, -7), (8, 8)]
    assert len(matched_df.inputFiles()) <= 4 < 16 <= len(store.read(table).inputFiles())
    assert store.read(table).count() == 20_000


def test_large_lookup_key_set_is_not_broadcast(spark, new_folder):
    store = Store(spark, str(new_folder()))
    source_df = spark.range(100_000).selectExpr("xxhash64(id) AS id", "id AS value")
    with store.transaction() as txn:
        txn.add(LATEST_TABLE, source_df)
        txn.add(
            LATEST_TABLE, source_df.filter("value < 10").selectExpr("id", "-1 AS value")
        )
    matched_df = store.read_matching(
        LATEST_TABLE, files.materialize(source_df.filter("value < 60000").select("id"))
    )
    assert sorted(row.value for row in matched_df.collect()) == [
        *[-1] * 10,
        *range(10, 60_000),
    ]
    assert "Broadcast" not in matched_df._jdf.queryExecution().executedPlan().toString()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = files.materialize(spark.range(3))
    with files.scratch_scope(spark):
        file_uri, *_ = files.materialize(spark.range(3)).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.configure_mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_checkpoint_dir(session)
