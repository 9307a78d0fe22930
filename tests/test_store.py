"""The table store publishes all-or-nothing, appends as new versions and forks in isolation."""

import os

import pytest

from salesdock.sources.store import MissingTableError, TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_append_and_fork(spark, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    run = store.new_run()
    run.write("T", spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"))
    assert not store.has("T")
    with pytest.raises(MissingTableError):
        store.table("T")
    run.publish()
    assert rows(store.table("T")) == [(1, "a"), (2, "b")] and store.rows("T") == 2

    fork = store.fork(os.path.join(workdir, "fork"))
    more = fork.new_run()
    assert more.append("T", spark.createDataFrame([(3, "c")], "k long, v string")) == 3
    assert rows(more.appended("T")) == [(3, "c")]
    more.publish()
    assert rows(fork.table("T")) == [(1, "a"), (2, "b"), (3, "c")]
    assert rows(TableStore(spark, store.root).table("T")) == [(1, "a"), (2, "b")]

    empty = store.new_run()
    empty.write("E", spark.createDataFrame([], "k long"))
    empty.publish()
    assert store.table("E").count() == 0 and store.rows("E") == 0


def test_unpublished_run_leaves_current_version(spark, workdir):
    store = TableStore(spark, os.path.join(workdir, "store"))
    first = store.new_run()
    first.write("T", spark.createDataFrame([(1,)], "k long"))
    first.publish()
    stopped = store.new_run()
    stopped.write("T", spark.createDataFrame([(9,)], "k long"))
    assert rows(TableStore(spark, store.root).table("T")) == [(1,)]
