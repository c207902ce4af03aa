from __future__ import annotations

import pytest

from tallywalk import storage
from tallywalk.workspace import new_folder, shared_folder


def working_dir(spark):
    folder = new_folder(spark, "work")
    storage.write_file(spark, f"{folder}/part")
    return folder


def test_expiring_work_removes_only_folders_created_in_its_scope(spark):
    before = working_dir(spark)
    with storage.expiring_work(spark):
        outer = working_dir(spark)
        with storage.expiring_work(spark):
            inner = working_dir(spark)
            never_written = new_folder(spark, "work")
        assert [
            storage.exists(spark, folder) for folder in (outer, inner, never_written)
        ] == [True, False, False]
    after = working_dir(spark)
    assert not storage.exists(spark, outer)
    assert all(
        storage.exists(spark, folder)
        for folder in (before, after, shared_folder(spark))
    )


def test_expiring_work_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError, match="stopped"), storage.expiring_work(spark):
        folder = working_dir(spark)
        raise RuntimeError("stopped")
    assert not storage.exists(spark, folder)
