"""Tests for locating the files named in file notices without listing the drop folder."""

from __future__ import annotations
from pitchlake.schemas.inputs import FILE_NOTICES
from pitchlake.schemas.model import AUDIT
from pitchlake.sources import task_files
from tests.support.rows import make_df, collect_tuples
from tests.support.samples import upload_file


def make_notices_df(spark, *paths: str | None):
    return make_df(spark, FILE_NOTICES, [{"file_path": path} for path in paths])


def test_find_files_does_not_list_directories(tmp_path, monkeypatch):
    upload_file(tmp_path / "x/a.xml", "text", 0)
    monkeypatch.delattr(task_files, "_children")
    assert [
        file.length
        for file in task_files.find_files(f"file:{tmp_path}", ["x/a.xml", "x/b.xml"])
    ] == [4]
