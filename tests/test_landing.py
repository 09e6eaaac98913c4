"""Landing tests: writes are atomic, idempotent and confined to the dataset folder."""

from __future__ import annotations

import io
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfcast.schemas import CSV_DATASETS, SALES, UPLOADS
from shelfcast.sources import landing
from shelfcast.sources.csv_files import read_records
from shelfcast.sources.filesystem import TaskPath
from shelfcast.sources.landing import land_folder, land_uploads
from tests.builders import make_dataframe, make_upload

SINGLE_SALE_CSV = "date,store,item,sales\n2017-01-01,1,1,5\n"


def make_unreadable_path_class() -> type[TaskPath]:
    class UnreadablePath(TaskPath):
        def __truediv__(self, name: str) -> UnreadablePath:
            return UnreadablePath(self.fs, f"{self.path}/{name}")

        def open(self):
            raise AssertionError(f"{self.path} was opened")

    return UnreadablePath


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_content_is_stored_byte_for_byte(spark, tmp_path):
    landing_dir = tmp_path / "a lake 100%"
    contents = {"a (1).csv": "\ufeffdía\r\n1\r\n", "empty.csv": "", "v1.2.txt": "plain"}
    uploads = [make_upload(n, *entry) for n, entry in enumerate(contents.items())]
    land_uploads(make_dataframe(spark, uploads, UPLOADS), str(landing_dir))
    assert read_folder_contents(landing_dir / "train") == {
        name: text.encode() for name, text in contents.items()
    }


def test_rerun_does_not_overwrite_existing_files(spark, tmp_path):
    first_batch = make_dataframe(spark, [make_upload(1, "a.csv", "first")], UPLOADS)
    receipts = land_uploads(first_batch, str(tmp_path)).collect()
    written_at = (tmp_path / "train/a.csv").stat().st_mtime_ns
    assert land_uploads(first_batch, str(tmp_path)).collect() == receipts

    second_batch = make_dataframe(
        spark,
        [make_upload(2, "a.csv", "changed"), make_upload(3, "b.csv", "new")],
        UPLOADS,
    )
    result = land_uploads(second_batch, str(tmp_path)).select(
        "file_name", "upload_id", "n_skipped"
    )
    assert sorted(result.collect()) == [("a.csv", 1, 0), ("b.csv", 3, 0)]
    assert read_folder_contents(tmp_path / "train") == {
        "a.csv": b"first",
        "b.csv": b"new",
    }
    assert (tmp_path / "train/a.csv").stat().st_mtime_ns == written_at


def test_rerun_preserves_receipts_without_opening_landed_files(
    spark, tmp_path, monkeypatch
):
    land_uploads(
        make_dataframe(
            spark, [make_upload(n, f"{n}.csv", "old") for n in (1, 2)], UPLOADS
        ),
        str(tmp_path),
    )
    monkeypatch.setattr(landing, "TaskPath", make_unreadable_path_class())
    second_batch = make_dataframe(
        spark,
        [make_upload(3, "2.csv", "changed"), make_upload(4, "4.csv", "new")],
        UPLOADS,
    )
    receipts = land_uploads(second_batch, str(tmp_path)).select(
        "file_name", "upload_id", "n_bytes"
    )
    assert sorted(receipts.collect()) == [
        ("1.csv", 1, 3),
        ("2.csv", 2, 3),
        ("4.csv", 4, 3),
    ]


def test_missing_receipt_is_rebuilt_from_existing_file(spark, tmp_path):
    (tmp_path / "train").mkdir()
    for name in ("same.csv", "other.csv"):
        (tmp_path / "train" / name).write_text("kept")
    uploads = make_dataframe(
        spark,
        [make_upload(1, "same.csv", "kept"), make_upload(2, "other.csv", "changed")],
        UPLOADS,
    )
    receipts = land_uploads(uploads, str(tmp_path)).select(
        "file_name", "upload_id", "n_bytes"
    )
    assert sorted(receipts.collect()) == [("other.csv", None, 4), ("same.csv", 1, 4)]


def test_unsafe_file_names_stay_in_dataset_folder_and_are_readable(spark, tmp_path):
    names = [
        "../../up.csv",
        "/root.csv",
        "..",
        "_SUCCESS",
        "a._COPYING_",
        "%-",
        "{a,b}",
        "%" * 200,
    ]
    uploads = [
        make_upload(n, name, SINGLE_SALE_CSV)
        for n, name in enumerate([*names, "a.gz", "b.BZ2"])
    ]
    land_uploads(make_dataframe(spark, uploads, UPLOADS), str(tmp_path))
    assert len(read_folder_contents(tmp_path / "train")) == len(uploads)
    records = read_records(spark, str(tmp_path / "train"), SALES).collect()
    assert sorted(row.file_name for row in records) == sorted(
        row["file_name"] for row in uploads
    )


def test_partial_write_is_not_treated_as_landed(spark, tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            if chunk := super().read(size):
                return chunk
            raise OSError("the executor went away")

    with pytest.raises(OSError):
        target = TaskPath.from_uri(tmp_path.as_uri()) / "train/a.csv"
        target.create(FailingStream(SINGLE_SALE_CSV.encode()))
    assert read_records(spark, str(tmp_path / "train"), SALES).isEmpty()

    land_uploads(
        make_dataframe(spark, [make_upload(1, "a.csv", SINGLE_SALE_CSV)], UPLOADS),
        str(tmp_path),
    )
    assert read_records(spark, str(tmp_path / "train"), SALES).count() == 1


def test_land_folder_is_idempotent_and_requires_all_datasets(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "source"
    landing_dir = tmp_path / "landing"
    source_dir.mkdir()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        land_folder(spark, str(source_dir), str(landing_dir))

    for content in ("first", "changed"):
        for dataset in CSV_DATASETS:
            (source_dir / f"{dataset}.csv").write_text(content)
        receipts = land_folder(spark, str(source_dir), str(landing_dir)).select(
            "dataset", "n_bytes"
        )
        assert sorted(receipts.collect()) == [
            (dataset, 5) for dataset in sorted(CSV_DATASETS)
        ]
        assert read_folder_contents(landing_dir / "test") == {"test.csv": b"first"}
        monkeypatch.setattr(landing, "TaskPath", make_unreadable_path_class())


def test_multi_file_dataset_lands_incrementally(spark, tmp_path):
    source_dir = tmp_path / "source"
    landing_dir = tmp_path / "landing"
    (source_dir / "train").mkdir(parents=True)
    for name in (
        "test.csv",
        "sample_submission.csv",
        "train/_SUCCESS",
        "train/empty.csv",
    ):
        (source_dir / name).touch()
    for month in ("january", "february"):
        (source_dir / f"train/{month}.csv").write_text(SINGLE_SALE_CSV)
        receipts = land_folder(spark, str(source_dir), str(landing_dir))

    assert receipts.count() == receipts.select("file_name").distinct().count() == 5
    assert set(read_folder_contents(landing_dir / "train")) == {
        "empty.csv",
        "january.csv",
        "february.csv",
    }
