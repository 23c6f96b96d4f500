"""A new area is put in place as a whole; later writes replace only their batches."""

import os

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.operators.lifecycle import write_raw_batches
from transitlake.session import run_folder
from transitlake.sources.areas import write_batch_files, write_batches
from transitlake.sources.local_files import write_files


def _lines(spark, batch: str, route: str):
    # A line made up for these tests, with a line break in a value.
    row = ("f", batch, "2024-01-05", "Bus", route, "08:00", "08:30", "10", "A\nB", "", None)
    return spark.createDataFrame([row], ", ".join(f"{c} string" for c in ["feed", "batch", *RAW_COLUMNS]))


def test_write_batches_tells_whether_the_area_is_new(spark):
    root = run_folder(spark, "new-area") + "/processed"
    assert write_batches(_lines(spark, "b1", "R1"), root) is True
    assert write_batches(_lines(spark, "b2", "R2"), root) is False
    root = root.removeprefix("file:")
    assert os.listdir(os.path.dirname(root)) == ["processed"]
    assert sorted(os.listdir(f"{root}/feed=f")) == ["batch=b1", "batch=b2"]


def test_write_batch_files_replaces_files_of_the_same_name(spark):
    root = run_folder(spark, "new-files") + "/raw"
    assert write_batch_files(_lines(spark, "b1", "R1"), root) is True
    assert write_batch_files(_lines(spark, "b1", "R2"), root) is False
    with open(f"{root.removeprefix('file:')}/f/b1") as file:
        assert "R2" in file.read()


def test_raw_batches_read_back_as_written(spark):
    root = run_folder(spark, "read-back") + "/raw"
    for batch in ("b1", "b2"):
        lines = _lines(spark, batch, "R1")
        assert write_raw_batches(spark, lines, root).collect() == lines.collect()


def test_tasks_write_one_file_for_each_batch_in_order(spark, tmp_path):
    rows = [("f", f"b{n // 3}", str(n)) for n in range(9)]
    lines = spark.createDataFrame(rows, "feed string, batch string, value string").coalesce(1)
    found = {}
    for row in write_files(lines, str(tmp_path / "new"), "head"):
        with open(row["path"]) as file:
            found[row["batch"]] = file.read()
    assert found == {f"b{n}": f"head\n{3 * n}\n{3 * n + 1}\n{3 * n + 2}\n" for n in range(3)}
