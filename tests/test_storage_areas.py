"""An area of hand-written files, as operators deliver them: no batch is lost or misread."""

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.operators import lifecycle, trips
from transitlake.session import run_folder
from transitlake.sources import areas
from transitlake.streaming import trip_streams

HEADER = ",".join(RAW_COLUMNS)
LINE = "2023-01-02,Bus,Route_1,08:00,08:30,77,Station_1,Station_2,3"
SWAPPED = HEADER.replace("Passengers", "?").replace("Delay", "Passengers").replace("?", "Delay")
FILES = {
    "data-01.csv": f"{HEADER}\n{LINE}\n",
    "data-02.csv": "﻿ " + HEADER.replace(",", " , ") + "\r\n" + LINE + "\r\n",
    "data-03.csv": f"{SWAPPED}\n{LINE.replace('77', '?').replace(',3', ',77').replace('?', '3')}\n",
    "data-04.csv": f"Comment,{HEADER.lower()}\nlate,{LINE}\n",
    "data-05.csv": "",
    "data#6 (1).csv": f"{HEADER}\n{LINE}\n",
    "data-07.csv": f"Date,Route\n2023-01-02,Route_1\n",
}


def test_plain_files_are_read_by_header(spark, tmp_path):
    (tmp_path / "raw" / "007").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / "raw" / "007" / name).write_text(text, encoding="utf-8", newline="")
    root = str(tmp_path / "raw")
    listing = areas.list_area(spark, root, "raw")
    assert {(r["feed"], r["name"]) for r in listing.collect()} == {("007", name) for name, text in FILES.items() if text}
    done = lifecycle.process_pending(spark, root, str(tmp_path / "processed")).collect()
    good = set(FILES) - {"data-05.csv", "data-07.csv"}
    assert {(r["feed"], r["batch"], r["Passengers"], r["Delay"], str(r["Date"])) for r in done} == {
        ("007", name, 77, 3, "2023-01-02") for name in good}
    assert len(done) == len(good)


def test_written_batches_come_back_unchanged(spark):
    values = [["2023-01-01", "", None, 'say "x", y', " z ", "1", "S", "S", "0"], [None] * 8 + ["5"]]
    rows = [("f=1/%", "a#b?.csv", *v) for v in values]
    frame = spark.createDataFrame(rows, "feed string, batch string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    back = lifecycle.write_raw_batches(spark, frame, run_folder(spark, "test-area") + "/raw")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_line_breaks_in_values_come_back(spark, tmp_path):
    rows = [("f", "b.csv", "2023-01-01", "Bus", "a\nb", "x\r\ny", "", "1", 'S "1"\n', "S", "0"), ("f", "b.csv", *LINE.split(","))]
    frame = spark.createDataFrame(rows, "feed string, batch string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    back = lifecycle.write_raw_batches(spark, frame, run_folder(spark, "test-area") + "/raw").collect()
    want = [tuple(v or None for v in r) for r in rows]
    assert sorted((tuple(v or None for v in r) for r in back), key=str) == sorted(want, key=str)
    (tmp_path / "f").mkdir()
    (tmp_path / "f" / "b.csv").write_text(f'{HEADER}\n{LINE.replace("Route_1", chr(34) + "a" + chr(10) + "b" + chr(34))}\n')
    listed = areas.batch_files(spark, str(tmp_path))
    assert [r["Route"] for r in lifecycle.read_listed(spark, str(tmp_path), listed, multiline=True).collect()] == ["a\nb"]


def test_streamed_batch_with_a_plus_sign_is_enriched(spark, tmp_path):
    (tmp_path / "raw" / "f").mkdir(parents=True)
    (tmp_path / "raw" / "f" / "data+1 2.csv").write_text(f"{HEADER}\n{LINE}\n")
    done = str(tmp_path / "processed")
    trip_streams.enrich_stream(spark, str(tmp_path / "raw"), done, str(tmp_path / "checkpoint")).awaitTermination()
    assert [(r["feed"], r["batch"]) for r in areas.batch_files(spark, done).collect()] == [("f", "data+1 2.csv")]


def test_any_number_of_further_columns(spark, tmp_path):
    """Twenty columns before the expected ones, beside a file without any: both are read, in batch and stream."""
    (tmp_path / "raw" / "f").mkdir(parents=True)
    more = [f"x{n}" for n in range(20)]
    (tmp_path / "raw" / "f" / "wide[1].csv").write_text(f"{','.join(more)},{HEADER}\n{','.join(more)},{LINE}\n")
    (tmp_path / "raw" / "f" / "plain.csv").write_text(f"{HEADER}\n{LINE}\n")
    root = str(tmp_path / "raw")
    trip_streams.enrich_stream(spark, root, str(tmp_path / "streamed"), str(tmp_path / "checkpoint")).awaitTermination()
    for done in (lifecycle.process_pending(spark, root, str(tmp_path / "processed")), lifecycle.read_listed(
            spark, str(tmp_path / "streamed"), areas.batch_files(spark, root), lifecycle.PROCESSED_SCHEMA)):
        assert sorted((r["batch"], r["Passengers"], r["Delay"]) for r in done.collect()) == [
            ("plain.csv", 77, 3), ("wide[1].csv", 77, 3)]


def test_unknown_columns_pass_through_and_unusable_files_are_reported(spark, tmp_path):
    (tmp_path / "raw" / "f").mkdir(parents=True)
    files = {"a.csv": f"Comment,{HEADER},Year,,_dh\n\"\",{LINE},y,z,q\n", "b.csv": f"{SWAPPED},COMMENT\n{LINE}, late \n",
             "c.csv": f"{HEADER},Delay\n{LINE},4\n", "d.csv": "Date\nx\n", "e.csv": f"{HEADER}\n{LINE}\n", "g.csv": "\n"}
    for name, text in files.items():
        (tmp_path / "raw" / "f" / name).write_text(text)
    done, rejected = lifecycle.enrich_by_header(spark, str(tmp_path / "raw"), str(tmp_path / "processed"))
    assert {r["batch"]: (r["Comment"], r["Delay"], r["Year"], r["Year_11"], r["column_12"], r["column_dh"]) for r in done.collect()} == {
        "a.csv": ("", 3, 2023, "y", "z", "q"), "b.csv": (" late ", 77, 2023, None, None, None), "e.csv": (None, 3, 2023, None, None, None)}
    assert {r["name"] for r in rejected.collect()} == {"c.csv", "d.csv", "g.csv"}


def test_a_raw_batch_is_one_file_named_as_the_batch(spark, tmp_path):
    frame = spark.createDataFrame([("f", b, *LINE.split(",")) for b in ("data-01.csv", "data-02.csv") for _ in range(3)],
                                  "feed string, batch string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    lifecycle.write_raw_batches(spark, frame, str(tmp_path / "raw"))
    before = (tmp_path / "raw" / "f" / "data-01.csv").read_text()
    assert before == "\n".join([HEADER, *[LINE] * 3]) + "\n"
    lifecycle.write_raw_batches(spark, frame.where("batch = 'data-02.csv'").limit(1), str(tmp_path / "raw"))
    assert [p.name for p in sorted((tmp_path / "raw").rglob("*")) if not p.name.startswith(".")] == ["f", "data-01.csv", "data-02.csv"]
    assert (tmp_path / "raw" / "f" / "data-01.csv").read_text() == before
    assert (tmp_path / "raw" / "f" / "data-02.csv").read_text() == f"{HEADER}\n{LINE}\n"


def _enriched(spark, root):
    done = lifecycle.read_listed(spark, root, areas.batch_files(spark, root), lifecycle.PROCESSED_SCHEMA)
    return sorted((r["batch"], r["Passengers"]) for r in done.collect())


def test_a_stopped_stream_goes_on_with_the_waiting_files(spark, tmp_path):
    (tmp_path / "raw" / "f").mkdir(parents=True)
    for n in range(5):
        (tmp_path / "raw" / "f" / f"data-{n}.csv").write_text(f"{HEADER}\n{LINE}\n")
    done = str(tmp_path / "processed")
    where = (spark, str(tmp_path / "raw"), done, str(tmp_path / "checkpoint"))
    first = trip_streams.enrich_stream(*where, max_files=2, trigger={"processingTime": "1 day"})
    while not first.lastProgress:
        first.awaitTermination(1)
    first.stop()
    before = _enriched(spark, done)
    assert len(before) == 2
    trip_streams.enrich_stream(*where, max_files=2).awaitTermination()
    assert _enriched(spark, done) == [(f"data-{n}.csv", 77) for n in range(5)]


def test_reprocessing_a_batch_leaves_its_neighbours(spark, tmp_path):
    (tmp_path / "raw" / "f").mkdir(parents=True)
    for n in range(3):
        (tmp_path / "raw" / "f" / f"data-{n}.csv").write_text(f"{HEADER}\n{LINE}\n")
    raw, done = str(tmp_path / "raw"), str(tmp_path / "processed")
    lifecycle.process_pending(spark, raw, done)

    def neighbours():
        return {(str(p), p.stat().st_mtime_ns) for p in (tmp_path / "processed").rglob("part-*") if "data-1" not in str(p)}

    before = neighbours()
    for n in range(3):  # All raw files change, one of them is reprocessed.
        (tmp_path / "raw" / "f" / f"data-{n}.csv").write_text(f"{HEADER}\n{LINE.replace('77', '78')}\n")
    chosen = spark.createDataFrame([("f", "data-1.csv")], "feed string, batch string")
    assert [r["Passengers"] for r in lifecycle.reprocess_batches(spark, raw, done, chosen).collect()] == [78]
    assert len(before) == 2 and neighbours() == before
    assert _enriched(spark, done) == [("data-0.csv", 77), ("data-1.csv", 78), ("data-2.csv", 77)]


def test_batches_are_written_without_checksum_files(spark, tmp_path):
    frame = spark.createDataFrame([("f", f"{n}.csv", *LINE.split(",")) for n in range(3)],
                                  "feed string, batch string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    areas.write_batches(frame, str(tmp_path / "folders"))
    areas.write_batches(frame, str(tmp_path / "folders"))
    areas.write_batch_files(frame, str(tmp_path / "files"))
    trips.quarantine_lines(frame, str(tmp_path / "checked"))
    assert {p.name for p in (tmp_path / "files" / "f").iterdir()} == {"0.csv", "1.csv", "2.csv"}
    assert len([*tmp_path.rglob("part-*")]) == 6
    assert [*tmp_path.rglob("*.crc")] == []
