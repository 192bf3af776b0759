from tessera.sources.growing_text import GrowingTextReader, growing_lines
from tessera.streaming.points import LOGGED_SCHEMA, point_log_ingest
from tessera.streaming.runtime import read_batches, run_to_end, write_batch


def test_chunks_of_any_size_give_each_line_once(tmp_path):
    path = tmp_path / "log"
    lines = ["", "a", "béta", "x" * 40, "", "end"]
    path.write_text("\n".join(lines) + "\nunfinished")
    for size in range(1, 60):
        reader = GrowingTextReader(str(path), size)
        chunks = reader.partitions(reader.initialOffset(), reader.latestOffset())
        assert [x for c in chunks for b in reader.read(c) for x in b.column(0).to_pylist()] == lines
    path.write_text("no line yet")
    assert GrowingTextReader(str(path), 9).latestOffset() == {"byte": 0}


def test_appended_lines_are_read_exactly_once(spark, tmp_path):
    path, run = tmp_path / "log", str(tmp_path / "run")
    seen = []
    for text in ("one\ntw", "o\n", "", "three\nfour\nfi"):
        with path.open("a") as log:
            log.write(text)
        run_to_end(growing_lines(spark, str(path), 4), lambda rows, i: write_batch(rows, f"{run}/rows", i), run)
        seen.append(sorted(r.value for r in read_batches(spark, f"{run}/rows", rows_schema(spark)).collect()))
    assert seen == [["one"], ["one", "two"], ["one", "two"], ["four", "one", "three", "two"]]


def rows_schema(spark):
    return spark.createDataFrame([], "value string").schema


def test_lines_that_are_no_point_are_set_aside(spark, tmp_path):
    # made-up lines, most of them malformed on purpose
    bad = ["1\t2", "", "\t1,2", "1\t1,", "1\t1,.5", "1e999\t1,2", "1\t1,2\t", "NaN\t1,2"]
    (tmp_path / "log").write_text("\n".join(["-1.5\t1,2E1", "-1.5\t1,2E1", *bad]) + "\n")
    out = point_log_ingest(spark, str(tmp_path / "log"), 2, str(tmp_path / "run")).collect()
    assert [(r.label, r.features) for r in out] == [(-1.5, [1.0, 20.0])] * 2
    kept = read_batches(spark, f"{tmp_path}/run/points", LOGGED_SCHEMA).filter("label is null").collect()
    assert sorted(r.line for r in kept) == sorted(bad)
