import pytest
from pyspark.errors import NumberFormatException

from tessera.sources import lines as L


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_ratings(spark):
    # made-up rating lines; the fourth field is ignored
    df = L.parse_ratings(_lines(spark, ["7\t42\t4\t880000000", "1\t2\t5"]))
    assert [tuple(r) for r in df.collect()] == [(7, 42, 4.0), (1, 2, 5.0)]
    bad = _lines(spark, ["7\t42\tx"])
    assert L.parse_ratings(bad, on_error="drop").count() == 0
    with pytest.raises(Exception):
        L.parse_ratings(bad).collect()


@pytest.mark.parametrize("parse,line", [(L.parse_ratings, "7\t42"), (L.parse_ratings, ""), (L.parse_purchases, "Ann,Headphones"),
                                        (L.parse_points, "1.5")])
def test_missing_fields_are_malformed(spark, parse, line):
    # made-up lines that end too early
    assert parse(_lines(spark, [line]), on_error="drop").count() == 0
    with pytest.raises(NumberFormatException):
        parse(_lines(spark, [line])).collect()


def test_corpus_keeps_empty_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("two\nlines é\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("")
    got = {r.path.rsplit("/", 1)[1]: r.text for r in L.read_corpus(spark, str(tmp_path)).collect()}
    assert got == {"a.txt": "two\nlines é\n", "b.txt": ""}


def test_parse_items_and_genres(spark):
    # made-up catalogue lines, one with a quote and a Latin-1 letter in the title
    items = L.parse_items(_lines(spark, ['42|Some "Film" (1995)|x||y|0|1|1', "43|Café|||"])).collect()
    assert items[0].item_id == 42 and items[0].flags == ["0", "1", "1"] and items[0].title == 'Some "Film" (1995)'
    assert items[1].flags == []
    genres = L.parse_genres(_lines(spark, ["Action|1", "", "Drama|0"])).collect()
    assert [(g.genre_idx, g.genre) for g in genres] == [(1, "Action"), (0, "Drama")]


def test_parse_pages(spark):
    # made-up page lines: a header and one data line
    line = '"http://a.example"\t"1"\t"{}"\t"sports"\t"0.7"\t"?"\t"-1"\t"1"'
    df = L.parse_pages(_lines(spark, ['"url"\t"x"', line])).collect()
    assert len(df) == 1
    assert df[0].url == "http://a.example" and df[0].category == "sports"
    assert df[0].raw_features == ["0.7", "?", "-1"] and df[0].label == "1"


def test_parse_purchases_and_points(spark):
    # made-up purchase and point lines
    p = L.parse_purchases(_lines(spark, ["Ann,Headphones,5.49"])).collect()[0]
    assert (p.user, p.product, p.price) == ("Ann", "Headphones", 5.49)
    pts = L.parse_points(_lines(spark, ["1.5\t0.2,-0.7,1.1", "2\t1,x"]), on_error="drop").collect()
    assert len(pts) == 1 and pts[0].label == 1.5 and pts[0].features == [0.2, -0.7, 1.1]
    unl = L.parse_points(_lines(spark, ["1.5\t0.2,-0.7"]), with_label=False).collect()[0]
    assert "label" not in unl.asDict()


def test_small_helpers(spark):
    from pyspark.sql import functions as F

    from tessera.functions.strings import format_time, format_values
    from tessera.operators.relational import take_rows, union_reports
    df = spark.createDataFrame([(3, 0.5), (1, 0.25), (2, 1.0)], "x int, p double")
    assert [r.x for r in take_rows(df, [F.col("x")], 2, offset=1).collect()] == [2, 3]
    assert union_reports(df, df).count() == 6
    row = df.select(format_time(F.lit(0)).alias("t"), format_values("%d: %.1f%%", F.col("x"), F.col("p") * 100)
                    .alias("s")).orderBy("s").first()
    assert row.t == "1970-01-01 00:00:00" and row.s == "1: 25.0%"


def test_stream_lines_from_text_files(spark):
    import os
    import tempfile

    from tessera.sources.lines import parse_purchases
    from tessera.streaming.runtime import stream_lines
    folder = tempfile.mkdtemp(prefix="tessera-lines-")
    os.makedirs(f"{folder}/in")
    # made-up purchase lines
    with open(f"{folder}/in/a.txt", "w") as fh:
        fh.write("Ann,Headphones,5.49\nBob,Kettle,9.99\n")
    parsed = parse_purchases(stream_lines(spark, "text", path=f"{folder}/in"))
    q = (parsed.writeStream.format("parquet").option("path", f"{folder}/out")
         .option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted(spark.read.parquet(f"{folder}/out").select("user", "price").collect())
    assert [(r.user, r.price) for r in rows] == [("Ann", 5.49), ("Bob", 9.99)]
