import math

import pytest
from pyspark.sql import functions as F

from blockroll.functions.growth import relative_index, with_growth
from blockroll.functions.text import build_geoid, is_whole_number_text, parse_whole, repair_text

INF = float("inf")


def test_growth_examples(spark):
    df = spark.createDataFrame([(100, 110, 121), (0, 5, 5), (0, 0, 0), (10, 0, 0)], "HU_20 long, HU_24 long, HU_25 long")
    rows = with_growth(df).orderBy("HU_20", "HU_24").collect()
    by = {(r.HU_20, r.HU_24): r for r in rows}
    r = by[(100, 110)]
    assert r.hgi_20_24 == pytest.approx(1.1)
    assert r.cagr_20_24 == pytest.approx(0.022256, abs=1e-6)
    assert r.agr_25 == pytest.approx(0.1)
    assert r.cagr_20_25 == pytest.approx(0.036411, abs=1e-6)
    r = by[(0, 5)]
    assert r.hgi_20_24 == INF and r.cagr_20_24 == INF and r.agr_25 == 0.0 and r.cagr_20_25 == INF
    r = by[(0, 0)]
    assert all(math.isnan(x) for x in (r.hgi_20_24, r.cagr_20_24, r.agr_25, r.cagr_20_25))
    r = by[(10, 0)]
    assert r.hgi_20_24 == 0.0 and r.cagr_20_24 == -1.0 and math.isnan(r.agr_25) and r.cagr_20_25 == -1.0
    assert r.hg_20_24 == -10


def test_relative_index_examples(spark):
    pairs = [(1.1, 1.05), (1.1, 0.95), (1.1, 1.0), (1.0, 1.0), (1.0, 0.95), (1.1, None)]
    df = spark.createDataFrame(pairs, "c double, p double")
    got = [r.i for r in df.select(relative_index(F.col("c"), F.col("p"), False).alias("i")).collect()]
    assert got[0] == pytest.approx(200) and got[1] == pytest.approx(-200)
    assert got[2] == INF and math.isnan(got[3]) and got[4] == 0 and got[5] is None


def test_parse_takes_plain_decimals_only(spark):
    texts = ["12d", "0x1p3", "12\n", "9007199254740993", "1e3", "+7", ".5", "1f"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(parse_whole(F.col("t")).alias("v")).collect()] == [
        None, None, 12, 9007199254740993, 1000, 7, 0, None]
    assert [r.w for r in df.select(is_whole_number_text(F.col("t")).alias("w")).collect()] == [
        False, False, False, True, False, True, False, False]


def test_parse_and_ids(spark):
    df = spark.createDataFrame([("x",), ("3.7",), ("-3.7",), ("12",), ("NA",), (None,)], "t string")
    assert [r.v for r in df.select(parse_whole(F.col("t")).alias("v")).collect()] == [None, 3, -3, 12, None, None]
    one = spark.createDataFrame([("35039", "0001.02", "1000")], "c string, t string, b string")
    assert one.select(build_geoid(F.col("c"), F.col("t"), F.col("b"))).first()[0] == "350390001021000"


def test_text_repair_and_latin1(spark):
    df = spark.createDataFrame([(bytearray(b"E\xf1a"),)], "b binary")
    row = df.select(F.decode("b", "ISO-8859-1").alias("latin"),
                    repair_text(F.col("b").cast("string")).alias("fixed")).first()
    assert row.latin == "Eña"
    assert row.fixed == "E?a"


def test_release_of_a_count_file_needs_no_pattern_search(spark):
    from blockroll.operators import counts
    from inputs import count_line, table
    lines = [count_line("20", stamp, "200010001001000", "3") for stamp in ("062022", "072024", "072025", "122024")]
    lines += [(f"20_Kansas_072025{end}", *lines[0][1:]) for end in (".txt.gz", ".TXT", "")]
    kept = counts.kept_lines(table(spark, "block_counts", lines))
    assert sorted(r.vintage for r in kept.collect()) == ["20", "24", "25"]
    assert "regexp" not in kept._jdf.queryExecution().optimizedPlan().toString().lower()
