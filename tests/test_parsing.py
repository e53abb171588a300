"""Which texts count as numbers, and that blank text alone becomes NULL. The values are made up."""

from pyspark.sql import functions as F

from bankmart.functions.parsing import blank_to_null, is_bad_number, parse_date_text, parse_number


def test_only_plain_numbers_are_read(spark):
    texts = ["1 234,5", "-7.", "+.5", "12d", "1f", "NaN", "Infinity", "1e5", "1.2.3", " ", None]
    frame = spark.createDataFrame([(x,) for x in texts], "x string")
    found = frame.select(parse_number("x", "double"), is_bad_number("x", "double")).collect()
    assert [r[0] for r in found] == [1234.5, -7.0, 0.5] + [None] * 8
    assert [r[1] for r in found] == [False] * 3 + [True] * 6 + [False] * 2


def test_padded_text_stays(spark):
    frame = spark.createDataFrame([("  a b ",), ("  ",), (None,)], "x string")
    assert [r[0] for r in frame.select(blank_to_null(F.col("x"))).collect()] == ["  a b ", None, None]


def test_each_date_is_read_by_its_own_layout(spark):
    texts = ["2018-01-02", " 02.01.2018 ", "02-01-2018", "02/01/2018", "2018-13-01", "31.02.2018", "2.1.2018", "2018.01.02", "x", " ", None]
    frame = spark.createDataFrame([(x,) for x in texts], "x string")
    found = [r[0] for r in frame.select(parse_date_text("x").cast("string")).collect()]
    assert found == ["2018-01-02"] * 4 + [None] * 7


def test_a_date_is_not_tried_in_every_layout(spark, capfd):
    spark.createDataFrame([("02/01/2018",)], "x string").select(parse_date_text("x")).explain(True)
    assert "coalesce(" not in capfd.readouterr().out.lower()
