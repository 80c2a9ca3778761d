"""Long numbers, reloads and dumps that a careless reader would cut short."""

import datetime as dt

from pyspark.sql import functions as F

from salesframe.functions.exprs import is_natural, is_positive
from salesframe.functions.forms import target_number
from salesframe.plans import reporting
from salesframe.sources.dump import parse_dump, read_dump
from salesframe.sources.sink import write_table


def test_long_numbers(spark):
    texts = ["9" * 40, "-1", "-0", "1.5", "0.00000000001", "0", "1234567890123456789", "٣", "+7"]  # made-up form input
    rows = spark.createDataFrame([(x,) for x in texts], "target string").select(
        is_natural("target"), is_positive("target"), target_number()).collect()
    assert [r[0] for r in rows] == [True, False, True, False, False, True, True, False, True]
    assert [r[1] for r in rows] == [True, False, False, True, True, False, True, False, True]
    assert rows[6][2] == 1234567890123456789 and rows[0][2] is None


def test_replacing_a_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(5), path)
    write_table(spark.range(7), path, replace=True)
    assert spark.read.parquet(path).count() == 7


def test_page_counts(spark, sf0001):
    rows = {r.listing: r for r in reporting.page_counts(spark, sf0001).collect()}
    orders = reporting.order_history(spark, sf0001).groupBy("customerNumber").count().agg(F.max("count")).first()[0]
    assert rows["orders"].row_count == orders and rows["orders"].page_count == -(-orders // 7)
    assert rows["catalog"].page_count >= 1 and len(rows) == 3


def test_dump_over_lines_with_odd_strings(spark, tmp_path):
    long = "x" * 100_000
    text = (f"-- a comment\nINSERT INTO `payments`\n  (`customerNumber`, `checkNumber`)\nVALUES\n(1, 'a\\\\nb\\n\\0''c\\'),(;'),\n(2,'{long}'), (3, 'x' 'y'),\n(NULL, '');\n"
            "INSERT INTO payments (customerNumber) VALUES (5),(6,7);\n")
    (tmp_path / "d.sql").write_text(text)
    rows = parse_dump(read_dump(spark, str(tmp_path / "d.sql"))).orderBy("tuple_no").collect()
    assert [r.tuple_no for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r["values"] for r in rows] == [["1", "a\\nb\n\0'c'),(;"], ["2", long], None, [None, ""], ["5"], None]
    assert [r.parse_ok for r in rows] == [True, True, False, True, True, False]


def test_tuples_are_numbered_through_all_files(spark, tmp_path):
    for name, values in (("a.sql", "(1),(2)"), ("b.sql", "(3)")):
        (tmp_path / name).write_text(f"INSERT INTO payments (customerNumber) VALUES {values};\n")
    rows = parse_dump(read_dump(spark, str(tmp_path))).orderBy("tuple_no").collect()
    assert [(r.tuple_no, r["values"]) for r in rows] == [(1, ["1"]), (2, ["2"]), (3, ["3"])]
