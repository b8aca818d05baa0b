"""Column functions: dates, pass types, keys and the CSV line splitter."""

import datetime as dt

import pytest

import brute
from turnstile.functions import card_key, parse_day_month_year, pass_hours, poi_key, swipe_key
from turnstile.sources.files import lines_to_fields

DATES = [
    ("01-07-15", dt.date(2015, 7, 1)),
    ("01/07/2015", dt.date(2015, 7, 1)),
    ("05.06.98", dt.date(2098, 6, 5)),
    ("29-02-16", dt.date(2016, 2, 29)),
    ("29-02-15", None),
    ("31-02-15", None),
    ("30-02-17", None),
    ("2016-08-09", None),
    ("2018-05-21", None),
    ("1/7/15", None),
    ("3/9/16", None),
    ("00-00-00", None),
    ("", None),
    (" 01-07-15", None),
    ("01-07-15 ", None),
    ("01-07-15\n", None),
    ("01-13-15", None),
    ("01-07-0000", None),
    ("01x07y15", dt.date(2015, 7, 1)),
    ("0a-07-15", None),
    ("31-12-1999", dt.date(1999, 12, 31)),
    ("29-02-2000", dt.date(2000, 2, 29)),
    ("29-02-2100", None),
    ("01-07-155", None),
    ("29-02-00", dt.date(2000, 2, 29)),
    ("01-01-0001", dt.date(1, 1, 1)),
    ("31/04/2019", None),
    ("+1-01-15", None),
    ("01-+1-15", None),
    ("01-01-1\uff15", None),
    ("\u0660\u0661-\u0660\u0661-\u0661\u0665", None),
    ("01\n07\n15", dt.date(2015, 7, 1)),
    (None, None),
]


def test_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_day_month_year("t")).collect()]
    assert got == [want for _, want in DATES]
    assert got == [brute.parse_date(t) for t, _ in DATES]


PRODUCTS = [("24 Ore", "24"), ("VC48", "48"), ("pass-72h", "72"), ("promo48-1224", "24"),
            ("pass-48-2024", "24"), ("weekly", None), ("card", None), ("", None), (None, None),
            ("72-48", "48")]


def test_pass_types(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRODUCTS], "t string")
    got = [r[0] for r in df.select(pass_hours("t")).collect()]
    assert got == [want for _, want in PRODUCTS]


def test_keys(spark):
    df = spark.createDataFrame([("0A1B", dt.date(2015, 7, 1), "09:00:00", "Casa  dei Mercanti ")],
                               "card_id string, d date, t string, p string")
    row = df.select(swipe_key("card_id", "d", "t"), card_key("card_id"), poi_key("p")).first()
    assert tuple(row) == ("swipe_0A1B_20150701_090000", "card_0A1B", "POI_CasadeiMercanti")


LINES = [
    "a,b,c",
    "a,,c,",
    ",",
    "x",
    "garbage;line;123",
    '01-07-15,09:00:00,"Casa ""La Meridiana""",70,C1,01-07-15,1,,24 Ore',
    '01-07-15,09:00:00,"Museo delle Carte, Ala Nord",66,C1,01-07-15,1,,24 Ore\r',
    'a,b"c,d',
    '"open quote, runs to end',
    '"closed"tail,x',
    '""',
    '"",""',
    "\r",
    "",
    "a,b\r\r",
    "1,2,3,4,5,6,7,8,9,10,11",
]


def test_split_lines_handmade(spark):
    # Lines made up for the test: quoting, blanks, junk and carriage returns.
    lines = spark.createDataFrame([(i, 2019, t) for i, t in enumerate(LINES)],
                                  "line_no long, file_year int, line string")
    got = sorted(tuple(r) for r in lines_to_fields(lines).collect())
    want = sorted(brute.scan_lines([(i, 2019, t) for i, t in enumerate(LINES)]))
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_split_lines_of_delivered_file(spark, data_root, tables):
    lines = spark.read.parquet(f"{data_root}/{tables}/swipe_lines.parquet")
    got = sorted(tuple(r) for r in lines_to_fields(lines).collect())
    raw = [(r.line_no, r.file_year, r.line) for r in lines.collect()]
    assert got == sorted(brute.scan_lines(raw))


def test_scale_conf_sizes_partitions_to_the_input():
    from turnstile.session import TASK_BYTES, scale_conf
    assert scale_conf(10 * 2**20)["spark.sql.shuffle.partitions"] == "200"
    assert int(scale_conf(1000 * TASK_BYTES)["spark.sql.shuffle.partitions"]) == 1000
    big = scale_conf(100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "40000"
    assert int(big["spark.sql.files.maxPartitionBytes"]) * 100_000 >= 100 * 2**40
    assert scale_conf(10 * 2**30)["spark.sql.files.maxPartitionBytes"] == str(TASK_BYTES)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(TASK_BYTES)
