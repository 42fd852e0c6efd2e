"""CSV exports written here by hand; the records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from customer_value.sources.csv_exports import UnknownHeader, read_csv_exports

OLDER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
AT = dt.datetime(2010, 12, 1, 8, 26)


def exports(folder, **files):
    for name, text in files.items():
        (folder / name).mkdir(parents=True)
        (folder / name / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def rows(spark, path, **options):
    return sorted(map(tuple, read_csv_exports(spark, path, **options).collect()), key=str)


def test_columns_are_matched_by_each_files_header(spark, tmp_path):
    path = exports(
        tmp_path / "in",
        older=OLDER + '\r\n536365,85123A," HEART, ""white""\r\nT\n ",6,2010-12-01 08:26:00,2.55,17850,UK\r\n536365,85123A,"",-1e3,2010-12-01 08:26,0,,\r\n',
        newer='﻿"Country",Note,CustomerID,InvoiceNo,Quantity,UnitPrice,StockCode,InvoiceDate,Description\nÎle,x,17850.0,C1,NaN,"",00\\7,,caf\\é\n',
        header=OLDER + "\n",
        empty="",
    )
    got = [tuple("NaN" if x != x else x for x in r) for r in rows(spark, path)]
    assert got == [
        ("536365", "85123A", ' HEART, "white"\r\nT\n ', 6.0, AT, 2.55, 17850, "UK"),
        ("536365", "85123A", "", -1000.0, AT, 0.0, None, None),
        ("C1", "00\\7", "caf\\é", "NaN", None, None, 17850, "Île"),
    ]


def test_other_ways_to_write_times(spark, tmp_path):
    path = exports(tmp_path / "in", us=OLDER + "\n1,A,b,1,12/1/2010 8:26,1,5,UK\n")
    assert rows(spark, path, timestamp_format="M/d/yyyy H:mm") == [("1", "A", "b", 1.0, AT, 1.0, 5, "UK")]
    with pytest.raises(Exception, match="invoice_ts can't be read"):
        rows(spark, path)


def test_missing_columns_stop_the_job(spark, tmp_path):
    lacking = exports(tmp_path / "a", good=OLDER + "\n", bad=OLDER.replace("Price", "Cost") + "\n")
    with pytest.raises(UnknownHeader, match="price"):
        read_csv_exports(spark, lacking)
    twice = exports(tmp_path / "b", bad=OLDER + ",InvoiceNo\n")
    with pytest.raises(UnknownHeader, match="invoice"):
        read_csv_exports(spark, twice)


@pytest.mark.parametrize("record", ["1,A,b,six,2010-12-01 08:26:00,1,5,UK", "1,A,b,6,2010-12-01 08:26:00,1,5.5,UK", "1,A,b,6", "1,A,b,6,2010-12-01 08:26:00,1,5,UK,more"])
def test_unreadable_records_stop_the_job(spark, tmp_path, record):
    with pytest.raises(Exception, match="can't be read|MALFORMED|[Mm]alformed"):
        rows(spark, exports(tmp_path / "in", bad=f"{OLDER}\n{record}\n"))


def test_a_folder_without_exports_has_no_rows(spark, tmp_path):
    assert rows(spark, exports(tmp_path / "in", empty="")) == []
