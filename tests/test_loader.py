import os

import pytest

from matchlab.sources import deliveries, loader
from matchlab.sources.tables import read_table
from tests.oracle import assert_same


def _tables(spark, d):
    return read_table(spark, d, "match_rows"), read_table(spark, d, "season_files")


@pytest.fixture(params=["sf0.01", "odd"])
def any_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_loaded_matches_equal_sql(spark, any_dir):
    mr, sf = _tables(spark, any_dir)
    n = assert_same(loader.load_season_files(mr, sf), any_dir, loader.LOADED_MATCHES_SQL)
    assert n > 0


def test_quarantine_equal_sql_and_complements_matches(spark, any_dir):
    mr, sf = _tables(spark, any_dir)
    q = loader.quarantine_bad_lines(mr, sf)
    assert_same(q, any_dir, loader.QUARANTINED_LINES_SQL)
    kept = loader.load_season_files(mr, sf).count()
    lines = deliveries.scan_season_files(mr, sf).count()
    assert kept + q.count() == lines


def test_parsed_dates_equal_sql(spark, any_dir):
    mr, sf = _tables(spark, any_dir)
    assert_same(loader.parse_match_dates(mr, sf), any_dir, loader.PARSED_DATES_SQL)


def test_scan_tag_union_equal_sql(spark, any_dir):
    mr, sf = _tables(spark, any_dir)
    assert_same(deliveries.scan_season_files(mr, sf), any_dir, deliveries.SCANNED_LINES_SQL)
    assert_same(deliveries.tag_source_file(mr, sf), any_dir, deliveries.TAGGED_LINES_SQL)
    assert_same(deliveries.union_seasons(mr, sf), any_dir, deliveries.HEADER_ALIGNMENT_SQL)
    assert_same(deliveries.odds_columns(sf), any_dir, deliveries.PRICE_COLUMN_NAMES_SQL)
    assert_same(deliveries.price_quality_report(mr, sf), any_dir, deliveries.PRICE_QUALITY_SQL)
    assert_same(deliveries.delivery_changes(mr, sf), any_dir, deliveries.DELIVERY_CHANGES_SQL)


def test_scan_fails_without_deliveries(spark, small_dir):
    mr, sf = _tables(spark, small_dir)
    with pytest.raises(FileNotFoundError):
        deliveries.scan_season_files(mr, sf.limit(0))


def test_date_formats(spark):
    from pyspark.sql import functions as F
    from matchlab.functions.dates import parse_match_date
    df = spark.createDataFrame(
        [("2021-08-14",), ("14/08/2021",), ("14/08/21",), ("14/08/93",), (" 1/8/2021 ",),
         ("31/02/2021",), ("08/14/2021",), ("2021/08/14",), ("",), (None,), ("14-08-2021",)], "d string")
    got = [r[0] for r in df.select(parse_match_date(F.col("d")).cast("string")).collect()]
    assert got == ["2021-08-14", "2021-08-14", "2021-08-14", "1993-08-14", "2021-08-01",
                   None, None, None, None, None, None]
