"""Test CSV parsing. All file contents are synthetic, and some are intentionally malformed."""

import csv
import gzip
from itertools import product

import pyarrow as pa
import pytest

from taxloom.functions.csv_fields import count_fields, split_fields
from taxloom.sources.csv_files import CsvFile, build_manifest, read_csv_files
from tests.support import settings, to_sorted_tuples


def read(spark, *paths):
    files = [
        CsvFile(file_id, str(path), 2014) for file_id, path in enumerate(paths, start=1)
    ]
    return read_csv_files(spark, files)


def test_split_fields_matches_python_csv_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," ', repeat=length)
    ]
    parsed_df = spark.createDataFrame(pa.table({"line": lines})).selectExpr(
        "line", split_fields("line"), count_fields("line")
    )
    for line, fields, count in parsed_df.collect():
        assert (fields, count) == (next(csv.reader([line])), len(fields)), line


def test_splits_very_long_quoted_lines(spark):
    lines = ['1,"' + 'a"",' * 100_000 + '",2', '"a",' * 100_000]
    fields_df = spark.createDataFrame(pa.table({"line": lines})).selectExpr(
        split_fields("line")
    )
    assert to_sorted_tuples(fields_df) == [
        (["1", 'a",' * 100_000, "2"],),
        (["a"] * 100_000 + [""],),
    ]


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a [1]*.csv").write_bytes(
        b"\xef\xbb\xbfRFC_ANON,it_aa,it_aa\r\n1,2,3\r\n4\r\n"
    )
    (tmp_path / "año 1%.csv").write_text('x,"It_Aa", td_aa,rfc_anon\n,"",5, 6')
    with gzip.open(tmp_path / "c.csv.gz", "wt") as gzip_file:
        gzip_file.write("td_aa\nNaN\n")
    raw_df = read(spark, *sorted(tmp_path.iterdir())).cells()
    assert to_sorted_tuples(
        raw_df, "delivery_id", "row_id", "rfc_anon", "it_aa", "td_aa"
    ) == [
        (1, 2, "1", "2", None),
        (1, 3, "4", None, None),
        (2, 2, " 6", None, None),
        (3, 2, None, None, "NaN"),
    ]


def test_preserves_line_order_across_input_splits(spark, tmp_path):
    lines = [
        "" if 300 < line < 700 or line % 7 == 0 else line for line in range(2, 999)
    ]
    (tmp_path / "a.csv").write_text("\n".join(map(str, ["rfc_anon", *lines])))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 150}):
        raw_df = read(spark, tmp_path / "a.csv").cells()
    expected = [
        (seq, line, str(line)) for seq, line in enumerate(filter(None, lines), start=1)
    ]
    assert to_sorted_tuples(raw_df, "row_seq", "row_id", "rfc_anon") == expected


def test_reads_directory_of_part_files_as_one_file(spark, tmp_path):
    (tmp_path / "part-2.csv").write_text("it_aa,rfc_anon\n30,3\n")
    (tmp_path / "part-1.csv").write_text("rfc_anon\n1\nrfc_anon\n")
    (tmp_path / "_SUCCESS").touch()
    raw_df = read(spark, tmp_path).cells()
    assert to_sorted_tuples(raw_df, "row_seq", "rfc_anon") == [
        (1, "1"),
        (2, "rfc_anon"),
        (3, "3"),
    ]


def test_skips_empty_lines_before_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n\r\nrfc_anon,it_aa\n\n1,2\n")
    raw_df = read(spark, tmp_path / "a.csv").cells()
    assert to_sorted_tuples(raw_df, "row_seq", "row_id", "rfc_anon", "it_aa") == [
        (1, 5, "1", "2")
    ]


def test_handles_missing_files_empty_files_and_extra_fields(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "long.csv").write_text('rfc_anon,it_aa\n1,"2,5"\n2,3,\n')
    result = read(
        spark, *(tmp_path / name for name in ("absent.csv", "empty.csv", "long.csv"))
    )
    assert to_sorted_tuples(result.headers, "file_id", "overlong_line") == [(3, 3)]
    assert to_sorted_tuples(result.overlong_lines()) == [(3, 3, "2,3,")]
    assert to_sorted_tuples(result.cells(), "it_aa") == [("2,5",)]


def test_skips_corrupt_files_entirely(spark, tmp_path):
    compressed = gzip.compress(
        "\n".join(map(str, ["rfc_anon", *range(50_000)])).encode()
    )
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts/1.csv").write_text("rfc_anon\n1\n")
    (tmp_path / "parts/2.csv.gz").write_bytes(compressed[:-100])
    (tmp_path / "año 2.csv.gz").write_text("not gzip")
    (tmp_path / "año 2.csv").write_bytes("rfc_anon\r\n5é\r\n".encode("latin-1"))
    result = read(
        spark, *(tmp_path / name for name in ("parts", "año 2.csv.gz", "año 2.csv"))
    )
    assert to_sorted_tuples(result.headers, "file_id") == [(3,)]
    assert to_sorted_tuples(result.cells(), "rfc_anon") == [
        ("5\N{REPLACEMENT CHARACTER}",)
    ]


def test_allows_duplicate_paths_but_rejects_duplicate_file_ids(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text("rfc_anon\n7\n")
    assert to_sorted_tuples(
        read(spark, path, path).cells(), "delivery_id", "row_seq"
    ) == [(1, 1), (2, 1)]
    with pytest.raises(ValueError, match="file_id"):
        build_manifest(spark, [CsvFile(1, "a.csv", 2014), CsvFile(1, "b.csv", 2014)])
