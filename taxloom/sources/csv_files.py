"""Read multiple CSV files in a single scan, using each file's header and preserving line order."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxloom.functions.csv_fields import count_fields, parse_header_names, split_fields
from taxloom.functions.sql_text import quoted_array
from taxloom.operators.joins import broadcast_if_small
from taxloom.schema import CELL_COLUMNS
from taxloom.sources import files
from taxloom.sources.scratch import save

_PROBES = 16
_SPLIT_KEY = ["part", "split_start"]
_UNREADABLE_PART_PATTERN = re.compile(r"FAILED_READ_FILE.*? reading file (\S+)\.\s")
# Hadoop writes both ``file:/a`` and ``file:///a`` for the same path.
_EMPTY_AUTHORITY_PATTERN = "(?<=:)//(?=/)"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, or a directory of part files that each have a header and are read in name order.

    ``label`` is the path to log, if it differs from the file's current location. If ``parts`` is
    set, other files in the directory are ignored. A file without an ``expected_year`` fails to load.
    """

    file_id: int
    path: str
    expected_year: int | None
    label: str | None = None
    parts: tuple[str, ...] = ()

    @property
    def logged_path(self) -> str:
        return self.path if self.label is None else self.label


@dataclass(frozen=True)
class CsvText:
    """The raw text of a set of CSV files.

    ``headers`` has one row per readable ``file_id``, with its ``header_line`` and, if any line has
    too many fields, the line number of one in ``overlong_line``. ``lines`` has the ``line_text``
    of each line after a header, with its ``file_id`` and line number (``line_id``). ``unreadable``
    maps the ID of each unreadable file to an error message.
    """

    headers: DataFrame
    lines: DataFrame
    unreadable: dict[int, str]

    def cells(self) -> DataFrame:
        """Parse each line into 38 cells, skipping empty and overlong lines. Empty cells are null.

        ``file_id`` and ``line_id`` are renamed to ``delivery_id`` and ``row_id``. ``row_seq``
        numbers the lines of each file, excluding headers and empty lines.
        """
        fields = (
            f"transform({split_fields('line_text')}, text -> if(text = '', null, text))"
        )
        return (
            self.lines.filter("row_seq is not null and width <= header_width")
            .withColumn("fields", F.expr(fields))
            .selectExpr(
                "file_id as delivery_id",
                "line_id as row_id",
                "row_seq",
                *[
                    f"get(fields, get(places, {i})) as {name}"
                    for i, name in enumerate(CELL_COLUMNS)
                ],
            )
        )

    def overlong_lines(self) -> DataFrame:
        """Return the lines that have more fields than their header."""
        return self.lines.filter("width > header_width").select(
            "file_id", "line_id", "line_text"
        )


def read_csv_files(spark: SparkSession, csv_files: Sequence[CsvFile]) -> CsvText:
    """Read the given files. Missing, empty or corrupt files produce no header and no lines.

    Empty lines before a header are skipped. If a corrupt file fails the scan, concurrent probe
    scans identify all corrupt files, and the read is retried without them.
    """
    with ThreadPoolExecutor(_PROBES) as pool:
        exists_mask = list(
            pool.map(lambda file: files.exists(spark, file.path), csv_files)
        )
        existing = list(compress(csv_files, exists_mask))
        unreadable = {
            file.file_id: "The file is missing."
            for file in set(csv_files) - set(existing)
        }
        try:
            return _assemble_csv_text(spark, existing, unreadable)
        except Py4JJavaError as error:
            unreadable |= _diagnose_scan_failure(spark, existing, error)
        candidates = [file for file in existing if file.file_id not in unreadable]
        batches = [candidates[offset::_PROBES] for offset in range(_PROBES)]
        for corrupt in pool.map(
            lambda batch: _find_corrupt_files(spark, batch), batches
        ):
            unreadable |= corrupt
    return _assemble_csv_text(
        spark, [file for file in existing if file.file_id not in unreadable], unreadable
    )


def build_manifest(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Return one row per file with its ``file_id``, ``file_path`` and ``expected_year``."""
    if len({file.file_id for file in csv_files}) < len(csv_files):
        raise ValueError("each file needs a file_id of its own")
    columns = {
        "file_id": pa.array([file.file_id for file in csv_files], pa.int64()),
        "file_path": pa.array([file.logged_path for file in csv_files], pa.string()),
        "expected_year": pa.array(
            [file.expected_year for file in csv_files], pa.int32()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def _scan_lines(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Read every line along with the input split it came from."""
    paths = {
        files.qualify_path(spark, path)
        for file in csv_files
        for path in _get_file_paths(file)
    }
    patterns = sorted(map(_escape_glob, paths))
    all_but_last_byte = "string(left(binary(value), octet_length(value) - 1))"
    return spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path as part",
        "_metadata.file_block_start as split_start",
        rf"if(endswith(value, '\r'), {all_but_last_byte}, value) as line_text",
    )


def _assemble_csv_text(
    spark: SparkSession, csv_files: Sequence[CsvFile], unreadable: dict[int, str]
) -> CsvText:
    """Number the scanned lines in file order and join each to its header, without a shuffle.

    Each split is read sequentially, so a small table with one row per split is enough to derive all
    line numbers. A rescan could produce different splits, so the lines are materialized with their IDs.
    """
    derived_columns = {
        "line_slot": F.monotonically_increasing_id(),
        "row_slot": F.when(F.col("line_text") != "", F.monotonically_increasing_id()),
        "width": F.expr(count_fields("line_text")),
    }
    lines = save(_scan_lines(spark, csv_files).withColumns(derived_columns))
    splits = save(
        _compute_split_offsets(_with_file_id(_compute_split_stats(lines), csv_files))
    )
    return CsvText(
        headers=splits.groupBy("file_id").agg(
            F.min_by("header_line", "part").alias("header_line"),
            F.min("overlong_line").alias("overlong_line"),
        ),
        lines=lines.join(broadcast_if_small(splits), _SPLIT_KEY)
        .filter("line_slot >= body_slot")
        .selectExpr(
            "file_id",
            "line_slot + line_shift as line_id",
            "row_slot + row_shift as row_seq",
            "line_text",
            "width",
            "header_width",
            "places",
        ),
        unreadable=unreadable,
    )


def _with_file_id(splits: DataFrame, csv_files: Sequence[CsvFile]) -> DataFrame:
    spark = splits.sparkSession
    ids = [file.file_id for file in csv_files for _ in _get_file_paths(file)]
    uris = [
        files.to_uri(spark, path)
        for file in csv_files
        for path in _get_file_paths(file)
    ]
    file_id_lookup = spark.createDataFrame(
        pa.table(
            {"file_id": pa.array(ids, pa.int64()), "root": pa.array(uris, pa.string())}
        )
    ).withColumn("root", _normalize_uri("root"))
    segments = F.split(_normalize_uri("part"), "/")
    prefixes = F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )
    return splits.withColumn("root", F.explode(prefixes)).join(file_id_lookup, "root")


def _compute_split_stats(lines: DataFrame) -> DataFrame:
    header_candidate = F.when(F.col("split_start") == 0, F.col("line_text"))
    return (
        lines.withColumn("line_text", header_candidate)
        .groupBy(_SPLIT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_slot").alias("first_slot"),
            F.count("row_slot").alias("row_count"),
            F.max("row_slot").alias("last_row_slot"),
            F.min_by("line_text", "row_slot").alias("own_header"),
            F.min_by("line_slot", "row_slot").alias("header_slot"),
            F.max("width").alias("widest"),
            F.min_by("line_slot", F.struct(-F.col("width"), "line_slot")).alias(
                "widest_slot"
            ),
        )
    )


def _compute_split_offsets(split_stats: DataFrame) -> DataFrame:
    """Compute each split's header and the offsets that map its monotonic IDs to positions in the file."""
    part_window = Window.partitionBy("file_id", "part").orderBy("split_start")
    file_window = Window.partitionBy("file_id").orderBy(_SPLIT_KEY)
    lines_before = F.sum("line_count").over(file_window) - F.col("line_count")
    cumulative_rows = F.sum(F.expr("row_count - if(own_header != '', 1, 0)")).over(
        file_window
    )
    field_indexes = f"transform({quoted_array(CELL_COLUMNS)}, cell -> int(array_position(names, cell)) - 1)"
    return (
        split_stats.select(
            "*",
            (lines_before + 1 - F.col("first_slot")).alias("line_shift"),
            (cumulative_rows - F.col("last_row_slot")).alias("row_shift"),
            F.first("own_header").over(part_window).alias("header_line"),
        )
        .withColumn("names", F.expr(parse_header_names("header_line")))
        .selectExpr(
            *_SPLIT_KEY,
            "file_id",
            "line_shift",
            "row_shift",
            "header_line",
            "size(names) as header_width",
            f"{field_indexes} as places",
            "if(split_start = 0, header_slot + 1, first_slot) as body_slot",
            "if(widest > size(names), widest_slot + line_shift, null) as overlong_line",
        )
    )


def _normalize_uri(uri_column: str) -> Column:
    return F.regexp_replace(uri_column, _EMPTY_AUTHORITY_PATTERN, "")


def _find_corrupt_files(
    spark: SparkSession, candidates: Sequence[CsvFile]
) -> dict[int, str]:
    corrupt = {}
    while candidates := [file for file in candidates if file.file_id not in corrupt]:
        try:
            _scan_lines(spark, candidates).count()
            break
        except Py4JJavaError as error:
            corrupt |= _diagnose_scan_failure(spark, candidates, error)
    return corrupt


def _diagnose_scan_failure(
    spark: SparkSession, csv_files: Sequence[CsvFile], error: Py4JJavaError
) -> dict[int, str]:
    """Map the ID of each file that failed the scan to the cause. Re-raise unrelated errors."""
    match = _UNREADABLE_PART_PATTERN.search(error.java_exception.toString())
    failed_uri = re.sub(_EMPTY_AUTHORITY_PATTERN, "", f"{match[1]}/") if match else ""

    def contains_failed_part(path: str) -> bool:
        return failed_uri.startswith(
            re.sub(_EMPTY_AUTHORITY_PATTERN, "", f"{files.to_uri(spark, path)}/")
        )

    failed_ids = [
        file.file_id
        for file in csv_files
        if any(map(contains_failed_part, _get_file_paths(file)))
    ]
    if not failed_ids:
        raise error
    cause = error.java_exception.getCause().getMessage()
    log.warning("cannot read %s: %s", match[1], cause)
    return dict.fromkeys(failed_ids, f"The file is damaged: {cause}")


def _get_file_paths(file: CsvFile) -> Sequence[str]:
    return file.parts or [file.path]


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
