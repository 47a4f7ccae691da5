"""Restore CSV files from an archive stored as a table of files and a table of lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxloom.operators.joins import broadcast_if_small
from taxloom.operators.ordering import (
    SLICE_COLUMN,
    SLOT_COLUMN,
    is_first_in_slice,
    sort_into_slices,
)
from taxloom.sources.csv_files import CsvFile

_LINE_END = "\r\n"


def restore_csv_files(
    csv_files: DataFrame,
    csv_lines: DataFrame,
    output_path: str,
    compression: str = "none",
) -> list[CsvFile]:
    """Write the archived files to a new directory and return them in load order.

    Each file becomes a directory of part files, each with its own header, so that large files
    can be processed in parallel. A file with a null header is returned but not written.
    """
    # An empty header is a single empty column name. Quote it so it is not skipped as a blank line.
    headers_df = csv_files.filter("header_line is not null").selectExpr(
        "file_id",
        "expected_year",
        """if(header_line = '', '""', header_line) as header_line""",
    )
    # Start each file with a null placeholder row so that header-only files are still written.
    lines_df = csv_lines.select("file_id", "line_id", "line_text").unionByName(
        headers_df.select("file_id"), allowMissingColumns=True
    )
    needs_header = is_first_in_slice() | F.col("line_id").isNull()
    output_text = F.concat_ws(
        _LINE_END, F.when(needs_header, F.col("header_line")), "line_text"
    )
    partition_columns = ["file_id", "expected_year", "part"]
    (
        sort_into_slices(lines_df, ["file_id", "line_id"])
        .withColumn("part", F.lpad(F.col(SLICE_COLUMN).cast("string"), 10, "0"))
        .join(broadcast_if_small(headers_df), "file_id")
        .sortWithinPartitions(*partition_columns, SLOT_COLUMN)
        .select(*partition_columns, output_text)
        .write.partitionBy(partition_columns)
        .text(output_path, compression, _LINE_END)
    )
    file_metadata = csv_files.select("file_id", "expected_year", "file_path").collect()
    return [
        CsvFile(
            file_id,
            f"{output_path}/file_id={file_id}/expected_year={year}",
            year,
            original_path,
        )
        for file_id, year, original_path in sorted(file_metadata)
    ]
