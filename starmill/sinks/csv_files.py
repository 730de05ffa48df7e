"""Write CSV files that `read_csv_records` and other tools parse consistently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace

from starmill.functions.text import strip_line_feeds
from starmill.sources.csv_files import CsvDialect

SINGLE_LINE_CSV = CsvDialect(
    date_pattern="yyyy-MM-dd", line_end="\r\n", multi_line=False
)


def write_csv(df: DataFrame, output_dir: str, dialect: CsvDialect) -> None:
    """Write CSV files with headers to a new directory, preserving leading and trailing whitespace.

    Empty strings stay distinct from nulls. Unless the dialect is `multi_line`, line feeds and carriage
    returns are stripped from string columns.
    """
    columns_to_strip = (
        []
        if dialect.multi_line
        else [name for name, dtype in df.dtypes if dtype == "string"]
    )
    output_df = df.withColumns(
        {
            name: replace(strip_line_feeds(df[name]), lit("\r"))
            for name in columns_to_strip
        }
    )
    output_df.write.options(**dialect.options()).csv(
        output_dir,
        header=True,
        lineSep=dialect.line_end,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
