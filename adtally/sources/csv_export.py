"""Export results as spreadsheet-compatible CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType

from adtally.sources.releases import Release

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate column names, which are allowed in a query result but not in a file header."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def format_as_strings(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Cast all columns to strings. Fractional types get exactly ``decimals`` places, rounding half away from zero."""
    aliases = [f"c{index}" for index in range(len(df.columns))]
    format_exprs = (
        (
            f"if({alias} IS NULL, NULL, format_string('%.{decimals}f', double(round({alias}, {decimals}))))"
            if isinstance(field.dataType, FractionalType)
            else f"string({alias})"
        )
        for alias, field in zip(aliases, df.schema)
    )
    return (
        df.toDF(*aliases)
        .selectExpr(*format_exprs)
        .toDF(*_deduplicate_column_names(df.columns))
    )


def export_csv(
    df: DataFrame, release: Release, name: str, decimals: int = 2
) -> DataFrame:
    """Write a folder of UTF-8 CSV files, each with a header, and read them back as a DataFrame.

    Nulls are written as empty cells. Cells with commas, quotes or line breaks are quoted, with inner quotes doubled.
    """
    formatted_df = format_as_strings(df, decimals)
    formatted_df.write.csv(release.table_path(name), **_DIALECT)
    return df.sparkSession.read.csv(
        release.table_path(name), schema=formatted_df.schema, multiLine=True, **_DIALECT
    )
