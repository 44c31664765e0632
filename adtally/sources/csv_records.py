"""Parse manually uploaded CSV files using each file's own header.

Spark's CSV reader applies one column order to a whole folder and can't distinguish a short record from empty
cells. Uploads vary in both column order and record length, so they are parsed with built-in SQL expressions.
"""

from pyspark.sql import DataFrame

from adtally.functions.cells import replace_missing
from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.sources.feeds import FEEDS, Feed
from adtally.sources.scratch import pin

_QUOTED = r'(?:"(?:[^"]++|"")*+")?+'
_CELL = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"r'(?!\A\x{{FEFF}}|\r?\n|\z){_CELL}(?:,{_CELL})*+'"


def _split_cells_sql(record: str) -> str:
    unquoted = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""if(
        contains({record}, '"'),
        transform(
            regexp_extract_all({record} || ',', r'({_QUOTED}[^,]*+),'), cell -> if(cell LIKE '"%"', {unquoted}, cell)
        ),
        split({record}, ',')
    )"""


def first_record_sql(text: str) -> str:
    """Return SQL that extracts the first CSV record verbatim, or an empty string if there is none."""
    return f"regexp_extract({text}, {_RECORD}, 0)"


def ends_in_quotes_sql(line: str) -> str:
    """Return SQL that tests whether a record's first line ends inside a quoted cell. Mid-cell quotes are literal."""
    quoted_text_pattern = '(?:[^"]++|"")*+'
    closed_cell_pattern = f'(?:"{quoted_text_pattern}"|(?!"))[^,]*+,'
    return (
        rf"""({line} RLIKE r'\A(?:{closed_cell_pattern})*+"{quoted_text_pattern}\z')"""
    )


def _required_headers_sql(feed: Feed) -> str:
    return f"array({', '.join(repr(field.header) for field in feed.fields)})"


def split_records(files: DataFrame) -> DataFrame:
    """Explode files given as ``feed`` and ``csv_text`` into one row per data record, keeping their other columns.

    Adds the file's ``header``, ``verdict`` and ``missing_headers``, and the record's ``cells``. A file that
    is invalid or has no records produces one row with null cells.
    """
    passthrough_columns = [column for column in files.columns if column != "csv_text"]
    header_cases = " ".join(
        f"WHEN '{feed.name}' THEN {_required_headers_sql(feed)}" for feed in FEEDS
    )
    status_expr = f"""CASE
        WHEN feed NOT IN ({", ".join(repr(feed.name) for feed in FEEDS)}) THEN 'unknown_feed'
        WHEN header IS NULL THEN 'empty'
        WHEN missing_headers IS NOT NULL THEN 'missing_columns'
        ELSE 'ok'
    END"""
    missing_expr = f"nullif(array_join(sort_array(array_except(CASE feed {header_cases} END, header)), '|'), '')"
    file_columns = [*passthrough_columns, "header", "verdict", "missing_headers"]
    return (
        files.selectExpr(
            *passthrough_columns,
            f"regexp_extract_all(csv_text, {_RECORD}, 0) AS records",
        )
        .selectExpr("*", f"{_split_cells_sql('get(records, 0)')} AS header")
        .selectExpr("*", f"{missing_expr} AS missing_headers")
        .selectExpr("*", f"{status_expr} AS verdict")
        .selectExpr(
            *file_columns,
            "explode_outer(if(verdict = 'ok', slice(records, 2, size(records)), NULL)) AS record",
        )
        .selectExpr(*file_columns, f"{_split_cells_sql('record')} AS cells")
    )


def raw_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Return valid records as ``file_id`` and the feed's raw columns, with missing-value tokens replaced by null.

    ``spare_cells`` holds the non-null values of all extra columns as JSON. It is sorted by header so that duplicates
    match across files with different column orders. If a header is repeated, its first occurrence is used.
    """

    def get_cell_sql(header: str) -> str:
        return replace_missing(f"get(cells, int(array_position(header, {header})) - 1)")

    extra_cells_expr = f"""to_json(filter(
        transform(
            sort_array(array_except(header, {_required_headers_sql(feed)})), name -> struct(name, {get_cell_sql("name")} AS cell)
        ),
        entry -> entry.cell IS NOT NULL
    ))"""
    return records.filter(
        "size(cells) <= size(header) AND cells IS NOT NULL"
    ).selectExpr(
        "file_id",
        *(
            f"{get_cell_sql(repr(field.header))} AS {field.raw}"
            for field in feed.fields
        ),
        f"{extra_cells_expr} AS spare_cells",
    )


def get_rejects(records: DataFrame) -> DataFrame:
    """Return invalid files, and records with more cells than their header, each with a rejection ``reason``."""
    return records.filter("verdict <> 'ok' OR size(cells) > size(header)").selectExpr(
        "* EXCEPT (header, verdict)",
        "if(verdict = 'ok', 'too_many_cells', verdict) AS reason",
    )


def validate_files(uploads: DataFrame) -> DataFrame:
    """Return each upload's validation status and its total, short and long record counts.

    For a duplicate upload, ``copy_of`` is the ID of the first file with the same feed and content.
    """
    hashed_uploads = uploads.selectExpr(
        "file_id", "feed", "sha2(csv_text, 256) AS digest", "csv_text"
    )
    count_filters = {
        "record_count": "true",
        "short_records": "size(cells) < size(header)",
        "long_records": "size(cells) > size(header)",
    }
    count_exprs = (
        f"if(verdict = 'ok', count(cells) FILTER (WHERE {condition}), NULL) AS {name}"
        for name, condition in count_filters.items()
    )
    file_columns = ["file_id", "feed", "digest", "verdict", "missing_headers"]
    file_results = pin(
        aggregate(split_records(hashed_uploads), file_columns, *count_exprs)
    )
    upload_counts = aggregate(
        file_results,
        ["feed", "digest"],
        "min(file_id) AS first_id",
        "count(*) AS times_sent",
    )
    return lookup_join(
        file_results,
        pin(upload_counts.filter("times_sent > 1")),
        ["feed", "digest"],
        "left",
    ).selectExpr(
        "file_id",
        "feed",
        "verdict",
        "missing_headers",
        *count_filters,
        "nullif(first_id, file_id) AS copy_of",
    )
