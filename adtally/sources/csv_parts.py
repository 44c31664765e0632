"""Split large CSV files at record boundaries, allowing for multiline quoted cells.

A line starts either inside or outside a quoted cell. Under the grammar in ``csv_records``, it either *resets* that
quote state (the end state is independent of the start state), *flips* it, or leaves it unchanged. These transitions
are composed as a prefix scan, first over the lines of each input split and then across splits, so every line's state
is computed without any task reading a whole file.
"""

from pyspark.sql import DataFrame

from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.sources.csv_records import ends_in_quotes_sql, first_record_sql
from adtally.sources.scratch import pin, stage

LINES_PER_PART = 5000
# A quote that stays open beyond this limit, or is never closed, is treated as a stray quote.
LONGEST_CELL_BYTES = 32 * 1024 * 1024

SPLIT_KEYS = ("file_path", "split")
_SPLIT_WINDOW = "PARTITION BY file_path, split ORDER BY place"
_FILE_WINDOW = "PARTITION BY file_path ORDER BY split"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _compute_quote_transitions(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        f"int({ends_in_quotes_sql('value')}) AS from_outside",
        f"""int({ends_in_quotes_sql('''concat('"', value)''')}) AS from_inside""",
    ).selectExpr(
        "* EXCEPT (from_outside, from_inside)",
        "if(from_outside = from_inside, from_outside, NULL) AS reset",
        "int(from_outside > from_inside) AS flips",
        """contains(replace(line, '""'), '"') AS can_close""",
    )


def _with_preceding_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Compose the transitions that precede each row in ``window``.

    The quote state is the parity of ``flips_before`` plus ``base``, or plus the initial state if ``base`` is null.
    """
    flip_counts = transitions.selectExpr(
        "*",
        f"coalesce(sum(flips) OVER ({window} {_PRECEDING_FRAME}), 0) AS flips_before",
    )
    return flip_counts.selectExpr(
        "*",
        f"last(reset + flips_before, true) OVER ({window} {_PRECEDING_FRAME}) AS base",
    )


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state and whether a later split contains a possible closing quote."""
    quote_lines = _with_preceding_transitions(
        lines.filter("can_close").drop("line"), _SPLIT_WINDOW
    )
    split_transitions = aggregate(
        quote_lines,
        SPLIT_KEYS,
        "max_by(reset + flips_before, place) FILTER (WHERE reset IS NOT NULL) + sum(flips) AS reset",
        "if(count(reset) = 0, sum(flips), 0) AS flips",
    )
    splits = (
        lines.select(*SPLIT_KEYS)
        .distinct()
        .join(split_transitions, list(SPLIT_KEYS), "left")
    )
    return _with_preceding_transitions(splits, _FILE_WINDOW).selectExpr(
        *SPLIT_KEYS,
        "coalesce(base, 0) + flips_before AS first_state",
        f"count(flips) OVER ({_FILE_WINDOW} DESC {_PRECEDING_FRAME}) > 0 AS closes_later",
    )


def _group_lines_into_fragments(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into fragments that start at a record boundary.

    Lines that continue a record from an earlier split are assigned ``piece`` -1.
    """
    line_states = _with_preceding_transitions(
        lookup_join(lines, pin(_compute_split_states(lines)), SPLIT_KEYS), _SPLIT_WINDOW
    )
    has_closing_quote = "closes_later OR place <= max(if(can_close, place, -1)) OVER (PARTITION BY file_path, split)"
    is_quote_open = "(coalesce(base, first_state) + flips_before) % 2 = 1"
    flagged_lines = line_states.selectExpr(
        "*", f"{is_quote_open} AND ({has_closing_quote}) AS inside"
    )
    record_lines = flagged_lines.selectExpr(
        "*", f"max(if(inside, NULL, place)) OVER ({_SPLIT_WINDOW}) AS record_start"
    )
    return aggregate(
        record_lines,
        [*SPLIT_KEYS, f"coalesce(record_start DIV {LINES_PER_PART}, -1) AS piece"],
        r"array_join(sort_array(collect_list(struct(place, line))).line, '\n') || '\n' AS text",
    ).selectExpr(
        "file_path",
        "struct(split, piece) AS start",
        "text",
        "octet_length(text) AS bytes",
    )


def _merge_record_fragments(pieces: DataFrame) -> DataFrame:
    """Merge continuation fragments into the fragment where their record starts."""
    start_expr = "max(if(start.piece < 0, NULL, start)) OVER (PARTITION BY file_path ORDER BY start)"
    continuation_bytes = (
        "sum(if(start.piece < 0, bytes, 0)) OVER (PARTITION BY file_path, began)"
    )
    parts = pieces.selectExpr(
        "file_path", "start", "bytes", f"{start_expr} AS began"
    ).selectExpr(
        "file_path",
        "start",
        f"if({continuation_bytes} > {LONGEST_CELL_BYTES}, start, began) AS part",
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(start, text))).text, '') AS text"
    )
    return aggregate(
        pieces.join(parts, ["file_path", "start"]), ["file_path", "part"], concat_expr
    )


def split_into_parts(lines: DataFrame) -> DataFrame:
    """Split a text scan of CSV files into parts of complete records.

    Returns ``file_path`` and ``csv_text``, with each part starting with its file's header.
    """
    parts = stage(
        _merge_record_fragments(
            stage(_group_lines_into_fragments(_compute_quote_transitions(lines)))
        )
    )
    first_records = parts.selectExpr(
        "file_path", "part", f"{first_record_sql('text')} AS record"
    )
    headers = aggregate(
        first_records,
        ["file_path"],
        "min_by(struct(part, record), struct(record = '', part)) AS header",
    )
    return (
        lookup_join(parts, pin(headers), ["file_path"], spread_by=["part"])
        .filter("part >= header.part")
        .selectExpr(
            "file_path",
            r"if(part = header.part, text, header.record || '\n' || text) AS csv_text",
        )
    )
