"""Parse raw export cells into missing values, labels, numbers, dates and order ids.

Every function takes the SQL name of a string column and returns SQL that uses only built-in functions, so
cleaning runs in generated JVM code.
"""

from collections.abc import Sequence

UNKNOWN = "Unknown"

# Missing-value markers written by spreadsheets and data tools. Matched exactly, without trimming.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Placeholder labels treated as unknown. Matched against the whole label, ignoring case and surrounding whitespace.
EMPTY_LABELS = ("nan", "none", "null", "na", "n/a", "unknown")

_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_SPACE = r"\p{IsWhite_Space}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def _full_match_pattern(pattern: str) -> str:
    return rf"r'^{_SPACE}*+{pattern}{_SPACE}*+\z'"


_EMPTY_LABEL = _full_match_pattern(f"(?i:{'|'.join(EMPTY_LABELS)})?")
_PLAIN_NUMBER = r"r'^-?\d{1,18}+(?:\.\d*+)?+\z'"
_NUMBER = _full_match_pattern(r"([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)")
_NUMBER_PARTS = _full_match_pattern(
    r"([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?)(\d++))?"
)
_DAY_MONTH_YEAR = _full_match_pattern(
    r"([12]\d|3[01]|0?[1-9])-(1[0-2]|0?[1-9])-(?!0000)(\d{4})"
)


def is_missing(cell: str) -> str:
    return f"coalesce({cell} IN ({_TOKEN_LIST}), true)"


def replace_missing(cell: str, default: str = "NULL") -> str:
    """Replace nulls and missing-value tokens with ``default``, leaving other values unchanged."""
    return f"if({cell} NOT IN ({_TOKEN_LIST}), {cell}, {default})"


def strip_whitespace(cell: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return f"regexp_extract({cell}, r'(?s)[^{_SPACE}](?:.*[^{_SPACE}])?', 0)"


def _capitalize_ascii(word: str) -> str:
    """Capitalise a single ASCII word like ``initcap``, but without its slow word-boundary search."""
    return f"upper(left({word}, 1)) || lower(substr({word}, 2))"


def title_case(text: str) -> str:
    """Capitalise every run of cased letters: ``tof_sale-2x`` becomes ``Tof_Sale-2X``.

    ``initcap`` alone treats only spaces as word boundaries.
    """
    runs = f"regexp_extract_all({text}, r'[{_CASED}]*+[^{_CASED}]*+', 0)"
    capitalised = (
        f"if(octet_length(run) = length(run), {_capitalize_ascii('run')}, initcap(run))"
    )
    return f"array_join(transform({runs}, run -> {capitalised}), '')"


def is_unknown(cell: str) -> str:
    return f"({is_missing(cell)} OR {cell} RLIKE {_EMPTY_LABEL})"


def label(cell: str) -> str:
    """Strip and title-case a label, defaulting to ``Unknown``. The result is never null.

    Most values are already clean or a single ASCII word, and take a fast path.
    """
    return rf"""coalesce(CASE
        WHEN {is_unknown(cell)} THEN NULL
        WHEN {cell} RLIKE r'^(?:[A-Z]\p{{Ll}}*+(?:[ -@_|]++|\z))++(?<! )\z' THEN {cell}
        WHEN {cell} RLIKE r'^[A-Za-z]++\z' THEN {_capitalize_ascii(cell)}
        ELSE {title_case(strip_whitespace(cell))}
    END, '{UNKNOWN}')"""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. The modulo preserves finite values and references ``value`` only once."""
    return f"nanvl({value} % double('inf'), NULL)"


def number(cell: str) -> str:
    """Parse a decimal number as a signed double. Anything else, such as ``7d``, ``1,000`` or ``inf``, yields null."""
    return f"""CASE
        WHEN {cell} RLIKE {_PLAIN_NUMBER} THEN double({cell})
        WHEN {cell} RLIKE {_NUMBER} THEN {finite_or_null(f"double(regexp_extract({cell}, {_NUMBER}, 1))")}
    END"""


def needs_repair(value: str) -> str:
    """Check whether a parsed number is null (missing or unparseable) or negative."""
    return f"coalesce({value} < 0, true)"


def repair_number(value: str) -> str:
    """Correct sign errors by taking the absolute value, and replace null with 0."""
    return f"coalesce(abs({value}), 0d)"


def day_first_date(cell: str, other_formats: Sequence[str] = ()) -> str:
    """Parse a ``d-M-yyyy`` date, falling back to ``other_formats`` in order. Invalid dates yield null."""
    year_first = f"regexp_replace({cell}, {_DAY_MONTH_YEAR}, '$3-$2-$1')"
    parse_exprs = [
        f"if({cell} RLIKE {_DAY_MONTH_YEAR}, try_cast({year_first} AS date), NULL)"
    ]
    parse_exprs += [
        f"try_to_date({strip_whitespace(cell)}, '{pattern}')"
        for pattern in other_formats
    ]
    return f"coalesce({', '.join(parse_exprs)})"


def _truncate_to_bigint(cell: str) -> str:
    """Truncate toward zero to a bigint, or null on overflow. Operates on the digit string to avoid precision loss."""
    parts = f"split(regexp_replace({cell}, {_NUMBER_PARTS}, '$1,$2$3,$3,$4,$5'), ',')"
    sign, all_digits, fraction, exponent_sign, exponent = (
        f"parts[{index}]" for index in range(5)
    )
    digits = f"trim(LEADING '0' FROM {all_digits})"
    width = f"(length({digits}) - length({fraction}) + double({exponent_sign} || '0' || {exponent}))"
    integer_part = f"""CASE
        WHEN {digits} = '' OR {width} <= 0 THEN 0
        WHEN {width} <= 19 THEN if({sign} = '-', -1, 1) * try_cast(rpad({digits}, int({width}), '0') AS bigint)
    END"""
    return f"if({cell} RLIKE {_NUMBER_PARTS}, transform(array({parts}), parts -> {integer_part})[0], NULL)"


def order_id(cell: str) -> str:
    """Convert spreadsheet-formatted ids such as ``1001.0`` or ``1.001E+03`` to integer strings; trim other ids."""
    return rf"""coalesce(CASE
        WHEN {cell} RLIKE r'^[1-9]\d{{0,17}}(?:\.\d*+)?\z' THEN substring_index({cell}, '.', 1)
        WHEN {is_unknown(cell)} THEN NULL
        ELSE coalesce(string({_truncate_to_bigint(cell)}), {strip_whitespace(cell)})
    END, '{UNKNOWN}')"""
