r"""Chat template that formats each turn as ``### role: text</turn>`` followed by a newline.

Control strings inside a role or text are escaped with a backslash, so a message cannot inject or terminate a turn.
"""

import re

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e", ":": r"\c"}

_TEXT_ESCAPE_PATTERN = re.compile(r"\\|###|</turn>")
_ROLE_ESCAPE_PATTERN = re.compile(r"\\|###|</turn>|:")
_UNESCAPE_PATTERN = re.compile(r"\\[\\hec]")
_UNESCAPES = {escaped: plain for plain, escaped in ESCAPES.items()}


def escape(text: str, pattern: re.Pattern = _TEXT_ESCAPE_PATTERN) -> str:
    return pattern.sub(lambda match: ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, body and suffix. They are tokenized separately so a loss mask can cover only the body."""
    return (
        TURN_START + escape(role, _ROLE_ESCAPE_PATTERN) + ROLE_END,
        escape(text),
        TURN_END,
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    turns = (
        turn.removeprefix(TURN_START).partition(ROLE_END)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]
