"""Text helpers: anchored regular expressions and message templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchored(pattern: str) -> str:
    """A regex that matches ``pattern`` only at the start of the text. Character classes such as
    ``\\w`` cover all scripts, and only ``\\n`` ends a line."""
    return f"(?Ud)^(?:{pattern})"


def message_template(c: Column) -> Column:
    """Mask a message into a template.

    Each run of ASCII digits, with optional inner dots (12.50), becomes ``#``; each single-quoted
    span becomes ``?``; runs of white space collapse to one blank and the ends are trimmed.
    """
    quoted = F.regexp_replace(c, r"'[^']*'", "?")
    digits = F.regexp_replace(quoted, r"[0-9]+(?:\.[0-9]+)*", "#")
    spaced = F.regexp_replace(digits, r"\s+", " ")
    return F.trim(spaced)


# A stack frame line: File "PATH", line N, in NAME (after leading blanks).
FRAME_PATTERN = r'^\s*File "([^"]*)", line [0-9]+, in (.*)$'


def last_frame(traceback: Column) -> Column:
    """The innermost ``File "PATH", line N, in NAME`` frame as struct(file, function), or NULL."""
    lines = F.split(traceback, r"\r?\n")
    frames = F.filter(lines, lambda ln: ln.rlike(FRAME_PATTERN))
    last = F.element_at(frames, -1)
    return F.when(
        F.size(frames) > 0,
        F.struct(
            F.regexp_extract(last, FRAME_PATTERN, 1).alias("file"),
            F.regexp_extract(last, FRAME_PATTERN, 2).alias("function"),
        ),
    )
