"""Column expressions over the free text typed into timesheets and registers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A project code: a known prefix, Unicode decimal digits, then any run of hyphens,
# underscores, Unicode letters and Unicode digits. Case-sensitive, found anywhere in the text.
PROJECT_CODE_PATTERN = r"((?:GS|ISS)\p{Nd}+[-\p{L}\p{N}_]*)"

# A plain ASCII decimal number: optional sign, digits with optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same and nothing else; "$" also matches before a line break at the end.
BARE_NUMBER_PATTERN = PLAIN_NUMBER_PATTERN.removesuffix("$") + r"\z"

# Surrounding white space, Unicode separators included.
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Week label of the activity series: the first "digits/digits" of the date text.
WEEK_LABEL_PATTERN = r"(\p{Nd}+/\p{Nd}+)"


def code_pattern(prefixes: tuple[str, ...] = ("GS", "ISS")) -> str:
    """The project-code pattern for the given prefixes."""
    if tuple(prefixes) == ("GS", "ISS"):
        return PROJECT_CODE_PATTERN
    alternatives = "|".join(prefixes)
    return r"((?:" + alternatives + r")\p{Nd}+[-\p{L}\p{N}_]*)"


def extract_project_code(text: Column, prefixes: tuple[str, ...] = ("GS", "ISS")) -> Column:
    """Leftmost project code inside free text; NULL when there is none."""
    return F.regexp_substr(text, F.lit(code_pattern(prefixes)))


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def parse_amount(text: Column) -> Column:
    """Read typed text as a plain decimal number; anything else, NULL included, is 0.

    Thousands separators, currency signs, words and non-ASCII digits all give 0,
    while negatives and exponents are kept. White space is stripped only from text that
    isn't a bare number, as stripping takes longer than all the rest.
    """
    stripped = strip_edges(text)
    return (
        F.when(text.rlike(BARE_NUMBER_PATTERN), text.try_cast("double"))
        .when(stripped.rlike(PLAIN_NUMBER_PATTERN), stripped.try_cast("double"))
        .otherwise(F.lit(0.0))
    )


def standard_code(text: Column) -> Column:
    """The first project code in free text, whatever its case or character width; NULL when there is none.

    Full-width characters count as their ASCII counterparts, a-z as A-Z, and hyphens at the end are dropped.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"
    ascii_signs = "".join(map(chr, range(0x21, 0x7F)))
    full_width = "".join(chr(ord(c) + 0xFEE0) for c in ascii_signs)
    plain = F.translate(text, full_width + letters, (ascii_signs + letters).upper())
    return F.regexp_replace(F.regexp_substr(plain, F.lit("(?:GS|ISS)[0-9]+[-A-Z0-9]*")), "-+$", "")


def week_label(date_text: Column) -> Column:
    """The first "M/d" found in a week's date text, or NULL."""
    return F.regexp_substr(date_text, F.lit(WEEK_LABEL_PATTERN))


def truncate_name(name: Column, width: int = 50) -> Column:
    """Names longer than ``width`` code points become their first ``width`` plus '...'."""
    return F.when(
        F.char_length(name) > width, F.concat(F.substring(name, 1, width), F.lit("..."))
    ).otherwise(name)
