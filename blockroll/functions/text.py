"""Id, file-name and number parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# What a number may look like; a cast alone would also take '12d' or hexadecimal text.
DECIMAL = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
WHOLE = r"\A[+-]?[0-9]+\z"


def parse_whole(c: Column) -> Column:
    """Text count to long: parsed as a number and truncated toward zero.

    '12' -> 12, '3.7' -> 3, '-3.7' -> -3; 'NA', '', 'x', '12d', NaN and values beyond the
    long range -> null. Whole numbers keep all their digits.
    """
    return F.when(is_whole_number_text(c), c.try_cast("long")).otherwise(parse_double(c).try_cast("long"))


def parse_int(c: Column) -> Column:
    """Like :func:`parse_whole`, for 32-bit integer columns such as a population."""
    return parse_double(c).try_cast("int")


def parse_double(c: Column) -> Column:
    """Decimal text to double; any other text is null."""
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def is_whole_number_text(c: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits only."""
    return c.rlike(WHOLE)


def build_geoid(county: Column, tract: Column, block: Column) -> Column:
    """County (5) + tract without its dot (6) + block (4); no padding is added."""
    return F.concat(county, F.replace(tract, F.lit("."), F.lit("")), block)


def file_tag(file_name: Column, pattern: str) -> Column:
    """First capture group of ``pattern`` in a file name, null when it does not match."""
    tag = F.regexp_extract(file_name, pattern, 1)
    return F.when(tag == "", F.lit(None).cast("string")).otherwise(tag)


def repair_text(c: Column) -> Column:
    """Valid UTF-8 text, with '?' for any byte sequence that is not valid UTF-8.

    Replaces whole texts, since a translation rebuilds each of them letter by letter.
    """
    return F.replace(F.make_valid_utf8(c), F.lit("�"), F.lit("?"))


def is_label_row(county: Column) -> Column:
    """A correspondence file's descriptive label row: county is not five ASCII digits."""
    return ~F.coalesce(county.rlike(r"\A[0-9]{5}\z"), F.lit(False))
