"""Pure Column expressions: everything here stays inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# ISO-8601 instant with an explicit offset: 'Z', '+hh:mm' or '+hhmm'.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"

# A finite decimal number once thousands separators are removed.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw(*parts) -> Column:
    """Repeatable uniform draw in [0, 1) from the md5 of the parts joined by ':'.

    The first 8 hex digits of the digest, read as an unsigned 32-bit integer, over 2^32.
    Depends only on the row's own values, never on order or partitioning.
    """
    text = F.concat_ws(":", *[(F.lit(str(p)) if not isinstance(p, Column) else p.cast("string")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def iso_instant(c) -> Column:
    """Parse ISO-8601 text with an offset to a UTC instant; any other form gives null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(ISO_INSTANT_PATTERN), s.try_cast("timestamp"))


def parse_us_number(c) -> Column:
    """'1,234.5' -> 1234.5; null, empty, NaN, infinities and words such as 'pending' -> null."""
    s = F.trim(F.regexp_replace(_col(c), ",", ""))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def trimmed_lower(c) -> Column:
    return F.lower(F.trim(_col(c)))


def event_kind(c, kinds=("DIAG", "DRUG", "LAB")) -> Column:
    """The case-sensitive code prefix naming the kind of an event, or null for other codes."""
    col = _col(c)
    expr = None
    for k in kinds:
        cond = col.startswith(k)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def sigmoid(c) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))
