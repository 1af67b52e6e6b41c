"""String cleaning used by every staging table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text values: every character Python's
# ``str.isspace`` accepts (ASCII controls 0x09-0x0D and 0x1C-0x1F, space,
# NEL, no-break space, Ogham space, the U+2000 block spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space). Written as a regex class that Java and RE2 both accept.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (inner space is kept)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), EDGE_WHITESPACE, "")


def clean_str(col: Column | str) -> Column:
    """Cast to text, strip white space at both ends, and turn '' into NULL."""
    stripped = strip_ws(col)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)
