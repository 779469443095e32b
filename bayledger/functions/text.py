"""Zone name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters and the four information separators, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_zone_name(name: Column | str) -> Column:
    """Trim Unicode whitespace and convert to uppercase, preserving inner spacing and punctuation."""
    return F.upper(F.btrim(name, F.lit(WHITE_SPACE)))
