"""Name normalisation and date parsing for untrusted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim all leading and trailing Unicode whitespace, including tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_place(name: Column | str, separators: str = " -") -> Column:
    """Trim and lower-case a place name and replace each of ``separators`` with an underscore."""
    normalised = F.lower(strip(name))
    for separator in separators:
        normalised = F.replace(normalised, F.lit(separator), F.lit("_"))
    return normalised


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(F.to_date(date).cast("string"), "-", 2)
