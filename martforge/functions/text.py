"""Unicode-aware text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim only strips the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_NEITHER_CASED_NOR_SPACE = r"[^a-z A-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a category or payment type for comparison."""
    return F.lower(trimmed(text))


def title_cased(text: Column) -> Column:
    """Convert to title case, capitalizing every run of letters: ``d'oeste-sul`` becomes ``D'Oeste-Sul``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after all other delimiters.
    A preceding pipe marks it for removal. Pipes in the input are preserved, as each is always followed by a marker.
    """
    spaced = F.regexp_replace(text, _NEITHER_CASED_NOR_SPACE, "$0| ")
    return F.replace(F.initcap(spaced), F.lit("| "), F.lit(""))
