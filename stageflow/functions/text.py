"""Cleaning and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. SQL's trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ALPHANUMERIC = r"[\p{L}\p{N}]"
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]"


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def normalize_text(text: Column) -> Column:
    """Strip and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip_white_space(text))


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric token: ``in-progress`` becomes ``In-Progress``.

    Spark's ``initcap`` treats only spaces as word boundaries.
    """
    tokens = F.regexp_extract_all(
        F.lower(text), F.lit(f"{ALPHANUMERIC}+|{NOT_ALPHANUMERIC}+"), 0
    )
    capitalized = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(F.left(token, F.lit(1))), F.substr(token, F.lit(2))
        ),
    )
    return F.array_join(capitalized, "")


def normalize_header(header: Column) -> Column:
    """The column name for a free-text header: ``No. of Products (S)`` becomes ``no_of_products_s``."""
    return F.btrim(
        F.regexp_replace(F.lower(header), f"{NOT_ALPHANUMERIC}+", "_"), F.lit("_")
    )
