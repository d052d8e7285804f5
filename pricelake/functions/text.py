"""Text cleaning expressions: name normalisation, price labels, whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_UNICODE = "(?U)"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (Python's ``str.strip()``)."""
    return F.regexp_replace(c, f"{_UNICODE}^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for null or text made only of whitespace."""
    return c.isNull() | (strip_unicode(c) == "")


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only, as SQL ``trim`` does."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Python's ``str.title()``: a cased letter is upper-cased at the start of the
    text or after an uncased character and lower-cased elsewhere.

    The text is cut after every uncased character, so that each piece starts
    where ``title()`` would start a word; ``initcap`` then handles a piece.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{Lu}\p{Ll}\p{Lt}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_name(name: Column) -> Column:
    """Normalised product name, stored with each loaded observation.

    In order: strip, lower-case, collapse whitespace runs to one space, delete
    everything but letters, digits, underscore, space and hyphen (any script),
    then title-case.  Spaces left behind by the deletion stay.
    """
    s = F.lower(strip_unicode(name))
    s = F.regexp_replace(s, f"{_UNICODE}{WS_CLASS}+", " ")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_ \-]", "")
    return title_case(s)


def price_from_label(label: Column) -> Column:
    """Join every ASCII digit of a price label into one number; no digit gives 0.

    Separators are lost on purpose: '1 299,50 ₽' gives 129950.0.
    """
    digits = F.regexp_replace(label, "[^0-9]", "")
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("double"), F.lit(0.0))
