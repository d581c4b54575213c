"""Text and code column expressions.

All functions take and return ``Column`` objects so they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the plain letter each one folds to, in the same
# order (upper case first, then lower case).  Together with the removal of
# combining marks this gives the same result as Unicode NFKD decomposition
# followed by dropping the marks, for the Latin-1 and Latin Extended-A letters
# that occur in Spanish and Portuguese place names.
ACCENTED = "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇÝáàâäãåéèêëíìîïóòôöõúùûüñçýÿ"
UNACCENTED = "AAAAAAEEEEIIIIOOOOOUUUUNCYaaaaaaeeeeiiiiooooouuuuncyy"


# The characters with the Unicode White_Space property: tab to carriage
# return, space, next line, no-break space, Ogham space, the en quad to hair
# space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind, tabs included.

    ``F.trim`` only removes the space character; the case forms also carry
    tabs and other white space around names and dates.  ``btrim`` with the
    explicit set of white-space characters avoids a regular expression per
    value.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def fold_accents(c: str | Column) -> Column:
    """Remove accents: precomposed letters map to their base letter and
    combining marks (decomposed text) are dropped."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, UNACCENTED), r"\p{M}", "")


def normalize_text(c: str | Column, accents: bool = True) -> Column:
    """Place-name key: upper case, trimmed, and (by default) accent-free.

    ``accents=False`` only trims and upper-cases, which is what the
    descriptive tables use to name regions of occurrence.
    """
    out = F.upper(trim_all(c))
    return fold_accents(out) if accents else out


def strip_float_suffix(c: str | Column) -> Column:
    """Drop a trailing ``.0`` (or ``.00``...) left by a numeric round trip."""
    return F.regexp_replace(trim_all(c), r"\.0+$", "")


def pad_code(c: str | Column, width: int) -> Column:
    """Zero-pad an area code to ``width`` characters, keeping longer codes.

    ``5001`` and ``5001.0`` both give ``05001``; ``123456`` stays as is
    (``lpad`` alone would truncate it).
    """
    raw = strip_float_suffix(_col(c).cast("string"))
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(
        F.lpad(raw, F.greatest(F.lit(width), F.length(raw)), "0")
    )


def replace_aliases(c: str | Column, mapping: dict[str, str] | None) -> Column:
    """Whole-value replacement; values not in ``mapping`` pass through."""
    col = _col(c)
    if not mapping:
        return col
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)


def decode_codes(c: str | Column, codebook: dict) -> Column:
    """Code to label; values outside the codebook become null."""
    pairs = []
    for k, v in codebook.items():
        pairs.extend([F.lit(str(k)), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("string"))
