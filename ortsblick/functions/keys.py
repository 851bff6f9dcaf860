"""Name normalisers as Spark column expressions.

Area and district names reach the tables in many spellings: padding, case,
umlauts written out, en dashes, abbreviations.  Tables link only by name, so
each join uses one of the keys below.  They are deliberately different and not
interchangeable:

* :func:`merge_key`      - trim, lower-case, fold umlauts; the general merge key
* :func:`slug_norm`      - also unifies dashes and white space; used for boundaries
* :func:`slug`           - file-safe form of :func:`slug_norm`
* :func:`norm_de`        - the warehouse spelling key; hyphens become spaces
* :func:`canonical_district` - the sheet cleaner's district form
* :func:`district_key`   - district key used to merge the district sheets

All are built from JVM string functions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case umlauts and sharp s with their two-letter spellings.
UMLAUT_FOLD_LOWER = [("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")]
# Upper-case umlauts keep their case when spelled out.
UMLAUT_FOLD_UPPER = [("Ä", "Ae"), ("Ö", "Oe"), ("Ü", "Ue")]
# Dash characters unified to '-' by the slug keys: en dash, em dash, figure
# dash, minus sign, hyphen, non-breaking hyphen.
SLUG_DASHES = "–—‒−‐‑"

_WS = r"(?U)\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) at both ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def _replace_all(c: Column, pairs) -> Column:
    for src, dst in pairs:
        c = F.replace(c, F.lit(src), F.lit(dst))
    return c


def fold_umlauts(c) -> Column:
    """ä ö ü ß to ae oe ue ss (lower-case letters only)."""
    return _replace_all(col_of(c), UMLAUT_FOLD_LOWER)


def merge_key(c) -> Column:
    """General merge key: trim white space, lower-case, fold ä ö ü ß.

    Dashes and inner spaces are kept, so an en-dash spelling stays distinct.
    NULL stays NULL: a missing name never forms a group or matches a key.
    """
    return fold_umlauts(F.lower(strip_ws(c)))


def trim_lower(c) -> Column:
    """Trim white space and lower-case, nothing else."""
    return F.lower(strip_ws(c))


def slug_norm(c) -> Column:
    """Comparison key for boundary names.

    Unicode dashes become '-', umlauts are spelled out (upper-case ones keep
    their capital), white space is trimmed and collapsed, then lower-cased.
    """
    x = F.translate(col_of(c), SLUG_DASHES, "-" * len(SLUG_DASHES))
    x = _replace_all(x, UMLAUT_FOLD_LOWER + UMLAUT_FOLD_UPPER)
    x = F.regexp_replace(strip_ws(x), r"(?U)\s+", " ")
    return F.lower(x)


def slug(c) -> Column:
    """File-safe slug: :func:`slug_norm` with spaces and underscores as '-'."""
    return F.translate(slug_norm(c), " _", "--")


def norm_de(c) -> Column:
    """Warehouse spelling key.

    Trim, spell out umlauts (lower-case result), turn every run of white space,
    '-' and '_' into one space, lower-case.  En dashes are not hyphens here.
    """
    x = _replace_all(strip_ws(c), UMLAUT_FOLD_LOWER + [("Ä", "ae"), ("Ö", "oe"), ("Ü", "ue")])
    x = F.regexp_replace(x, r"(?U)[\s\-_]+", " ")
    return F.lower(x)


def canonical_district(c) -> Column:
    """District form of the sheet cleaner.

    Only ö and Ö become 'oe'; dots are deleted; lower-case; trim; every single
    space becomes '-'.  Other umlauts, ß and dashes stay.
    """
    x = _replace_all(col_of(c), [("ö", "oe"), ("Ö", "oe")])
    x = F.replace(x, F.lit("."), F.lit(""))
    x = strip_ws(F.lower(x))
    return F.replace(x, F.lit(" "), F.lit("-"))


def district_base_key(c) -> Column:
    """District key before abbreviation resolution.

    Trim, lower-case, fold umlauts, drop dots, and turn runs of white space,
    hyphens and en dashes into one '-'.
    """
    x = merge_key(c)
    x = F.replace(x, F.lit("."), F.lit(""))
    return F.regexp_replace(x, r"(?U)[\s\-–]+", "-")


def title_case(c) -> Column:
    """Upper-case the first letter after start, space or hyphen; lower the rest."""
    parts = F.split(F.lower(strip_ws(c)), "-")
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "-")


# Display spellings restored by pretty names (lossy: every 'ue' becomes 'ü').
PRETTY_UNFOLD = [("Ae", "Ä"), ("Oe", "Ö"), ("Ue", "Ü"), ("ae", "ä"), ("oe", "ö"),
                 ("ue", "ü"), ("ss", "ß")]


def pretty_name(c) -> Column:
    """Display form of a key: capitalised words within hyphen parts, umlauts restored."""
    x = F.replace(F.lower(strip_ws(c)), F.lit("–"), F.lit("-"))
    x = F.array_join(F.transform(F.split(x, "-"), lambda p: F.initcap(p)), "-")
    return _replace_all(x, PRETTY_UNFOLD)


def pad_id(c, width: int) -> Column:
    """Id as text with leading zeros up to ``width`` digits, never truncated."""
    s = col_of(c).cast("string")
    return F.when(s.isNull(), None).otherwise(
        F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0"))
