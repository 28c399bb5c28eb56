"""Text cleaning on Columns.

Spark's ``trim`` removes only spaces and ``initcap`` capitalises only after
white space, so ``in-person`` would stay ``In-person``.  Title-casing here
works on maximal runs of letters, which is what merges ``IOS``/``ios`` into
``Ios`` and ``in-person`` into ``In-Person``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_text(col) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines); keep case."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def title_case(col) -> Column:
    """Strip, then upper-case the first letter of each run of letters and lower-case the rest.

    ``' iOS'`` becomes ``'Ios'``, ``'frost LANCE '`` becomes ``'Frost Lance'``.
    Null stays null.
    """
    parts = F.regexp_extract_all(strip_text(col), F.lit(_LETTER_RUNS), 1)
    cased = F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def is_blank(col) -> Column:
    """True when the value is null, empty, or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(r"^\s*$")
