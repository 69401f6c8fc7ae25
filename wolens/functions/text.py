"""String expressions: Unicode-aware stripping, canonical label lookup and title case."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping labels: the characters for which
# Python's str.isspace() is true (tab, line feed, vertical tab, form feed, carriage return,
# the four information separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space). The zero-width space is not white space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Look a value up in a literal dictionary; a miss (or null) gives ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), _col(c))
    if default is None:
        return found
    return F.coalesce(found, F.lit(default))


def canonical_label(c: str | Column, labels: Iterable[str]) -> Column:
    """Strip a raw label and map it case-insensitively to its canonical spelling.

    A label that matches no canonical one is kept stripped, in its original case.
    """
    stripped = strip_whitespace(c)
    mapping = {label.lower(): label for label in labels}
    return F.coalesce(lookup(F.lower(stripped), mapping), stripped)


# Zero-width split points between a letter and a non-letter, in either direction.
_LETTER_RUN_BOUNDARY = r"(?<=\P{L})(?=\p{L})|(?<=\p{L})(?=\P{L})"


def title_case(c: str | Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case other letters."""
    runs = F.split(_col(c), _LETTER_RUN_BOUNDARY)
    titled = F.transform(
        runs,
        lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substr(run, F.lit(2)))),
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(titled, ""))
