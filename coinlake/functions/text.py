"""Text cleaning for labels such as regions, token names and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces and the like).
_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
# A split point right after white space or any ASCII punctuation character:
# each piece then starts a new word.
_WORD_START = r"(?<=[\p{IsWhite_Space}\p{Punct}])"


def trim_space(col: Column | str) -> Column:
    """Strip all leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts after white space or ASCII punctuation, so ``play-to-earn``
    becomes ``Play-To-Earn`` and ``x.io`` becomes ``X.Io``. Spark's ``initcap``
    alone only starts words after spaces, so the text is cut after every
    delimiter, each piece is capitalised and the pieces are joined again.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, _WORD_START)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
