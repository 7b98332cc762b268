"""Records of CSV texts and cells of CSV lines, however many there are."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted cell (doubled quotes inside stand for one), or any text up to the next comma.
# Possessive repeats keep no way back, so cells of any length fit into the stack.
_CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
# Text up to a line end outside quotes; a last record may be cut off within quotes.
_RECORD = r'((?:[^"\n]++|"[^"]*+(?:"|\z))++|(?=\n))(?:\n|\z)'


def csv_records(text: Column) -> Column:
    """The records of a CSV text with LF or CRLF line ends; line ends within quotes belong to their cell."""
    return F.transform(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: F.regexp_replace(r, "\r\\z", ""))


def csv_cells(line: Column, empty_as_null: bool = False) -> Column:
    """The line's cells as an array of text. A backslash is an ordinary character.

    An empty cell is '', or NULL with ``empty_as_null``, which leaves a quoted empty cell ''.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL), F.lit(1))
    inner = lambda c: F.replace(F.substr(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    quoted = lambda c: c.startswith('"') & c.endswith('"') & (F.length(c) > 1)
    plain = (lambda c: F.when(c != "", c)) if empty_as_null else (lambda c: c)
    return F.transform(raw, lambda c: F.when(quoted(c), inner(c)).otherwise(plain(c)))
