"""Text column expressions.

All of these are built from native Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR and form feed.
# Vertical tab and U+00A0 are deliberately not separators.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"

# Characters that separate normalized words: anything but ASCII a-z.
NON_LETTER_RUN = "[^a-z]+"

# Separators of the punctuation tokenizer: space, double quote, comma,
# parentheses and asterisk.
PUNCTUATION_RUN = '[ ",()*]+'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_split(text) -> Column:
    """Array of whitespace-separated pieces; the first and last may be ''."""
    return F.split(_col(text), WHITESPACE_RUN)


def whitespace_tokens(text) -> Column:
    """Array of whitespace tokens: maximal runs of non-separator characters."""
    return F.filter(whitespace_split(text), lambda t: t != "")


def normalized_words(text) -> Column:
    """Lower-case locale-independently, then keep maximal runs of a-z."""
    return F.filter(F.split(F.lower(_col(text)), NON_LETTER_RUN), lambda t: t != "")


def punctuation_tokens(text) -> Column:
    """Tokens split on space, double quote, comma, parentheses and asterisk."""
    return F.filter(F.split(_col(text), PUNCTUATION_RUN), lambda t: t != "")


def lower_text(text) -> Column:
    """Locale-independent lower case."""
    return F.lower(_col(text))


def upper_text(text) -> Column:
    """Locale-independent full upper case ('ß' becomes 'SS')."""
    return F.upper(_col(text))


def replace_pattern(text, pattern: str, replacement: str) -> Column:
    """Replace every match of a Java regular expression."""
    return F.regexp_replace(_col(text), pattern, replacement)


def anagram_key(word) -> Column:
    """The word's code points sorted ascending, case and repeats kept."""
    return F.array_join(F.sort_array(F.split(_col(word), "")), "")


def strip_cr(text) -> Column:
    """Remove one trailing CR, the rest of a CRLF line ending."""
    t = _col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def format_set(members) -> Column:
    """Render a set as '{a, b}'."""
    return F.concat(F.lit("{"), F.array_join(_col(members), ", "), F.lit("}"))


def format_pair_bag(rows, first: str, second: str) -> Column:
    """Render an array of two-field structs as '{(a,b),(c,d)}'."""
    tuples = F.transform(_col(rows), lambda r: F.concat(F.lit("("), r[first], F.lit(","), r[second], F.lit(")")))
    return F.concat(F.lit("{"), F.array_join(tuples, ","), F.lit("}"))


def join_fields(*cols) -> Column:
    """Join the arguments' string forms with ','; nulls are skipped."""
    return F.concat_ws(",", *[_col(c).cast("string") for c in cols])


def tuple_text(col, data_type) -> Column:
    """Render a value in tuple notation: structs as '(a,b)', arrays as
    '{(a,b),(c,d)}', atoms as their string form, with no escaping."""
    from pyspark.sql.types import ArrayType, StructType

    c = _col(col)
    if isinstance(data_type, StructType):
        parts = [tuple_text(c[f.name], f.dataType) for f in data_type.fields]
        return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    if isinstance(data_type, ArrayType):
        inner = F.transform(c, lambda e: tuple_text(e, data_type.elementType))
        return F.concat(F.lit("{"), F.array_join(inner, ","), F.lit("}"))
    return c.cast("string")


def tuple_lines(df) -> Column:
    """One text line per row: every column in tuple notation, tab-separated."""
    return F.concat_ws("\t", *[tuple_text(f.name, f.dataType) for f in df.schema.fields])
