"""Text expressions: tokenising and measuring message texts.

Messages are split the way ``String.split(" ")`` does on the JVM: at every
single space U+0020, keeping empty pieces between double spaces and a leading
empty piece, but dropping trailing empty pieces. So ``"a  b"`` has three tokens,
``" a"`` two, ``"a  "`` one, ``""`` one (the empty token) and ``" "`` none.
No-break spaces and other whitespace do not split.

Lengths are counted in UTF-16 code units, so a character outside the basic
plane (most emoji) counts 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """array<string> of the single-space tokens of ``text``.

    ``rtrim`` strips only U+0020, which is exactly the trailing-empty-piece
    rule; a text made only of spaces has no token at all.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return F.when((t != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def lower_tokens(text: Column | str) -> Column:
    """Tokens of the lower-cased text (Unicode default casing, locale free)."""
    return tokens(F.lower(_col(text)))


def utf16_length(text: Column | str) -> Column:
    """Length of ``text`` in UTF-16 code units, as int."""
    return F.shiftright(F.octet_length(F.encode(_col(text), "UTF-16BE")), 1)


def hashtag_tokens(tok: Column | str) -> Column:
    """Keep the tokens that start with '#' and are longer than that character."""
    return F.filter(_col(tok), lambda x: x.startswith("#") & (F.length(x) > 1))
