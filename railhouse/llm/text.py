"""Words as every text operator here counts them.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. All other ASCII characters separate words. NULL texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: The same rule on UTF-8 bytes: letters in lower case, separators as spaces.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, for use inside tasks."""
    return text.translate(FOLD).split() if text else []


def spaced_words(text: Column) -> Column:
    """The text's words in lower case, joined by single spaces.

    ``lower`` also folds non-ASCII letters. That moves no word border, and the
    only such letter that becomes a plain ASCII word part is the Kelvin sign.
    """
    return F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " ")))


def word_count(spaced: Column) -> Column:
    """Number of words in the result of :func:`spaced_words`."""
    return F.when(spaced == "", F.lit(0)).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1
    ).cast("long")
