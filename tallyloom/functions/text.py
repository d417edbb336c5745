"""Unicode-aware string expressions. Null input always returns null."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    reflect,
    regexp_extract_all,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyloom.functions.names import ColumnLike, col

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(col(text), lit(WHITE_SPACE))


def normalize_nfc(text: ColumnLike) -> Column:
    """Normalize the text to Unicode NFC using the ICU library bundled with Spark.

    The ICU call is slow, so it is skipped for Latin text and precomposed Hangul syllables, which are already NFC.
    """
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), col(text), lit(False)
    )
    return when(col(text).rlike(r"[^\x00-\u02FF\uAC00-\uD7A3]"), normalized).otherwise(
        col(text)
    )


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return when(col(text) != "", col(text))


def change_case(text: ColumnLike, case: Literal["lower", "upper"]) -> Column:
    """Convert the text to lowercase or uppercase."""
    return {"lower": lower, "upper": upper}[case](col(text))


def capitalize(text: ColumnLike) -> Column:
    """Uppercase the first character and lowercase the rest, unlike `initcap`, which capitalizes every word."""
    return F.concat(upper(substring(col(text), 1, 1)), lower(substr(col(text), lit(2))))


def concat(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Returns null if any part is null."""
    return F.concat(*[lit(part).cast("string") for part in parts])


def split(text: ColumnLike, separator: str) -> Column:
    """Split the text on a literal (non-regex) separator."""
    pattern = "".join(
        character if character.isalnum() else "\\" + character
        for character in separator
    )
    return F.split(col(text), pattern)


def tokens(text: ColumnLike, separator: str = ";") -> Column:
    """Split a delimited list and strip each item. Empty and duplicate items are kept."""
    return transform(split(text, separator), strip)


def words(text: ColumnLike) -> Column:
    """Tokenize the text into runs of letters and digits in any script, NFC-normalized and lowercased."""
    return regexp_extract_all(lower(normalize_nfc(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_bigrams(word_list: ColumnLike) -> Column:
    """Return the space-separated bigrams of an array of words."""
    return regexp_extract_all(
        concat_ws(" ", lit(""), col(word_list)), lit(" (?=([^ ]+ [^ ]+))"), 1
    )
