"""The parting-words cleaner as column expressions, and word splitting.

The cleaner strips outer whitespace, then outer ASCII double quotes, then
whitespace again; it ends the text with '.' unless it already ends in '.', '!'
or '?'; and it sentence-cases each piece between occurrences of '. '. It is
lossy on purpose (names and 'I' are lower-cased) and not idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Leading run, or a trailing run matched only from its first character; the
# look-behind keeps long inner runs of spaces linear instead of quadratic.
_OUTER_WHITESPACE = rf"^{WHITESPACE}+|(?<!{WHITESPACE}){WHITESPACE}+\z"

# A word: a maximal run of Unicode letters, decimal digits and
# apostrophes, holding at least one letter or digit.
WORD = r"[\p{L}\p{Nd}']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """Null becomes ``''``."""
    return F.coalesce(_col(c), F.lit(""))


def strip_whitespace(c: Column | str) -> Column:
    """Removes :data:`WHITESPACE` at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def strip_wrapping(c: Column | str) -> Column:
    """Strips whitespace, then every ASCII '"' at both ends, then whitespace again."""
    return strip_whitespace(F.btrim(strip_whitespace(c), F.lit('"')))


def end_sentence(c: Column | str) -> Column:
    """Appends '.' unless the text ends in '.', '!' or '?'; '' becomes '.'."""
    return F.regexp_replace(_col(c), r"(?<![.!?])\z", ".")


def _capitalize(piece: Column) -> Column:
    # initcap on the first character title-cases it the way Python does
    # ('ß' gives 'Ss', 'ǆ' gives 'ǅ'); the rest is lower-cased.
    return F.concat(F.initcap(F.substring(piece, 1, 1)), F.lower(F.substr(piece, F.lit(2))))


def sentence_case(c: Column | str) -> Column:
    """Splits on the literal '. ', capitalizes each piece, rejoins with '. '."""
    return F.array_join(F.transform(F.split(_col(c), r"\. ", -1), _capitalize), ". ")


def normalize_text(c: Column | str) -> Column:
    """The whole cleaner: null or '' gives ''; anything else is stripped,
    ended and sentence-cased."""
    raw = text_or_empty(c)
    return (F.when(raw == "", F.lit(""))
            .otherwise(sentence_case(end_sentence(strip_wrapping(raw)))))


# Unicode full case folding: letters that fold to one character, and those that
# fold to several, such as sharp s.
_FOLDED = {chr(i): chr(i).casefold() for i in range(0x110000) if chr(i).casefold() != chr(i)}
_TO_ONE = {a: b for a, b in _FOLDED.items() if len(b) == 1}
_TO_SEVERAL = {a: b for a, b in _FOLDED.items() if len(b) > 1}


def casefold(c: Column | str) -> Column:
    """Case folding for caseless comparison ('ß', 'SS' and 'ss' all give 'ss')."""
    folded = F.translate(_col(c), "".join(_TO_ONE), "".join(_TO_ONE.values()))
    table = F.create_map(*[F.lit(x) for pair in _TO_SEVERAL.items() for x in pair])
    letters = F.transform(F.split(folded, ""), lambda x: F.coalesce(F.element_at(table, x), x))
    return F.when(folded.rlike(f"[{''.join(_TO_SEVERAL)}]"), F.array_join(letters, "")) \
        .otherwise(folded)


def words(c: Column | str) -> Column:
    """The words of the lower-cased text, as an array in order of occurrence."""
    found = F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD), 0)
    return F.filter(found, lambda w: w.rlike(r"[^']"))
