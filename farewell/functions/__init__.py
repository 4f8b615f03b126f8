"""Column-to-Column helpers. Every one is a built-in Spark expression, so it
stays in the JVM and inside whole-stage code generation where Spark allows."""

from farewell.functions.flags import decode_flag, flag_score
from farewell.functions.keys import canonical_key, integer_text, numeric_value
from farewell.functions.numbers import deviation, half_up_hundredths, last_word, rounded_mean
from farewell.functions.text import (
    casefold,
    end_sentence,
    normalize_text,
    sentence_case,
    strip_whitespace,
    strip_wrapping,
    text_or_empty,
    words,
)

__all__ = [
    "canonical_key", "integer_text", "numeric_value", "decode_flag", "flag_score",
    "deviation", "half_up_hundredths", "last_word", "rounded_mean", "casefold",
    "end_sentence", "normalize_text", "sentence_case", "strip_whitespace",
    "strip_wrapping", "text_or_empty", "words",
]
