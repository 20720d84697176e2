"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    concat,
    concat_ws,
    contains,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    xxhash64,
)

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]+"
_OPENING = r"[\p{Ps}\p{Pi}\"'¿¡]?"
_CLOSING = r"[.,;:!?]?[\p{Pe}\p{Pf}\"']?"
_PLAIN_WORD = (
    rf"(?<![^{_SPACE}]){_OPENING}[\p{{L}}\p{{M}}'’-]++{_CLOSING}(?![^{_SPACE}])"
)
_SHORT_WORD = rf"[{_SPACE}][\p{{Ll}}\p{{Lo}}]{{1,3}}(?![^{_SPACE}])"
_SENTENCE_ENDS = ".!?…。\"'”’»)"
WINDOW_WORDS = 3


def text_signals(text: Column) -> Column:
    """A struct of counts over a whole text that is not null. Words are runs between ASCII white space.

    - `n_words`, `n_distinct_words`, and `word_chars`, the code points in words.
    - `n_repeat_words`: words in three-word windows that the text has twice or more, the first time included.
    - `n_echo_words`: words equal to the word before.
    - `n_plain_words`: words of letters, with at most ordinary punctuation around them.
    - `n_short_words`: words of one to three small letters, which in most languages are function words.
    - `n_symbols` (any of `#*$%&|<>`), `n_letters`, `n_capitals`, and `n_outbursts` such as `!!` or `?!`.
    - `n_lines` with a word; of those, `n_dup_lines` equal an earlier one and `n_closed_lines` end like a sentence.
    """
    parts = struct(
        text.alias("text"),
        array_remove(split(text, f"[{_SPACE}]"), "").alias("words"),
        F.filter(
            split(text, "\n"), lambda line: _trim_trailing_whitespace(line) != ""
        ).alias("lines"),
    )
    return _let(
        parts, lambda part: _compute_counts(part["text"], part["words"], part["lines"])
    )


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    def characters(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def is_closed(line: Column) -> Column:
        return contains(
            lit(_SENTENCE_ENDS), substring(_trim_trailing_whitespace(line), -1, 1)
        )

    word_chars = length(concat_ws("", words))
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": word_chars,
        "n_repeat_words": _count_repeated_words(words),
        "n_echo_words": size(
            F.filter(words, lambda word, place: word == get(words, place - 1))
        ),
        "n_plain_words": size(regexp_extract_all(text, lit(_PLAIN_WORD), 0)),
        "n_short_words": size(regexp_extract_all(text, lit(_SHORT_WORD), 0)),
        "n_symbols": characters(_SYMBOLS),
        "n_letters": word_chars - characters(rf"[^a-z{_SPACE}\p{{L}}\p{{M}}]+"),
        "n_capitals": characters(r"\p{Lu}+"),
        "n_outbursts": size(regexp_extract_all(text, lit("[!?][!?]+"), 0)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_closed_lines": size(F.filter(lines, is_closed)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, in n log n steps however much repeats.

    All windows are sorted by a hash with the position in its low bits. Only those whose hash repeats are then spelled
    out as `window <tab> position` and compared exactly.
    """

    def window(place: Column) -> list[Column]:
        return [get(words, place + step) for step in range(WINDOW_WORDS)]

    def hashed(_word: Column, place: Column) -> Column:
        return shiftleft(xxhash64(*window(place)), 32).bitwiseOR(place)

    def spelled(entry: Column) -> Column:
        place = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return concat(concat_ws(" ", *window(place)), lit("\t"), place.cast("string"))

    def covered(entry: Column) -> Column:
        first = substring_index(entry, "\t", -1).cast("int")
        return sequence(first, first + WINDOW_WORDS - 1)

    openers = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    suspects = _filter_duplicate_keys(
        transform(openers, hashed), lambda entry: shiftright(entry, 32)
    )
    repeats = _filter_duplicate_keys(
        transform(suspects, spelled), lambda entry: substring_index(entry, "\t", 1)
    )
    return size(array_distinct(flatten(transform(repeats, covered))))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key, which has to be their leading part, another entry has too."""

    def among_neighbours(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return key(entry).isin(
                key(get(ordered, place - 1)), key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return _let(sort_array(entries), among_neighbours)


def _trim_trailing_whitespace(line: Column) -> Column:
    return rtrim(line, lit(" \t\x0b\x0c\r"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once. Named by a projection, it might be inlined into a lambda and run for every element."""
    return transform(array(value), body)[0]
