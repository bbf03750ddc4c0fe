"""Text normalization and keyword-based classification."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
    trim,
)

from tallyloom.functions.columns import (
    ColumnOrName,
    all_of,
    to_column,
    first_match,
    map_values,
)


class KeywordRule(NamedTuple):
    """A rule that assigns ``category`` to text containing all of ``keywords``."""

    category: str
    keywords: Sequence[str]


def normalize_yo(text: ColumnOrName) -> Column:
    """Replace ё with е; Russian text uses them interchangeably."""
    return replace(to_column(text), lit("ё"), lit("е"))


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters, with ё normalized."""
    return regexp_extract_all(normalize_yo(lower(to_column(text))), lit(r"\p{L}+"), 0)


def lemmatize_text(text: ColumnOrName, lemmas: Mapping[str, str]) -> Column:
    """Replace each word with its lemma and join with spaces. Unknown words are kept.

    For more than a few hundred word forms, use ``operators.lexicon.lemmatize``.
    """
    return array_join(
        transform(extract_words(text), lambda word: map_values(word, lemmas, word)), " "
    )


def keyword_category(
    text: ColumnOrName, rules: Sequence[KeywordRule], otherwise: str | None = None
) -> Column:
    """Return the category of the first rule whose keywords all occur in the text."""
    text = to_column(text)
    cases = (
        (all_of(map(text.contains, keywords)), category) for category, keywords in rules
    )
    return first_match(cases, otherwise)


def canonical_name(
    name: ColumnOrName, aliases: Mapping[str, str], stems: Sequence[str] = ()
) -> Column:
    """Resolve exact aliases, then replace the name with the first of ``stems`` it contains."""
    name = map_values(name, aliases, to_column(name))
    return first_match(((name.contains(stem), stem) for stem in stems), name)


def strip_qualifier(name: ColumnOrName, phrases: Sequence[str]) -> Column:
    """Find the first of ``phrases`` in the name, and remove it wherever a space follows it."""
    name = to_column(name)
    cases = (
        (name.contains(phrase), replace(name, lit(f"{phrase} "))) for phrase in phrases
    )
    return first_match(cases, name)


def find_segment_with_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the first comma-separated segment with one of ``keywords`` as a space-delimited word.

    The result is trimmed and lowercased; null if no segment matches.
    """
    keyword_pattern = "|".join(map(re.escape, keywords))
    pattern = rf"(?:\A|,)((?:[^,]* )?(?:{keyword_pattern})(?: [^,]*)?)(?=,|\z)"
    segments = regexp_extract_all(lower(to_column(text)), lit(pattern), 1)
    return trim(get(segments, 0))
