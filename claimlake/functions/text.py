"""String expressions for names, codes, keys and fuzzy word matching."""

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASED_OR_UNCASED_RUN = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
_WORD = r"[\p{L}\p{N}]+"


def title_case(name: Column) -> Column:
    """Capitalise every run of letters, so that ``o'brien`` becomes ``O'Brien``.

    ``initcap`` alone starts a new word only after a space.
    """
    runs = F.regexp_extract_all(name, F.lit(_CASED_OR_UNCASED_RUN), 0)
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def recode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Replace codes using ``mapping``, leaving unmapped values unchanged."""
    return F.coalesce(*(F.when(code == old, new) for old, new in mapping.items()), code)


def prefix_key(copy_number: Column, key: Column) -> Column:
    """Prefix a key with its copy number, as in ``7_abc``. A null key stays null."""
    return F.concat(copy_number.cast("string"), F.lit("_"), key)


def extract_copy_number(key: Column) -> Column:
    """Return the copy number added by ``prefix_key``, or null if there is none."""
    return F.substring_index(key, "_", 1).try_cast("int")


def strip_key_prefix(key: Column) -> Column:
    """Remove the copy number prefix from a key."""
    return F.substr(key, F.instr(key, "_") + 1)


def find_closest_word(text: Column, term: str, min_similarity: float) -> Column:
    """Return the word most similar to ``term`` as ``struct(word, score)``, or null if none reaches the threshold.

    Matching is case-insensitive. The score is the Jaccard similarity of the two words' trigrams, with each
    word padded by two leading spaces and one trailing space. Ties go to the lexicographically smallest word.
    """
    term = term.lower()
    term_trigrams = sorted(
        {f"  {term} "[pos : pos + 3] for pos in range(len(term) + 1)}
    )
    inner_trigrams = [gram for gram in term_trigrams if " " not in gram]
    # A match must contain some of the term's inner trigrams. Substring checks filter out most
    # texts, and a regex filters out most remaining words, before any trigram set is built.
    min_inner_matches = math.ceil(min_similarity * len(term_trigrams) - 1e-9) - (
        len(term_trigrams) - len(inner_trigrams)
    )
    prefilter_pattern = (
        "|".join(map(re.escape, inner_trigrams)) if min_inner_matches > 0 else ""
    )

    def score_word(word: Column) -> Column:
        padded = F.concat(F.lit("  "), word, F.lit(" "))
        word_trigrams = F.transform(
            F.sequence(F.lit(1), F.length(word) + 1),
            lambda pos: padded.substr(pos, F.lit(3)),
        )
        overlap = F.size(
            F.filter(F.lit(term_trigrams), lambda gram: padded.contains(gram))
        )
        score = F.when(word == term, 1.0).otherwise(
            overlap
            / (len(term_trigrams) + F.size(F.array_distinct(word_trigrams)) - overlap)
        )
        return F.struct(word.alias("word"), score.alias("score"))

    def keep_best_match(best: Column, candidate: Column) -> Column:
        is_better = F.coalesce(
            candidate["score"] > best["score"], candidate["score"] >= min_similarity
        )
        return F.when(is_better, candidate).otherwise(best)

    lower_text = F.lower(text)
    words = F.filter(
        F.regexp_extract_all(lower_text, F.lit(_WORD), 0),
        lambda word: word.rlike(prefilter_pattern),
    )
    no_match = F.lit(None).cast("struct<word: string, score: double>")
    best_match = F.aggregate(
        F.transform(F.sort_array(F.array_distinct(words)), score_word),
        no_match,
        keep_best_match,
    )
    inner_match_count = sum(
        (lower_text.contains(gram).cast("int") for gram in inner_trigrams), F.lit(0)
    )
    return F.when(inner_match_count >= min_inner_matches, best_match)
