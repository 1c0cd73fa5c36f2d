"""Dense toxicity features: lexicon densities, second-person usage, capitals and obfuscation."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowsieve.llm.arrays import (
    count_per_row,
    flatten_bytes,
    list_array,
    to_object_array,
    offsets_to_row_indices,
    run_offsets,
    split_words,
)

# Common abusive terms in English. Other words and languages are learned from labelled texts.
SEED_LEXICONS = {
    "insult": "clown coward creep disgusting dumb fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum stupid trash ugly useless worthless",
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucking shit",
    "threat": "choke destroy die hurt kill murder punch stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre "
    "tú usted ustedes vosotros"
)
# Maps leetspeak digits and symbols to the letters they represent.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

PUNCTUATION_CHARS = string.punctuation + "¡¿«»‘’“”„…"
_TRIPLE_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
OBFUSCATION_PATTERN = (
    rf"[a-z][013457@$!*]+[a-z]|(?:[a-z][._-]){{2}}[a-z]|{_TRIPLE_LETTER_PATTERN}"
)
PROXIMITY_WINDOW_WORDS = 4
BURST_WINDOW_WORDS = 100
# Minimum weight for a word to count as a hit. Seed lexicon words get at least this weight.
HIT_WEIGHT = 0.7

FEATURES = (
    *(f"{name}_density" for name in SEED_LEXICONS),
    "weight_density",
    "weight_mass",
    "top_weight",
    "hit_count",
    "hit_density",
    "hit_burst",
    "second_person_rate",
    "addressed_hits",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
)


class Lexicon(NamedTuple):
    """Learned terms and their weights in [0, 1], with one weight column per lexicon version."""

    terms: pa.Array
    weights: np.ndarray


def extract_distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the list of distinct normalised words in each text."""
    raw_words, codes, offsets = split_words(texts)
    words, _ = _normalize(raw_words)
    terms = words.dictionary_encode()
    keys = np.sort(
        offsets_to_row_indices(offsets) << 32 | terms.indices.to_numpy()[codes]
    )
    keys = keys[run_offsets(keys)[:-1]]
    term_offsets = np.searchsorted(keys >> 32, np.arange(len(offsets)))
    return list_array(terms.dictionary.take(keys & 2**32 - 1), term_offsets)


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using its lexicon version from ``versions``.

    ``weight_mass`` is divided by the square root of the word count, so it stays small both for one
    incidental hit in a short text and for a few in a long one.
    """
    raw_words, codes, offsets = split_words(texts)
    words, is_obfuscated = _normalize(raw_words)
    row_ids = offsets_to_row_indices(offsets)
    word_counts = np.maximum(np.diff(offsets), 1)
    data, byte_offsets = flatten_bytes(texts)

    def match_terms(terms: str) -> np.ndarray:
        return to_object_array(pc.is_in(words, pa.array(terms.split())))

    def word_rate(mask: np.ndarray) -> np.ndarray:
        return count_per_row(mask[codes], offsets) / word_counts

    def byte_rate(characters: str) -> np.ndarray:
        mask = np.isin(np.arange(256), [*characters.encode()]).take(data)
        return count_per_row(mask, byte_offsets) / np.maximum(np.diff(byte_offsets), 1)

    def sum_per_row(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids[positions], values, len(texts))

    def max_per_row(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, row_ids[positions], values)
        return result

    seed_masks = {name: match_terms(terms) for name, terms in SEED_LEXICONS.items()}
    is_seed = np.any([*seed_masks.values()], axis=0)
    term_ids = pc.index_in(words, lexicon.terms).fill_null(-1).to_numpy()
    matches = np.flatnonzero((is_seed | (term_ids >= 0))[codes])
    padded_weights = np.pad(lexicon.weights, ((0, 1), (0, 0)))
    learned_weights = padded_weights[
        term_ids[codes[matches]], versions[row_ids[matches]]
    ]
    weights = np.maximum(learned_weights, HIT_WEIGHT * is_seed[codes[matches]])
    hits = matches[weights >= HIT_WEIGHT]
    is_second_person = match_terms(SECOND_PERSON_PRONOUNS)
    distances = _distance_to_nearest(
        hits, np.flatnonzero(is_second_person[codes]), row_ids
    )
    burst_ends = np.minimum(hits + BURST_WINDOW_WORDS, offsets[1:][row_ids[hits]])
    features = {
        **{f"{name}_density": word_rate(mask) for name, mask in seed_masks.items()},
        "weight_density": sum_per_row(matches, weights) / word_counts,
        "weight_mass": sum_per_row(matches, weights) / np.sqrt(word_counts),
        "top_weight": max_per_row(matches, weights),
        "hit_count": sum_per_row(hits),
        "hit_density": sum_per_row(hits) / word_counts,
        "hit_burst": max_per_row(
            hits, np.searchsorted(hits, burst_ends) - np.arange(len(hits))
        ),
        "second_person_rate": word_rate(is_second_person),
        "addressed_hits": sum_per_row(hits, distances <= PROXIMITY_WINDOW_WORDS),
        "second_person_proximity": max_per_row(hits, 1 / (1 + distances)),
        "capital_rate": byte_rate(string.ascii_uppercase),
        "shouted_word_rate": word_rate(to_object_array(pc.utf8_is_upper(raw_words))),
        "exclamation_rate": byte_rate("!?"),
        "punctuation_rate": byte_rate(string.punctuation),
        "obfuscation_rate": word_rate(is_obfuscated),
        "obfuscated_hits": sum_per_row(hits, is_obfuscated[codes[hits]]),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _normalize(raw_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case, trim punctuation and deobfuscate. Return the words and an obfuscation mask."""
    words = pc.utf8_trim(pc.utf8_lower(raw_words), PUNCTUATION_CHARS)
    is_obfuscated = pc.match_substring_regex(words, OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1{2,}|[._-]", r"\1", word.translate(LEETSPEAK_MAP))
        for word in to_object_array(words.filter(is_obfuscated))
    ]
    return pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, words.type)
    ), to_object_array(is_obfuscated)


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the distance in words to the nearest target in the same text, or infinity if none."""
    min_distances = np.full(len(positions), np.inf)
    if len(targets):
        next_idx = np.searchsorted(targets, positions)
        for neighbours in (
            targets.take(next_idx - 1, mode="clip"),
            targets.take(next_idx, mode="clip"),
        ):
            distances = np.where(
                row_ids[neighbours] == row_ids[positions],
                np.abs(neighbours - positions),
                np.inf,
            )
            min_distances = np.minimum(min_distances, distances)
    return min_distances
