"""Dense features for the toxicity model, computed from the text alone."""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from shelfwash.llm.tasks import to_utf8_buffer
from shelfwash.llm.words import Words, mix64

# Words that are often abusive in English. Other languages rely on the learned lexicon.
WORD_LISTS = {
    "insult": """creep cretin disgusting dumb fool freak idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid ugly useless worthless""",
    "profanity": "arse ass asshole bastard bitch bullshit crap damn fuck fucking piss shit",
    "threat": "beat choke destroy die hurt kill murder punch shoot stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton
    vous votre tú usted ustedes vosotros"""

PROXIMITY_WINDOW = 5

# Prefixes of these byte lengths approximate stems, so that unseen inflections still match.
STEM_BYTES = (4, 5)

FEATURE_NAMES = (
    *(
        f"{term_type}_{metric}"
        for term_type in ("word", "stem")
        for metric in ("weight", "density", "strongest", "variety")
    ),
    *(f"{name}_density" for name in WORD_LISTS),
    "listed_words",
    "second_person_density",
    "aimed_at_reader",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_LOWER, _CAPITAL, _EXCLAMATION, _MASK, _DIGIT, _PUNCTUATION = range(1, 7)
_CHAR_CLASSES = {
    _LOWER: b"abcdefghijklmnopqrstuvwxyz",
    _CAPITAL: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _EXCLAMATION: b"!?",
    _MASK: b"*@$#%",
    _DIGIT: b"0123456789",
    _PUNCTUATION: b".,;:'\"()[]{}<>/\\|&^~`+=_-",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (char_class for char_class, chars in _CHAR_CLASSES.items() if code in chars), 0
    )
    for code in range(256)
)
_PREFILTER_BITS = 18


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes, with one weight per term and lexicon version."""

    terms: np.ndarray
    weights: np.ndarray

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `terms` that match the lexicon, and their entry indices."""
        candidates = np.flatnonzero(
            self._sieve[(terms >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        entries = np.searchsorted(self.terms, terms[candidates]).clip(
            max=len(self.terms) - 1
        )
        is_match = self.terms[entries] == terms[candidates]
        return candidates[is_match], entries[is_match]

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.terms >> 64 - _PREFILTER_BITS] = True
        return prefilter


def extract_term_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the stem hashes, the latter concatenated in `STEM_BYTES` order."""
    stems = [mix64(words.prefixes(size) | size << 56) for size in STEM_BYTES]
    return words.hashes, np.concatenate(stems)


def compute_dense_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> np.ndarray:
    """Compute one row of `FEATURE_NAMES` per text, using its lexicon version from `versions`."""
    words = Words.alphanumeric(texts)
    inv_word_count = 1 / np.maximum(words.counts, 1)

    def count_per_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.text_of(positions), weights, len(texts))

    features, lexicon_hits = [], []
    for terms in extract_term_hashes(words):
        positions, entries = lexicon.find(terms)
        positions %= max(len(words.starts), 1)
        text_idx = words.text_of(positions)
        weights = lexicon.weights[entries, versions[text_idx]]
        max_weight = np.zeros(len(texts))
        np.maximum.at(max_weight, text_idx, weights)
        unique_idx = np.unique(text_idx << 32 | entries, return_index=True)[1]
        total = count_per_text(positions, weights)
        features += [
            total,
            total * inv_word_count,
            max_weight,
            count_per_text(positions[unique_idx], weights[unique_idx]),
        ]
        lexicon_hits.append(positions[weights > 0])

    list_hits = [
        _lexicon_from_word_list(entries).find(words.hashes)[0]
        for entries in WORD_LISTS.values()
    ]
    features += [
        *(count_per_text(positions) * inv_word_count for positions in list_hits),
        count_per_text(np.concatenate(list_hits)),
    ]
    pronouns = _lexicon_from_word_list(SECOND_PERSON_PRONOUNS).find(words.hashes)[0]
    targeted_hits = _filter_by_proximity(
        words, np.unique(np.concatenate(lexicon_hits + list_hits)), pronouns
    )
    features += [
        count_per_text(pronouns) * inv_word_count,
        count_per_text(targeted_hits),
        *_character_rates(texts),
    ]
    return np.column_stack(features)


@cache
def _lexicon_from_word_list(entries: str) -> Lexicon:
    terms = np.unique(Words.alphanumeric(pa.array([entries])).hashes)
    return Lexicon(terms, np.ones((len(terms), 1)))


def _filter_by_proximity(
    words: Words, positions: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the positions within `PROXIMITY_WINDOW` words of an anchor in the same text."""
    text_idx = words.text_of(positions)
    start = np.maximum(positions - PROXIMITY_WINDOW, words.offsets[text_idx])
    end = np.minimum(positions + PROXIMITY_WINDOW + 1, words.offsets[text_idx + 1])
    return positions[np.searchsorted(anchors, end) > np.searchsorted(anchors, start)]


def _character_rates(texts: pa.Array) -> list[np.ndarray]:
    """Return the per-byte capital, exclamation, punctuation and obfuscation rates of each text.

    Obfuscation is a symbol or digit between two letters, as in "id1ot".
    """
    data, offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    positions = np.flatnonzero(byte_classes > _LOWER)
    char_class = byte_classes[positions]
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    is_obfuscated = (char_class >= _EXCLAMATION) & (char_class <= _DIGIT)
    is_obfuscated &= (positions > offsets[text_idx]) & (
        positions + 1 < offsets[text_idx + 1]
    )
    for step in (-1, 1):
        is_obfuscated &= np.isin(
            byte_classes.take(positions + step, mode="clip"), (_LOWER, _CAPITAL)
        )
    is_punctuation = (char_class >= _EXCLAMATION) & (char_class != _DIGIT)
    return [
        np.bincount(text_idx[mask], minlength=len(texts))
        / np.maximum(np.diff(offsets), 1)
        for mask in (
            char_class == _CAPITAL,
            char_class == _EXCLAMATION,
            is_punctuation,
            is_obfuscated,
        )
    ]
