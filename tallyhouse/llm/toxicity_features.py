"""Dense toxicity features, computed once per distinct token in a slice of texts."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import split_words, text_bytes

# Common insults in English, German, French and Spanish. Training learns more from the labels.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool fuck idiot imbecile jerk loser moron scum stupid
    arschloch depp dummkopf trottel versager
    abruti connard crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()

# Prefix lengths used as stems, so that evidence generalizes to unseen inflections.
STEM_LETTERS = (5, 7)

# Minimum evidence, in nats, for a learned term to count as a weak, moderate or strong signal.
EVIDENCE_TIERS = (4.0, 8.0, 16.0)

_NEARBY_WORDS = 4
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
_OBFUSCATED_PATTERN = (
    r"^([013457]*\pL+[013457@$!*]+\pL[\pL013457@$!*]*|(\pL[._-]){2,}\pL)$"
)
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems with their evidence of toxicity (log-likelihood ratios).

    Row 0 of ``evidence`` is for clean training texts and row 1 for toxic ones. Both hold
    leave-one-out values, so that a text's own label doesn't leak into its features. Row ``UNSEEN``
    is for all other texts.
    """

    terms: list[str]
    evidence: np.ndarray

    UNSEEN = 2


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each text's distinct words and stems as parallel arrays of text indices and terms."""
    words = split_words(texts)
    terms = pa.concat_arrays(
        _words_and_stems(_normalize_tokens(words.vocabulary)[0])
    ).dictionary_encode()
    codes = (
        pc.fill_null(terms.indices, -1).to_numpy().reshape(1 + len(STEM_LETTERS), -1)
    )
    codes = codes[:, words.codes]
    num_terms = max(len(terms.dictionary), 1)
    pairs = np.sort((words.owners() * num_terms + codes)[codes >= 0])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs // num_terms, terms.dictionary.take(pairs % num_terms)


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, evidence_row: int
) -> np.ndarray:
    """Return one feature vector per text, using the given row of ``lexicon.evidence``.

    The features are the density and distinct count of built-in insults, alone and combined with
    each tier's learned words and stems; the density of second-person words and the fraction of
    insults near one; the rates of all-caps and obfuscated words; the ratios of uppercase letters,
    punctuation and ``!``/``?``; and the log word count.
    """
    words = split_words(texts)
    text_indices = words.owners()
    word_counts = np.maximum(words.counts(), 1)
    normalized, is_obfuscated = _normalize_tokens(words.vocabulary)
    normalized_codes = normalized.dictionary_encode().indices.to_numpy()

    def find_positions(token_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(token_mask[words.codes])

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts))

    def count_distinct_per_text(positions: np.ndarray) -> np.ndarray:
        pairs = (
            text_indices[positions] * len(normalized)
            + normalized_codes[words.codes[positions]]
        )
        return count_per_text(positions[np.unique(pairs, return_index=True)[1]])

    terms = pa.concat_arrays(_words_and_stems(normalized))
    lexicon_indices = pc.index_in(terms, pa.array(lexicon.terms, terms.type))
    evidence = np.append(lexicon.evidence[evidence_row], 0)[
        pc.fill_null(lexicon_indices, -1).to_numpy()
    ]
    word_evidence, *stem_evidence = evidence.reshape(1 + len(STEM_LETTERS), -1)
    max_evidence = np.max([word_evidence, *stem_evidence], axis=0)
    is_known_insult = _is_in(normalized, INSULTS)
    token_masks = [is_known_insult]
    for tier in EVIDENCE_TIERS:
        token_masks += [
            is_known_insult | (word_evidence >= tier),
            is_known_insult | (max_evidence >= tier),
        ]
    hits = [find_positions(token_mask) for token_mask in token_masks]

    pronoun_positions = find_positions(_is_in(normalized, SECOND_PERSON))
    insult_positions = hits[-1]
    window_start = np.maximum(
        insult_positions - _NEARBY_WORDS, words.bounds[text_indices[insult_positions]]
    )
    window_end = np.minimum(
        insult_positions + _NEARBY_WORDS + 1,
        words.bounds[text_indices[insult_positions] + 1],
    )
    targeted_positions = insult_positions[
        np.searchsorted(pronoun_positions, window_start)
        < np.searchsorted(pronoun_positions, window_end)
    ]
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.vocabulary), pc.greater(pc.utf8_length(normalized), 2)
    )

    return np.column_stack(
        [
            *(count_per_text(positions) / word_counts for positions in hits),
            *(count_distinct_per_text(positions) for positions in hits),
            count_per_text(pronoun_positions) / word_counts,
            count_per_text(targeted_positions)
            / np.maximum(count_per_text(insult_positions), 1),
            count_per_text(find_positions(np.asarray(is_all_caps))) / word_counts,
            count_per_text(find_positions(is_obfuscated)) / word_counts,
            *(
                _char_ratio(texts, chars)
                for chars in (string.ascii_uppercase, string.punctuation, "!?")
            ),
            np.log(word_counts),
        ]
    )


def _normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase tokens, trim punctuation and deobfuscate; also flag which were obfuscated."""
    trimmed = pc.utf8_trim(pc.utf8_lower(tokens), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED_PATTERN)
    obfuscated = trimmed.filter(is_obfuscated).to_pylist()
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", token.translate(_DEOBFUSCATION_TABLE))
        for token in obfuscated
    ]
    normalized = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    return normalized, np.asarray(is_obfuscated)


def _words_and_stems(tokens: pa.Array) -> list[pa.Array]:
    """Return the words, then their space-suffixed stems per length; null if a word is too short."""
    lengths = pc.utf8_length(tokens)
    stems = (
        pc.utf8_rpad(pc.utf8_slice_codeunits(tokens, 0, n), n + 1) for n in STEM_LETTERS
    )
    return [
        pc.if_else(pc.greater_equal(lengths, min_length), terms, None)
        for min_length, terms in zip((1, *STEM_LETTERS), (tokens, *stems))
    ]


def _is_in(tokens: pa.Array, word_list: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(tokens, pa.array(word_list, tokens.type)))


def _char_ratio(texts: pa.Array, chars: str) -> np.ndarray:
    """Return the fraction of each text's bytes that are in ``chars``, which must be ASCII."""
    data, bounds = text_bytes(texts)
    byte_mask = np.zeros(256, bool)
    byte_mask[list(chars.encode())] = True
    cumulative_counts = np.searchsorted(np.flatnonzero(byte_mask[data]), bounds)
    return np.diff(cumulative_counts) / np.maximum(np.diff(bounds), 1)
