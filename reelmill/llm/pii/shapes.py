"""Word shape features: ``Smith,`` maps to ``Aaaaa,`` and ``555-0143`` to ``000-0000``.

Millions of words share only a few thousand shapes, so features are computed once per shape.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Cue words that introduce PII or are part of it, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme señor señora",
    "name": "name dear signed contact patient",
    "phone": "tel phone mobile fax call telefon téléphone teléfono",
    "born": "born dob birthday birth geboren nacido",
    "street": "street road avenue lane drive boulevard rd ave blvd",
    "iban": "iban",
    "at": "[at] (at)",
    "dot": "[dot] (dot)",
}
# Context window: relative positions of the words whose features contribute to a word's tag.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
TRAILING_PUNCTUATION = ".,;:!?"

_CUE_NAMES = ("", *CUES)
_CUE_IDS = {
    word + punctuation: _CUE_NAMES.index(cue)
    for cue, words in CUES.items()
    for word in words.split()
    for punctuation in ("", *TRAILING_PUNCTUATION)
}
# Shapes are truncated to this length, so additional length does not change a word's features.
_MAX_SHAPE_LENGTH = 24


class Tokens(NamedTuple):
    """The words of a tokenized text.

    ``features`` lists the features of each word type, with a final entry for the line boundary.
    ``types`` has a row per offset in ``CONTEXT_OFFSETS``. ``line_starts`` holds the index of each
    line's first word.
    """

    starts: np.ndarray
    ends: np.ndarray
    line_starts: np.ndarray
    types: np.ndarray
    features: list[list[str]]


def tokenize(text: str) -> Tokens:
    """Split text on whitespace and extract word features. Offsets are in code points."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_shapes = _build_shape_table(code_points)[code_points]
    in_word = char_shapes != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]

    offsets = pa.py_buffer(np.append(0, np.cumsum(ends - starts)))

    def to_word_array(char_bytes: np.ndarray) -> pa.Array:
        buffers = [None, offsets, pa.py_buffer(char_bytes[in_word])]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    shapes = to_word_array(char_shapes).dictionary_encode()
    cue_ids = _lookup_cue_ids(
        to_word_array(np.frombuffer(_to_lower_latin1(text), np.uint8))
    )
    word_types = pa.array(
        shapes.indices.to_numpy() * len(_CUE_NAMES) + cue_ids
    ).dictionary_encode()
    distinct_shapes = shapes.dictionary.to_pylist()
    features = [
        _extract_features(distinct_shapes[shape_id].decode(), _CUE_NAMES[cue_id])
        for shape_id, cue_id in zip(
            *np.divmod(word_types.dictionary.to_numpy(), len(_CUE_NAMES))
        )
    ]

    line_ids = np.searchsorted(np.flatnonzero(code_points == ord("\n")), starts)
    context_types = _get_context_types(
        word_types.indices.to_numpy(), line_ids, edge=len(features)
    )
    line_starts = np.flatnonzero(np.diff(line_ids, prepend=-1))
    return Tokens(starts, ends, line_starts, context_types, [*features, ["edge"]])


def incidence(tokens: Tokens, feature_names: Sequence[str]) -> np.ndarray:
    """Build a multi-hot matrix with a row per word type and a column per feature name."""
    feature_index = {feature: index for index, feature in enumerate(feature_names)}
    matrix = np.zeros((len(tokens.features), len(feature_names)), np.float32)
    for row, features in zip(matrix, tokens.features):
        row[
            [feature_index[feature] for feature in features if feature in feature_index]
        ] = 1
    return matrix


def _build_shape_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table from code point to shape, covering every code point in the input."""
    table = np.zeros(int(code_points.max(initial=127)) + 1, np.uint8)
    for code_point in (
        *range(128),
        *np.flatnonzero(np.bincount(code_points[code_points > 127])),
    ):
        table[code_point] = ord(_character_shape(chr(code_point)))
    return table


def _character_shape(character: str) -> str:
    if character.isspace():
        return " "
    if character.isalpha():
        return "A" if character.isupper() else "a"
    if character.isdigit():
        return "0"
    return character if character in string.punctuation else "~"


def _to_lower_latin1(text: str) -> bytes:
    return text.encode("latin-1", "replace").lower()


def _lookup_cue_ids(words: pa.Array) -> np.ndarray:
    cue_words = pa.array(map(_to_lower_latin1, _CUE_IDS), words.type)
    indices = pc.index_in(words, cue_words).fill_null(len(cue_words)).to_numpy()
    return np.array([*_CUE_IDS.values(), 0], np.int32)[indices]


def _extract_features(shape: str, cue: str) -> list[str]:
    stripped = shape.rstrip(TRAILING_PUNCTUATION)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)[:_MAX_SHAPE_LENGTH]
    punctuation = shape[len(stripped) :][:1]
    features = [
        "word",
        f"outline={short_shape}",
        f"mark={punctuation}",
        f"both={short_shape}{punctuation}",
    ]
    if "0" in stripped:
        features += ["digits", f"shape={stripped[:_MAX_SHAPE_LENGTH]}"]
    if cue:
        features.append(f"cue={cue}")
    return features


def _get_context_types(
    types: np.ndarray, line_ids: np.ndarray, edge: int
) -> np.ndarray:
    """Return the word type at each context offset of each word, or ``edge`` outside its line."""
    radius = max(map(abs, CONTEXT_OFFSETS))
    padded_types = np.pad(types, radius)
    padded_line_ids = np.pad(line_ids, radius, constant_values=-1)
    windows = [
        slice(radius + offset, radius + offset + len(types))
        for offset in CONTEXT_OFFSETS
    ]
    return np.stack(
        [
            np.where(padded_line_ids[window] == line_ids, padded_types[window], edge)
            for window in windows
        ]
    )
