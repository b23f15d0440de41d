"""Encode texts as token ids, with a cache so that frequent words are tokenized only once."""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmill.llm.batches import split_words

CACHE_BYTES = 80 * 2**20

_ENCODE_BATCH_SIZE = 2_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# A word of Latin letters with an optional trailing period or comma.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = " One two,  THREE.\t4 5\n\n(six) 's Été.\r\n"


class Encoder:
    """Produces exactly the token ids of a ``tokenizers`` definition, adding no special tokens.

    If the tokenizer discards whitespace and case and splits words from punctuation, encoding the
    words and punctuation separately is equivalent to encoding the whole text. Their ids are then
    cached, up to ``CACHE_BYTES``. Any other tokenizer receives the texts unchanged.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = _split_trailing_punctuation(pa.array(_PROBE_TEXT.split())).to_pylist()
        text_ids, *part_ids = self._encode([_PROBE_TEXT, *parts]).to_pylist()
        self._goes_by_words = text_ids == list(chain(*part_ids))
        self._cache = pa.schema(
            {"word": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._goes_by_words:
            return [ids.values.to_numpy() for ids in self._encode(texts.to_pylist())]
        words = split_words(texts)
        parts = _split_trailing_punctuation(
            words.distinct.cast(pa.string())
        ).dictionary_encode()
        ids_per_part = self._word_ids(parts.dictionary).take(parts.indices)
        ids_per_distinct_word = pa.ListArray.from_arrays(
            ids_per_part.offsets[::2], ids_per_part.values
        )
        ids_per_word = ids_per_distinct_word.take(words.codes)
        ids = ids_per_word.values.to_numpy()
        bounds = ids_per_word.offsets.to_numpy()[words.bounds]
        return [ids[start:end] for start, end in pairwise(bounds)]

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        cache_hits = self._cache.filter(pc.is_in(self._cache["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        new_entries = pa.table(
            {"word": cache_misses, "ids": self._encode(cache_misses.to_pylist())}
        )
        batch_entries = pa.concat_tables([cache_hits, new_entries])
        is_full = self._cache.nbytes > CACHE_BYTES
        self._cache = (
            batch_entries if is_full else pa.concat_tables([self._cache, new_entries])
        )
        indices = pc.index_in(words, batch_entries["word"].combine_chunks())
        return batch_entries["ids"].combine_chunks().take(indices)

    def _encode(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            encoding
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts, e.g. ``Word,`` into ``word`` and ``,``.

    A word that does not match ``_PLAIN_WORD`` is left unchanged and paired with an empty string.
    """
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stripped = pc.if_else(is_plain, pc.utf8_rtrim(words, ".,"), words)
    punctuation = pc.if_else(
        pc.equal(stripped, words), "", pc.utf8_slice_codeunits(words, -1)
    )
    parts = pa.concat_arrays(
        [pc.if_else(is_plain, pc.utf8_lower(stripped), words), punctuation]
    )
    return parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel())
