"""Token ids of whole texts under a byte-level BPE tokenizer, encoding each distinct word once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brewchain.llm.text_arrays import text_slices

SLICE_BYTES = 8_000_000
KNOWN = 200_000  # words that a task remembers, about 40 MB; it starts afresh beyond
LONGEST = 64  # characters of a word that is remembered
TOGETHER = 200  # new words encoded in one call
_LETTER, _STOP = (np.isin(np.arange(256), list(x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,;:!?"))
_UNICODE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` file as the library does, without added special tokens.

    The tokenizer must split texts before each single space between words, which it writes as ``Ġ``, and
    between a letter and a punctuation mark, as byte-level ones do.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._starts = np.zeros(max(vocabulary.values()) + 1, bool)
        self._starts[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        # texts with these aren't cut: added tokens may hold spaces, and white space joins a space beside it
        added = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._uncut = "|".join([*added, f" {_UNICODE_SPACE}", f"{_UNICODE_SPACE} "])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null has none."""
        for start, stop, data, offsets in text_slices(texts, SLICE_BYTES):
            uncut = pc.match_substring_regex(pc.fill_null(texts.slice(start, stop - start), ""), self._uncut)
            words, rows = self._words(data, offsets, np.asarray(uncut))
            distinct = words.dictionary_encode()
            ids = self._ids(distinct.dictionary.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            firsts = np.cumsum(sizes) - sizes
            word = np.asarray(distinct.indices)
            ends = np.concatenate(([0], np.cumsum(sizes[word])))
            places = np.repeat(firsts[word] - ends[:-1], sizes[word]) + np.arange(ends[-1])
            found = np.frombuffer(b"".join(ids), "<u4")[places]
            for a, b in zip(ends[rows[:-1]], ends[rows[1:]], strict=True):
                yield found[a:b]

    @staticmethod
    def _words(data: np.ndarray, offsets: np.ndarray, uncut: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The texts cut before single spaces and before stops after a letter, and the rows' offsets in words."""
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        spaces = np.flatnonzero(data == 32)
        spaces = spaces[(spaces > 0) & (spaces < len(data) - 1)]
        spaces = spaces[~blank[spaces - 1] & ~blank[spaces + 1]]
        row = np.searchsorted(offsets, spaces, side="right") - 1
        spaces = spaces[~uncut[row] & (spaces + 1 < offsets[row + 1])]
        stops = np.flatnonzero(_LETTER[data[:-1]] & _STOP[data[1:]]) + 1
        stops = stops[~uncut[np.searchsorted(offsets, stops, side="right") - 1]]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = edge[spaces] = edge[stops] = True
        cuts = np.flatnonzero(edge)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        return words, np.searchsorted(cuts, offsets)

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > KNOWN:
            self._known = {}
        known = self._known
        new = [word for word in words if word not in known]
        # a space that starts a word is the only one in it, so the ids of many words can be told apart
        plain = [word for word in new if word.rfind(" ") == 0 and len(word) <= LONGEST]
        for k in range(0, len(plain), TOGETHER):
            some = plain[k : k + TOGETHER]
            ids = self._encode(["".join(some)])[0]
            cuts = [*(4 * np.flatnonzero(self._starts[ids])).tolist(), 4 * len(ids)]
            joined = ids.tobytes()
            known.update(zip(some, (joined[a:b] for a, b in pairwise(cuts)), strict=True))
        others = [word for word in new if word not in known]
        own = {word: ids.tobytes() for word, ids in zip(others, self._encode(others), strict=True)}
        found = [known[word] if word in known else own[word] for word in words]
        known.update((word, ids) for word, ids in own.items() if len(word) <= LONGEST)
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
