"""Whole texts to token ids with a ``tokenizers`` file, a batch of texts at a time.

Most of a corpus is words seen before. Texts are cut at places where a token
always ends, each distinct piece of a batch is encoded once by the tokenizer and
remembered, and the ids of a text are those of its pieces in a row.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 16 << 20
REMEMBERED_PIECES = 1 << 20
REMEMBERED_BYTES = 64

_ASCII = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_ASCII, np.frombuffer(b" \n", np.uint8))
_WORD = np.array([bytes([c]).isalnum() for c in range(128)] + [False] * 128)
_MARK = (_ASCII > 32) & (_ASCII < 127) & ~_WORD
_SOLID = (_ASCII > 32) & (_ASCII < 127)
_TWO_BYTE_LEAD = (_ASCII >= 0xC3) & (_ASCII <= 0xDF)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts; equal to encoding every text on its own.

    A text is cut before a space or line break that follows a visible character,
    and between an ASCII letter or digit and an ASCII mark. Pre-tokenizers that
    split off white space and marks never let a token cross these places. A text
    that holds the spelling of a special token is left in one piece.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (uint32), in order; a null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, side="right")))
            yield from self._encode_group(texts.slice(start, stop - start))
            start = stop

    def _encode_group(self, texts: pa.Array) -> Iterator[np.ndarray]:
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            yield from (np.empty(0, np.uint32) for _ in range(len(texts)))
            return
        chars = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]

        pieces = self._pieces(texts, chars, bounds)
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(pieces) - 1, [None, pa.py_buffer(pieces), pa.py_buffer(chars)]).dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_pylist()).take(coded.indices)
        piece_ends = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4
        flat = np.frombuffer(ids.buffers()[2] or b"", np.uint32, count=int(piece_ends[-1]))
        text_ends = piece_ends[np.searchsorted(pieces, bounds)]
        for a, b in zip(text_ends, text_ends[1:]):
            yield flat[a:b]

    def _pieces(self, texts: pa.Array, chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Offsets at which the pieces start, and the end."""
        before, here = chars[:-1], chars[1:]
        letter = np.zeros(len(before), bool)
        letter[1:] = _TWO_BYTE_LEAD[chars[:-2]]
        cut = np.zeros(len(chars) + 1, bool)
        cut[1:-1] = (_SPACE[here] & (_SOLID[before] | letter)) | (_MARK[here] & _WORD[before])
        for word in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, word).to_numpy(zero_copy_only=False)):
                cut[bounds[i]:bounds[i + 1]] = False
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _ids_of(self, pieces: list[bytes]) -> pa.Array:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        found = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        fresh = {p: array("I", e.ids).tobytes() for p, e in zip(new, found)}
        out = pa.array([fresh[p] if p in fresh else self.known[p] for p in pieces], pa.large_binary())
        self.known.update((p, ids) for p, ids in fresh.items() if len(p) <= REMEMBERED_BYTES)
        return out


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker, kept from task to task."""
    return TextEncoder(path)
