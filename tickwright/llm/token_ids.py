"""Token ids of whole texts, encoded piece by piece.

Texts repeat their words, so each worker remembers the ids of the pieces it has
encoded.  Texts are cut only before a white space that follows another
character, and between a word of letters and a punctuation mark.  Tokenizers
that split text there themselves, as those that first cut it into words do,
give the same ids for the pieces as for the whole.

Some megabytes of text are cut, looked up and put together at once, on the
bytes of the Arrow column.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low:high + 1] = True
    return found


_SPACE = _bytes_in((9, 13), (32, 32))
_LETTER = _bytes_in((65, 90), (97, 122))
_MARK = np.isin(np.arange(256), list(b".,;:!?|$%&*#"))
#: Last bytes of the white spaces beyond ASCII, which follow 0xC2, or 0xE1 to 0xE3 and one more byte.
_WIDE_SPACE_2, _WIDE_SPACE_3 = _bytes_in((0x85, 0x85), (0xA0, 0xA0)), _bytes_in((0x80, 0x8A), (0x9F, 0x9F), (0xA8, 0xA9), (0xAF, 0xAF))

_PLAIN = re.compile(r"[ \n][a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def piece_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of several texts start in their joined UTF-8 bytes.

    Where the bytes leave it open whether a cut is safe, none is made."""
    space = _SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = at[data[at - 1] >= 0x80]
    last, second, third = data[wide - 1], data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    is_start = np.zeros(len(data), bool)
    is_start[at] = True
    is_start[wide[((second == 0xC2) & _WIDE_SPACE_2[last]) | ((third >= 0xE1) & (third <= 0xE3) & _WIDE_SPACE_3[last])]] = False
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    # The first word of each piece ends before a mark that follows its letters.
    latin = np.zeros(len(data) + 1, bool)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    latin[lead] = latin[lead + 1] = True
    other = np.append(np.flatnonzero(~(_LETTER[data] | latin[:-1])), len(data))
    solid = np.append(np.flatnonzero(~space), len(data))
    word = solid[np.searchsorted(solid, starts)]
    word_end = other[np.searchsorted(other, word)]
    next_start = np.append(starts[1:], len(data))
    inside = (word_end > word) & (word_end < next_start)
    marks = word_end[inside]
    is_start[marks[_MARK[data[marks]]]] = True
    return np.flatnonzero(is_start)


class TokenIds:
    """Encoder that remembers the ids of up to ``limit`` pieces."""

    def __init__(self, path: str, limit: int = 700_000, slice_bytes: int = 4 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.limit, self.slice_bytes = limit, slice_bytes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        #: Ids of all known pieces in a row, and where each piece's ids start.
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """Number of each piece among the known ones; new ones are encoded together."""
        if len(self.known) + len(pieces) > self.limit:
            self._forget()
        new = {piece: piece.decode("utf-8", "replace") for piece in pieces if piece not in self.known}
        if new:
            # Pieces of one white space and a word can follow each other in one text.
            plain = {piece: text for piece, text in new.items() if _PLAIN.fullmatch(text)}
            others = {piece: text for piece, text in new.items() if piece not in plain}
            words = list(plain.values())
            made = [self._joined(words[k:k + 500]) for k in range(0, len(words), 500)]
            for encoding in self.tokenizer.encode_batch_fast(list(others.values()), add_special_tokens=False):
                made.append((np.array(encoding.ids, np.uint32), [len(encoding.ids)]))
            self.known.update(zip([*plain, *others], range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, *(ids for ids, _ in made)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([counts for _, counts in made]))])
        return np.array([self.known[piece] for piece in pieces], np.int64)

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces encoded as one text, and how many each piece has."""
        encoding = self.tokenizer.encode("".join(pieces), add_special_tokens=False)
        reached = np.fromiter((end for _, end in encoding.offsets), np.int64, len(encoding))
        of = np.searchsorted(np.cumsum([len(piece) for piece in pieces]), reached)
        return np.array(encoding.ids, np.uint32), np.bincount(of, minlength=len(pieces))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text of a string column, as little-endian 32-bit
        integers; a null text is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + self.slice_bytes, "right")) - 1)
            yield from self._encoded(data[ends[low]:ends[high]], ends[low:high + 1] - ends[low])
            low = high

    def _encoded(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
        """Ids of the texts between ``bounds`` of ``data``."""
        if not len(data):
            yield from (b"" for _ in bounds[1:])
            return
        starts = piece_starts(data, bounds[:-1][bounds[:-1] < len(data)])
        offsets = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        number = self._numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        first, lengths = self.starts[number], self.starts[number + 1] - self.starts[number]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + lengths, lengths)].astype("<u4", copy=False)
        before = np.append(0, ends)[np.searchsorted(offsets, bounds)]
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            yield ids[a:b].tobytes()


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder for a tokenizer file, shared by the tasks of a worker."""
    return TokenIds(path)
