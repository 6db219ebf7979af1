"""Cut many texts into stretches at white space at once, so that each different stretch is worked on once.

Words of natural text repeat, but looking each of them up costs more than most work on it. Here the
cutting and the search for different stretches run in Arrow over whole slices of a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Different stretches that a Python worker remembers before it starts anew.
REMEMBERED = 250_000
#: New stretches that are encoded at once, unless a caller says otherwise.
AT_ONCE = 50_000

#: Bytes that may begin a white-space character, in UTF-8.
_BLANK = np.zeros(256, bool)
_BLANK[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_STOP = np.isin(np.arange(256), [ord(","), ord(".")])
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def cut_stretches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All stretches of ``texts`` in order, and where each text's stretches begin in them (one entry more).

    A stretch begins at each text and at each space or line break that is the last white space before
    a word, so it keeps what stands before its word. A comma or full stop after a letter begins one too. Null texts count as empty.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets - (base := offsets[0])
    data = np.frombuffer(data or b"", np.uint8)[base:base + offsets[-1]]
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        cut[:-2] = ((data[:-1] == 32) | (data[:-1] == 10)) & ~_BLANK[data[1:]]
        cut[np.maximum(offsets[1:] - 1, 0)] = False  # white space that ends a text
        cut[1:-1] |= _STOP[data[1:]] & _LETTER[data[:-1]]
    cut[offsets[:-1]] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


class Memory(dict):
    """Ids of stretches, packed as 32-bit integers; ``encode`` gives those of a list of new ones."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], at_once: int = AT_ONCE) -> None:
        super().__init__()
        self.encode, self.at_once = encode, at_once

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin in them (one entry more)."""
        if len(self) > REMEMBERED:
            self.clear()
        words, first = cut_stretches(texts)
        different = words.dictionary.to_pylist()
        new = [w for w in different if w not in self]
        for at in range(0, len(new), self.at_once):
            part = new[at:at + self.at_once]
            self.update(zip(part, self.encode(part), strict=True))
        packed = list(map(self.__getitem__, different))
        ends = np.cumsum([0, *map(len, packed)]) // 4
        lists = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        taken = lists.take(words.indices)
        begin = np.append(0, np.cumsum((ends[1:] - ends[:-1])[words.indices.to_numpy()])) if len(words) else np.zeros(1, np.int64)
        return taken.flatten().to_numpy(), begin[first]
