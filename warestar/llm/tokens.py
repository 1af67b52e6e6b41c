"""Fast token ids for many texts from a tokenizer file whose tokens never cross words."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from warestar.llm.texts import SpanHashes, totals

#: Words whose ids are remembered at a time.
REMEMBERED_WORDS = 400_000
#: Ends the last token of each word in the vocabulary.
WORD_END = "</w>"

SPACE, LETTER, DIGIT, SYMBOL = range(4)
KIND = np.array([SPACE if chr(b) in "\t\n\v\f\r " else LETTER if b >= 128 or chr(b).isalpha() else DIGIT if chr(b).isdigit() else SYMBOL
                 for b in range(256)], np.uint8)
#: First byte of the letters from À to ÿ. Texts with other characters beyond ASCII go to the tokenizer whole.
LATIN = 0xC3
#: An apostrophe at the start of a word takes these with it.
SHORT_FORMS = [b"s", b"t", b"m", b"d", b"re", b"ve", b"ll"]


def _shifted(data: np.ndarray, by: int) -> np.ndarray:
    """The byte so many places further on, or before; zeros beyond the ends."""
    out = np.zeros_like(data)
    if by > 0:
        out[:-by] = data[by:]
    else:
        out[-by:] = data[:by]
    return out


class WordTokens:
    """Cuts texts into words as the tokenizer does and encodes each different word once."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for word, i in vocabulary.items() if word.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[int, int] = {}
        self._flat, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        ids = np.array(self._tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("this tokenizer does not mark the end of every word")
        self._numbers.update(zip(hashes, range(len(self._numbers), len(self._numbers) + len(words)), strict=True))
        self._starts = np.concatenate([self._starts, len(self._flat) + ends])
        self._flat = np.concatenate([self._flat, ids])

    @staticmethod
    def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = KIND[data]
        breaks = (kinds != _shifted(kinds, -1)) | (kinds == DIGIT)
        first = np.zeros(len(data) + 4, bool)
        first[bounds] = True
        breaks |= first[:len(data)]
        marks = np.flatnonzero(breaks & (data == ord("'")))
        for form in SHORT_FORMS:
            at = marks[marks + len(form) < len(data)]
            for k, letter in enumerate(form, 1):
                at = at[(data[at + k] == letter) & ~first[at + k]]
            breaks[at + 1] = False
            after = at + len(form) + 1
            breaks[after[after < len(data)]] = True
        starts = np.flatnonzero(breaks)
        ends = np.append(starts[1:], len(data))
        some = kinds[starts] != SPACE
        return starts[some], ends[some]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Ids of the texts data[bounds[i]:bounds[i + 1]]."""
        before = _shifted(data, -1)
        odd = (data >= 0xC2) & (data != LATIN) | (before == LATIN) & ((data == 0x97) | (data == 0xB7))  # × and ÷
        odd |= (data == ord("<")) & (_shifted(data, 1) == ord("|"))  # may be a special token
        slow = totals(odd, bounds) > 0
        upper = (data >= 65) & (data <= 90) | (before == LATIN) & (data >= 0x80) & (data <= 0x9E)
        lower = data + (upper.astype(np.uint8) << 5)

        starts, ends = self._words(lower, bounds)
        owner = np.searchsorted(bounds, starts, "right") - 1
        some = ~slow[owner]
        starts, ends, owner = starts[some], ends[some], owner[some]
        hashes, first, which = np.unique(SpanHashes(lower).of(starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        new = [k for k, h in enumerate(hashes) if h not in self._numbers]
        if new:
            text = lower.tobytes()
            self._learn([hashes[k] for k in new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)])
        numbers = np.fromiter(map(self._numbers.__getitem__, hashes), np.int64, len(hashes))[which]

        size = self._starts[numbers + 1] - self._starts[numbers]
        until = np.cumsum(size)
        flat = self._flat[np.repeat(self._starts[numbers] - until + size, size) + np.arange(until[-1] if len(until) else 0)]
        out = np.split(flat, np.cumsum(totals(size, np.searchsorted(owner, np.arange(len(bounds)))))[:-1])
        for i in np.flatnonzero(slow):
            text = data[bounds[i]:bounds[i + 1]].tobytes().decode()
            out[i] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        return out
