"""Token ids of whole texts under a vocabulary that merges inside words only.

White space ends a word in such a vocabulary and yields no token, so a text's ids are those of its
space-separated pieces one after another. Each task encodes a distinct piece once and then copies
its ids, which is several times faster than encoding every text.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from tokenizers import Tokenizer

_WORD_END = "</w>"
_BOUNDARY = "<|startoftext|>"
_PIECES_AT_ONCE = 2000
_MOST_PIECES = 600_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters and signs never share a token run, so a word is known whatever sign follows it. An apostrophe
# may belong to a run with letters, and of the other bytes only the accented Latin letters are told apart.
_LETTER, _SIGN = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _SIGN
_ACCENTED = np.zeros(256, dtype=bool)
_ACCENTED[[b for b in range(0x80, 0xC0) if chr(b + 0x40).isalpha()]] = True
#: The capital letter whose lower case depends on the letters behind it, also across signs.
_SIGMA = "Σ".encode()


def split_pieces(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Lower-cased pieces of all texts in a row, and the number of pieces of each text."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined, dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    if _SIGMA not in joined:
        kind = _KIND[data]
        accented = np.flatnonzero((data[:-1] == 0xC3) & _ACCENTED[data[1:]])
        kind[accented] = kind[accented + 1] = _LETTER
        cuts = np.flatnonzero(kind[1:] + kind[:-1] == _LETTER + _SIGN) + 1
        data = np.insert(data, cuts, 32)
        ends = ends + np.searchsorted(cuts, ends)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    first = int(len(data) > 0 and not space[0])
    counts = np.diff(np.searchsorted(starts, ends) + first, prepend=0)
    return data.tobytes().lower().split(), counts


class WordTokenizer:
    """Encodes texts with the ``tokenizers`` file at ``path``, without special tokens; their
    strings in a text count as ordinary text. The file must lower-case its input and drop white
    space."""

    def __init__(self, path: str):
        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True
        self._bounded = Tokenizer.from_file(path)
        self._boundary = self._bounded.token_to_id(_BOUNDARY)
        vocabulary = self._plain.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self._piece: dict[bytes, int] = {}
        self._ids = np.zeros(0, dtype=np.uint32)
        self._start = np.zeros(0, dtype=np.int64)
        self._length = np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        if len(self._piece) > _MOST_PIECES:
            self._forget()
        pieces, counts = split_pieces(texts)
        at = np.fromiter(map(self._piece.get, pieces, repeat(-1)), dtype=np.int64, count=len(pieces))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            self._learn({pieces[i] for i in unknown})
            at[unknown] = [self._piece[pieces[i]] for i in unknown]
        lengths = self._length[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(self._start[at] - (ends - lengths), lengths) + np.arange(total)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return ids, np.diff(bounds)

    def _learn(self, pieces: set[bytes]) -> None:
        words, others = [], []
        for piece in pieces:
            text = piece.decode()
            (words if text.isalpha() else others).append(text)
        ids, lengths = [], []
        for i in range(0, len(words), _PIECES_AT_ONCE):
            part = words[i : i + _PIECES_AT_ONCE]
            found = np.array(self._plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.flatnonzero(self._ends_word[found]) + 1
            if len(ends) == len(part):
                ids.append(found)
                lengths.append(np.diff(ends, prepend=0))
            else:  # a letter that is normalised into several runs
                self._encode_bounded(part, ids, lengths)
        for i in range(0, len(others), _PIECES_AT_ONCE):
            self._encode_bounded(others[i : i + _PIECES_AT_ONCE], ids, lengths)
        known = len(self._piece)
        self._piece.update((w.encode(), known + i) for i, w in enumerate([*words, *others]))
        lengths = np.concatenate(lengths)
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(lengths) - lengths])
        self._length = np.concatenate([self._length, lengths])
        self._ids = np.concatenate([self._ids, *ids])

    def _encode_bounded(self, pieces: list[str], ids: list, lengths: list) -> None:
        if any("<|" in p for p in pieces):  # may hold the boundary's own text
            for e in self._plain.encode_batch_fast(pieces, add_special_tokens=False):
                ids.append(np.array(e.ids, dtype=np.uint32))
                lengths.append(np.array([len(e.ids)]))
            return
        joined = _BOUNDARY.join([*pieces, ""])
        found = np.array(self._bounded.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.uint32)
        bounds = np.flatnonzero(found == self._boundary)
        ids.append(found[found != self._boundary])
        lengths.append(np.diff(bounds, prepend=-1) - 1)
