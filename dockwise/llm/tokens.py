"""Token ids of whole texts, encoded word by word with a shared memory.

The supported tokenizers split a text at white space before they look at
characters, so a text's ids are its words' ids in a row.  Words repeat, so
each distinct word is encoded once per worker and looked up afterwards; the
memory holds about `REMEMBERED` words and then starts anew.  Words that are new
in several texts are encoded together, and where a tokenizer separates letters
from punctuation, a word is encoded once for all marks that follow it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np

REMEMBERED = 1_000_000
_PER_CALL = 20_000

# Unicode white space but for the space and the line break (Python's \s has
# four control characters more).
_OTHER_SPACES = ("\t\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                 "\u2028\u2029\u202f\u205f\u3000")
_WS = f"[ \n{_OTHER_SPACES}]"
_WORD = f"[^ \n{_OTHER_SPACES}]"
# A word keeps one white space character before it; of a longer run, the
# others form a piece of their own.
_PIECES = re.compile(f"{_WS}?{_WORD}+|{_WS}+(?={_WS}{_WORD})|{_WS}+")
# Latin and Cyrillic letters, which no normalization joins with their neighbours.
_LETTERS = [c for c in map(chr, [*range(0x250), *range(0x400, 0x530)]) if c.isalpha()]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to arrays of ids, equal to encoding them whole."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = self._tokenizer.get_added_tokens_decoder()
        self._between = next(((i, token.content) for i, token in special.items()), None)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # If marks never join with letters, words of plain letters can go straight to the model.
        apart = self._split("a,.") == [*self._split("a"), *self._split(",.")] and not any(
            token.content.isalpha() for token in special.values())
        self._letters = {ord(c): found[0] for c in _LETTERS if len(found := self._split(c)) == 1} if apart else {}
        letters = "".join(map(chr, self._letters)) or "^\\s\\S"
        self._plain = re.compile(f"[{letters}]+")
        self._marked = re.compile(f"(\n?[{letters}]+)([!-/:-@[-`{{-~]+)")  # followed by ASCII punctuation
        self._pieces: dict[str, bytes] = {}  # by the piece itself
        self._words: dict[str, bytes] = {}  # by the piece without the space before it

    def _split(self, text: str) -> list[str]:
        """What the model sees of a text, one string for each part that it encodes by itself."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _encode_words(self, words: list[str], before: str) -> dict[str, bytes]:
        """Ids of those words that have plain letters only."""
        words = list(filter(self._plain.fullmatch, words))
        if not words:
            return {}
        start, model = self._split(before + "a")[0][:-1], self._tokenizer.model.tokenize
        found = [[token.id for token in model(start + word.translate(self._letters))] for word in words]
        data = np.fromiter(chain.from_iterable(found), self.dtype).tobytes()
        ends = list(accumulate((len(ids) * self.dtype.itemsize for ids in found), initial=0))
        return {word: data[a:b] for word, a, b in zip(words, ends, ends[1:], strict=False)}

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece.  Many are encoded in one call, with a special
        token between them that no piece holds itself."""
        out: list[bytes] = []
        for at in range(0, len(pieces), _PER_CALL):
            some = pieces[at:at + _PER_CALL]
            if self._between:
                number, token = self._between
                ids = np.array(self._tokenizer.encode_batch_fast([token.join(some)], add_special_tokens=False)[0].ids,
                               np.uint32)
                cuts = np.nonzero(ids == number)[0]
                if len(cuts) == len(some) - 1:
                    data, size = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
                    starts, ends = [0, *((cuts + 1) * size).tolist()], [*(cuts * size).tolist(), len(data)]
                    out += [data[a:b] for a, b in zip(starts, ends, strict=True)]
                    continue
            out += [np.array(e.ids, self.dtype).tobytes()
                    for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return out

    def _learn(self, keys: Iterable[str], known: dict[str, bytes], before: str = "") -> None:
        """Remember the ids of keys, with `before` in front of those that don't begin with a line break."""
        new = set(keys).difference(known)
        marked = {key: found.groups() for key in new if (found := self._marked.fullmatch(key))}
        if marked:
            self._learn({marks for _, marks in marked.values()}, self._pieces)
            new.difference_update(marked)
            new.update({word for word, _ in marked.values()}.difference(known))
        known.update(self._encode_words(list(new), before))
        order = list(new.difference(known))
        known.update(zip(order, self._encode_pieces([key if key[0] == "\n" else before + key for key in order]), strict=True))
        known.update({key: known[word] + self._pieces[marks] for key, (word, marks) in marked.items()})

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text.  Give a few hundred texts at a time, as their words are held in memory."""
        split = []
        for text in texts:
            words = (text or "").replace("\n", " \n").split(" ")
            # Usual texts have single spaces and line breaks only.
            if "" in words or "\n" in words or any(c in text for c in _OTHER_SPACES):
                split.append((_PIECES.findall(text or ""), []))
            else:
                split.append((words[:1], words[1:]))
        for known in (self._pieces, self._words):
            if len(known) > REMEMBERED:
                known.clear()
        self._learn(set().union(*(pieces for pieces, _ in split)), self._pieces)
        self._learn(set().union(*(words for _, words in split)), self._words, " ")
        for pieces, words in split:
            yield np.frombuffer(b"".join([*map(self._pieces.__getitem__, pieces), *map(self._words.__getitem__, words)]),
                                self.dtype)

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all([text]))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    return WordEncoder(path)
