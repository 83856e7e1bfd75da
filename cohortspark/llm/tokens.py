"""Token ids of whole texts with a public tokenizer, encoded word by word.

Both supported kinds of tokenizer split a text at white space, and between a
word and the mark after it, before they merge symbols, so the ids of a text are
those of its words in turn. A slice of texts is split and its words are numbered
by Arrow; each distinct word is looked up once, and encoded once per worker.
Texts where the split depends on more than one word are encoded whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortspark.llm.packed import ragged

#: Words after which a worker forgets those that it has not used since as many before.
CACHE_WORDS = 300_000
#: Bytes of text to encode at once: more share more words.
ENCODED_BYTES = 2 << 20
#: New words encoded as one text; the tokenizer is slower on long ones.
_WORDS_AT_ONCE = 500

#: Starts a word that has no space before it in its text.
_CLOSE = "\x01"
_SPACE = r"[\t-\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class WordEncoder:
    """Encodes texts as unsigned 32-bit ids, without special ids.

    ``path`` is a tokenizer file whose pre-tokenizer either keeps a word's
    leading space (byte-level) or drops white space (word ends are marked).
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = self.tokenizer.normalizer is None
        odd = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()] + [r"[\x00\x01]"]
        self.odd_text = "|".join(odd + [_SPACE * 2] * self.keeps_space)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.spaced, self.breaks = (np.zeros(max(vocabulary.values()) + 1, bool) for _ in range(2))
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.breaks[self.tokenizer.encode("\n" if self.keeps_space else "\0", add_special_tokens=False).ids[0]] = True

    def whole(self, text: str) -> bytes:
        """The ids of a text encoded in one piece."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, names: list[str], before: str, borders: np.ndarray, skipped: int) -> None:
        """Encode new words in one call, each after ``before``, and cut the ids
        where ``borders`` holds; ``skipped`` ids there stand for ``before``."""
        words = [before + name.removeprefix(_CLOSE) for name in names]
        texts = ["".join(words[i:i + _WORDS_AT_ONCE]) for i in range(0, len(words), _WORDS_AT_ONCE)]
        ids = np.concatenate([np.array(part.ids, "<u4") for part in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        starts = np.flatnonzero(borders[ids])
        if len(starts) != len(names):
            raise ValueError("the tokenizer does not split at spaces")
        raw, ends = ids.tobytes(), [*(4 * starts[1:]).tolist(), 4 * len(ids)]
        self.known.update((name, raw[start:end]) for name, start, end in zip(names, (4 * (starts + skipped)).tolist(), ends))

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, new ones encoded first."""
        if len(self.known) > CACHE_WORDS:
            self.before, self.known = self.known, {}
        known, before = self.known, self.before
        new = []
        for word in words:
            if word not in known:
                if word in before:
                    known[word] = before[word]
                else:
                    new.append(word)
        for word in [word for word in new if not word.strip(_CLOSE) or word.strip(_CLOSE).isspace()]:
            new.remove(word)
            known[word] = self.whole(word[1:] if word[:1] == _CLOSE else " " * self.keeps_space + word)
        close = [word for word in new if word[0] == _CLOSE or not self.keeps_space]
        apart = [word for word in new if word[0] != _CLOSE and self.keeps_space]
        if close:
            self._learn(close, "\n" if self.keeps_space else " \0 ", self.breaks, 1)
        if apart:
            self._learn(apart, " ", self.spaced, 0)
        return [known[word] for word in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has; a
        null text has none."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, self.odd_text)
        plain = pc.if_else(odd, "", texts)
        # a line break and the mark after a word are words of their own
        plain = pc.replace_substring(plain, "\n", f" {_CLOSE}\n {_CLOSE}")
        plain = pc.replace_substring_regex(plain, r"([A-Za-z0-9À-ÿ])([,.;:!?])( |$)", rf"\1 {_CLOSE}\2\3")
        split = pc.split_pattern(pc.binary_join_element_wise(_CLOSE, plain, ""), " ")
        coded = pc.dictionary_encode(split.flatten())
        found = self._look_up(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        firsts, word = np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        ids = np.frombuffer(b"".join(found), "<u4")[ragged(firsts[word], sizes[word])]
        before = np.append(0, np.cumsum(sizes[word]))
        ends = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
        counts = before[ends[1:]] - before[ends[:-1]]
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if len(rows):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for row in rows:
                parts[row] = np.frombuffer(self.whole(texts[int(row)].as_py()), "<u4")
                counts[row] = len(parts[row])
            ids = np.concatenate(parts)
        return ids, counts

    def encode_ended(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, with ``end_id`` after each text."""
        ids, counts = self.encode(texts)
        ended = np.full(len(ids) + len(counts), end_id, "<u4")
        ended[ragged(np.cumsum(counts + 1) - counts - 1, counts)] = ids
        return ended, counts + 1


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
