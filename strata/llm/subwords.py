"""Subword encoding with a word cache, for use inside Spark tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tokenizers

# Characters that the byte-level split pattern counts as white space.
ASCII_SPACES = "\t\n\x0b\x0c\r "
OTHER_SPACES = "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


@lru_cache(maxsize=2)
def encoder_of_worker(path: str) -> SubwordEncoder:
    """The encoder of this worker process, which keeps its words for later tasks."""
    return SubwordEncoder(path)


class SubwordEncoder:
    """Encode whole texts to token ids, exactly as the tokenizer file does.

    A byte-level tokenizer never forms a token across the start of a run of
    white space.  So a text falls into words, each with the space before it,
    and every distinct word is encoded only once.  Texts where a space follows
    other white space or that hold one of the tokenizer's special tokens, and
    tokenizers of another kind, are encoded whole.
    """

    def __init__(self, path: str, cached_words: int = 600_000):
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.by_word = (isinstance(self.tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
                        and not self.tokenizer.pre_tokenizer.add_prefix_space
                        and self.tokenizer.normalizer is None)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.token_bytes[i] = len(token)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}
        self.starts: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids (uint32) of each text; a missing text has none."""
        if len(self.words) + len(self.starts) > self.cached_words:
            self.words, self.starts = {}, {}
        out: list = [None] * len(texts)
        split, whole = {}, []
        for i, text in enumerate(texts):
            if not text:
                out[i] = np.zeros(0, np.uint32)
            elif (self.by_word and not self._spaces_before_space(text)
                  and not any(token in text for token in self.special)):
                split[i] = text.split(" ")
            else:
                whole.append(i)
        for i, ids in zip(whole, self._encode_each([texts[i] for i in whole])):
            out[i] = np.frombuffer(ids, np.uint32)
        self._learn(split.values())
        word = self.words.__getitem__
        for i, (first, *rest) in split.items():
            out[i] = np.frombuffer(b"".join([self.starts[first], *map(word, rest)]), np.uint32)
        return out

    @staticmethod
    def _spaces_before_space(text: str) -> bool:
        return (any(c + " " in text for c in ASCII_SPACES)
                or not text.isascii() and any(c + " " in text for c in OTHER_SPACES))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, split) -> None:
        """Encode the words not met before.  Words that end in white space end
        their text, so they are encoded apart; all others in one run."""
        firsts = list({words[0] for words in split}.difference(self.starts))
        self.starts.update(zip(firsts, self._encode_each(firsts)))
        new = set()
        for words in split:
            new.update(words[1:])
        new = new.difference(self.words)
        ends = [w for w in new if not w or w[-1].isspace()]
        self.words.update(zip(ends, self._encode_each([" " + w for w in ends])))
        run = list(new.difference(ends))
        for at in range(0, len(run), 20_000):
            words = run[at:at + 20_000]
            joined = " " + " ".join(words)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            at_byte = np.cumsum(self.token_bytes[ids]) - self.token_bytes[ids]
            spaces = np.flatnonzero(np.frombuffer(joined.encode(), np.uint8) == 32)
            cuts = (4 * np.append(np.searchsorted(at_byte, spaces), len(ids))).tolist()
            raw = ids.tobytes()
            self.words.update((w, raw[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))
