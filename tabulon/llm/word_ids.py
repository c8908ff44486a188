"""Token ids of texts in one pass, for tokenizers that drop white space and case.

Such a tokenizer treats every word between white space alone.  Each Python worker
keeps the ids of the words it has met, from task to task, so that the tokenizers
library only sees a word again once the worker had to forget it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tabulon.llm.tokens import bare_words, drops_space, tokenizer

#: Words that a worker remembers before it starts afresh.
WORDS_HELD = 800_000
#: Characters that are split into words at once.
CHARS_AT_ONCE = 2**21
#: Words that are a run of lower-case Latin letters and perhaps a run of punctuation: two pieces for the tokenizer.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
_JOINED = 1000


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def gathered(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs flat[start : start + length], one after another."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class WordIds:
    """Ids of words by a tokenizers file; at most `held` words are remembered between texts."""

    def __init__(self, path: str, held: int = WORDS_HELD):
        if not drops_space(path):
            raise ValueError(f"{path} keeps white space, so words have no ids of their own")
        self.model, self.held = tokenizer(path), held
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        pieces = rules["model"]["vocab"]
        # Runs of lower-case letters need no normalisation and no pattern, only the merges.
        bare = rules | {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, rules["pre_tokenizer"]["pretokenizers"][-1]]}}
        self.merges = Tokenizer.from_str(json.dumps(bare))
        self.closes = np.zeros(self.model.get_vocab_size(), bool)
        self.closes[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.numbers, self.flat = Numbers(), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encoded(self, texts: list[str], model: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(x.ids, np.uint32) for x in (model or self.model).encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `_encoded` for runs of letters: many in one text, told apart by the pieces that close a word."""
        flat, _ = self._encoded([" ".join(words[i : i + _JOINED]) for i in range(0, len(words), _JOINED)], self.merges)
        lengths = np.diff(np.flatnonzero(self.closes[flat]), prepend=-1)
        return (flat, lengths) if len(lengths) == len(words) and lengths.sum() == len(flat) else self._encoded(words)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of words that were numbered since the last call.

        A plain word is its letters' run and its punctuation's run, any other word nothing and a run of its own.
        """
        matches = [_PLAIN.fullmatch(w) for w in words]
        letters, others = Numbers(), Numbers()
        plain = np.array([m is not None for m in matches], bool)
        first, second = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        first[plain] = [letters[m[1]] for m in matches if m]
        second[plain] = [others[m[2]] for m in matches if m]
        first[~plain] = len(letters) + others[""]
        second[~plain] = [others[w] for w, m in zip(words, matches) if not m]
        second += len(letters)
        flat, runs = (np.concatenate(both) for both in zip(self._plain(list(letters)), self._encoded(list(others))))
        begins, order = np.cumsum(runs) - runs, np.stack([first, second], axis=1).ravel()
        new = runs[first] + runs[second]
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(new) - new])
        self.lengths = np.concatenate([self.lengths, new])
        self.flat = np.concatenate([self.flat, gathered(flat, begins[order], runs[order])])

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(all ids one after another, number of ids of each text)."""
        if len(self.numbers) > self.held:
            self.forget()
        known, at, ends = len(self.numbers), [], [0]
        for text in texts:
            words = bare_words(text)
            at.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            ends.append(ends[-1] + len(words))
        if len(self.numbers) > known:
            self._learn(list(self.numbers)[known:])
        numbers = np.concatenate([np.zeros(0, np.int64), *at])
        lengths = self.lengths[numbers]
        before = np.concatenate([[0], np.cumsum(lengths)])[ends]
        return gathered(self.flat, self.starts[numbers], lengths), np.diff(before)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The worker's own store of word ids for a tokenizers file."""
    return WordIds(path)


def cut_at_spaces(text: str, longest: int = CHARS_AT_ONCE) -> Iterator[str]:
    """Parts of a long text, cut at plain spaces; a word longer than `longest` stays whole."""
    start = 0
    while len(text) - start > longest and (end := text.find(" ", start + longest)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def encoded_texts(path: str, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (number of the first text, all their ids, ids of each); null counts as empty.

    A run holds about CHARS_AT_ONCE characters, or one longer text, whose words are looked up in parts.
    """
    store, first, held, size = word_ids(path), 0, [], 0
    for row, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > CHARS_AT_ONCE:
            yield first, *store.ids(held)
            first, held, size = row, [], 0
        if len(text) > CHARS_AT_ONCE:
            flat = np.concatenate([store.ids([part])[0] for part in cut_at_spaces(text)])
            yield row, flat, np.array([len(flat)], np.int64)
            first = row + 1
        else:
            held.append(text)
            size += len(text)
    if held:
        yield first, *store.ids(held)
