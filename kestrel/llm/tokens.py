"""Token ids of whole texts inside Spark tasks."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word of Latin letters with one full stop or comma: the mark is always a token of its own.  Not
# after İ, whose lower case ends in a combining dot that joins the mark.
MARKED_WORD = re.compile("[a-zÀ-ÖØ-öø-įı-ɏ]+[.,]")


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without special tokens.

    Where the tokenizer drops white space, no token spans two words, so each distinct word is
    encoded once and its ids are reused.  Other tokenizers encode each whole text.
    ``memo_words`` bounds the kept words; it never changes an id.
    """

    def __init__(self, path: str, memo_words: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo_words = memo_words
        self.memo: dict[str, bytes] = {"": b""}
        self.word_spans: dict[str, bytes] = {}
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids("Of words\nand, lines") == [i for w in ("of", "words", "and,", "lines") for i in ids(w)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order as unsigned 32-bit integers, and each text's first id index (plus the end)."""
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
            return np.fromiter((i for x in found for i in x), "<u4", int(bounds[-1])), bounds
        lists = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        ids, done = _unfold(self._pieces(words.dictionary.to_pylist()), words.indices.to_numpy(), "<u4")
        return ids, done[ends]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of every token (one row each), counted from its text's start, and each text's first row (plus the end)."""
        if not self.by_word:
            found = [e.offsets for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
            return np.array([o for x in found for o in x], np.int64).reshape(-1, 2), bounds
        lists = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        at = words.indices.to_numpy()
        spans, done = _unfold(self._word_spans(words.dictionary.to_pylist()), at, "<u8")
        # Each word stands one character behind the word before it.
        size = pc.utf8_length(words.dictionary).to_numpy()[at].astype(np.int64) + 1
        start = np.cumsum(size) - size
        start -= np.repeat(start[np.minimum(ends[:-1], len(start) - 1)], np.diff(ends))
        own = np.repeat(start, np.diff(done))
        return np.stack([own + (spans >> np.uint64(32)).astype(np.int64), own + (spans & np.uint64(0xFFFFFFFF)).astype(np.int64)], axis=1), done[ends]

    def _word_spans(self, words: list[str]) -> list[bytes]:
        """Start and end of each word's tokens, two 32-bit halves of one number."""
        if len(self.word_spans) > self.memo_words:
            self.word_spans = {}
        known = self.word_spans
        if fresh := [w for w in words if w not in known]:
            encoding = self.tokenizer.encode(fresh, is_pretokenized=True, add_special_tokens=False)
            offsets = np.array(encoding.offsets, np.uint64).reshape(-1, 2)
            packed = offsets[:, 0] << np.uint64(32) | offsets[:, 1]
            ends = np.cumsum(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(fresh))).tolist()
            for w, start, end in zip(fresh, [0, *ends], ends):
                known[w] = packed[start:end].tobytes()
        return [known[w] for w in words]

    def _pieces(self, words: list[str]) -> list[bytes]:
        if len(self.memo) > self.memo_words:
            self.memo = {"": b""}
        memo = self.memo
        out = list(map(memo.get, words))
        if missing := [k for k, piece in enumerate(out) if piece is None]:
            fresh = [words[k] for k in missing]
            marked = [w for w in fresh if w[-1] in ",." and MARKED_WORD.fullmatch(w)]
            self._learn(list(set(fresh).difference(marked).union(w[:-1] for w in marked).union(",.").difference(memo)))
            for w in marked:
                memo[w] = memo[w[:-1]] + memo[w[-1]]
            for k, w in zip(missing, fresh):
                out[k] = memo[w]
        return out

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        encoding = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        ends = np.cumsum(counts)
        for w, start, end in zip(words, (ends - counts).tolist(), ends.tolist()):
            self.memo[w] = ids[start:end].tobytes()


def _unfold(pieces: list[bytes], at: np.ndarray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``pieces[i]`` for each i in ``at``, end to end, and where each begins (plus the end)."""
    pool = np.frombuffer(b"".join(pieces), kind)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // pool.itemsize
    starts, each = np.cumsum(lengths) - lengths, lengths[at]
    done = np.concatenate([[0], np.cumsum(each)])
    return pool[np.repeat(starts[at] - done[:-1], each) + np.arange(done[-1])], done


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file; Spark reuses Python workers, so its words are kept."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new bounds."""
    n = len(bounds) - 1
    out = np.insert(ids, bounds[1:], end_id).astype("<u4")
    return out, bounds + np.arange(n + 1)
