"""Language of words and texts by a linear-chain conditional random field.

Each word gets a score for every language from its affixes, letter n-grams and its entry in a
lexicon learned with the model; learned transitions weigh changes of language from one word to
the next.  Forward-backward turns both into the chance of each language for each word, so a
text that switches language is labelled word by word.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.batches import slices, split_words, texts_of
from kestrel.llm.columns import piece_of

UNKNOWN = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Words labelled together; a longer text is several sequences.
SEQUENCE = 256
# Words whose scores a Python process keeps between batches; the number never changes a score.
KEPT_WORDS = 500_000


def features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and weight rows of all features of lower-case words; a word without a letter has none.

    The letters of a word, marked at both ends, give their bigrams and trigrams, the first and
    last three letters, and the word's lexicon entry.
    """
    letters = [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words]
    marked = [f"^{w}$" if w else "" for w in letters]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, marked), np.int64, len(marked))
    end = np.cumsum(size)
    word = np.repeat(np.arange(len(marked)), size)
    left = end[word] - np.arange(len(codes))  # letters from each one to its word's end
    owners, rows = [], []
    for n in (2, 3, 4):
        at = np.flatnonzero((left >= n) if n < 4 else (left == n) | (left == size[word]) & (left > n))
        code = np.full(len(at), n, np.uint64)
        for j in range(n):
            code = (code + codes[at + j]) * np.uint64(0x9E3779B97F4A7C15)
        owners.append(word[at])
        rows.append((code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    known = [(k, BUCKETS + lexicon[w]) for k, w in enumerate(letters) if w in lexicon]
    owners.append(np.array([k for k, _ in known], np.int64))
    rows.append(np.array([r for _, r in known], np.int64))
    return np.concatenate(owners), np.concatenate(rows)


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of different words for each language, and which words have a letter."""
        owner, row = features(words, self.lexicon)
        size = np.bincount(owner, minlength=len(words))
        return _by(owner, self.weights[row], len(words)) / np.maximum(1, size)[:, None] ** 0.5, size > 0


class KnownWords:
    """Scores of the words a process has met, so that a word is scored once, not once for each batch."""

    def __init__(self, model: LanguageModel):
        self.model, self.places = model, {}
        self.scores, self.letters = np.zeros((0, len(model.languages))), np.zeros(0, bool)

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.places) > KEPT_WORDS:
            self.__init__(self.model)
        if fresh := list(dict.fromkeys(w for w in words if w not in self.places)):
            scores, letters = self.model.word_scores(fresh)
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh))))
            self.scores, self.letters = np.concatenate([self.scores, scores]), np.concatenate([self.letters, letters])
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        return self.scores[at], self.letters[at]


_known: dict[str, KnownWords] = {}


def known_words(model: LanguageModel) -> KnownWords:
    if model.name not in _known:
        _known.clear()
        _known[model.name] = KnownWords(model)
    return _known[model.name]


def _by(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Sums of rows by their group."""
    return np.stack([np.bincount(group, values[:, k], groups) for k in range(values.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label at each place of equally long sequences (sequence, place, label), and of each pair of neighbours summed over all places."""
    n, length, labels = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        row = ahead[:, t - 1] @ step * emit[:, t]
        ahead[:, t] = row / row.sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        seen = emit[:, t + 1] * behind[:, t + 1]
        row = seen @ step.T
        behind[:, t] = row / row.sum(axis=1, keepdims=True)
        total = (ahead[:, t] * row).sum(axis=1, keepdims=True)
        pairs += (ahead[:, t] / total).T @ seen * step
    chance = ahead * behind
    return chance / chance.sum(axis=2, keepdims=True), pairs


def fit(labelled: DataFrame, label: str = "lang", sample: int = 600, words: int = 96, rounds: int = 60) -> LanguageModel:
    """Learn from texts with a known language (columns text and ``label``).

    Each language gives at most ``sample`` different texts, those with the smallest hashes, and each text a
    run of at most ``words`` words.  One pass over the texts finds them for all languages.  Runs are joined end to end and cut into sequences, so
    languages meet within a sequence and the model sees changes of language.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col(label).cast("string").alias("label")).where("label IS NOT NULL AND text <> ''")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").agg(F.countDistinct(F.xxhash64("text")).alias("count")).collect()}
    languages = sorted(counts)
    texts = []
    if languages:
        # Hashes below a bound that twice the sample is expected to meet; only those texts are ordered.
        hashed = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
        bounds = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, (2 * sample + 50) / n) * (1 << 30)))])
        likely = rows.where(hashed <= bounds[F.col("label")]).distinct().withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(hashed, "text")))
        taken = likely.where(F.col("rank") <= sample).select("label", piece_of("text").alias("text")).collect()
        texts = [(zlib.crc32(r["text"].encode("utf-8", "surrogatepass")), languages.index(r["label"]), r["text"]) for r in taken]
    run, truth = [], []
    for order, k, text in sorted(texts):
        parts = text.lower().split()
        start = order % max(1, len(parts) - words + 1)
        size = words if order % 3 else words // 8
        run += parts[start : start + size]
        truth += [k] * len(parts[start : start + size])
    if not run:
        return LanguageModel(languages, {}, np.zeros((BUCKETS + 1, max(1, len(languages)))), np.zeros((max(1, len(languages)),) * 2))
    uses: dict[str, Counter] = defaultdict(Counter)
    for w, k in zip(run, truth):
        uses["".join(c for c in w if c.isalpha())][k] += 1
    lexicon = {w: c.most_common(1)[0][0] for w, c in uses.items() if w and c.total() >= 5 and c.most_common(1)[0][1] >= 0.9 * c.total()}
    labels = len(languages)
    model = LanguageModel(languages, lexicon, np.zeros((BUCKETS + labels, labels)), np.zeros((labels, labels)))
    length = min(64, len(run))
    n = len(run) // length * length
    names, at = np.unique(np.array(run[:n], object), return_inverse=True)
    owner, row = features(names.tolist(), lexicon)
    scale = 1 / np.maximum(1, np.bincount(owner, minlength=len(names)))[:, None] ** 0.5
    hot = np.eye(labels)[np.array(truth[:n])]
    cuts = hot.reshape(-1, length, labels)
    seen = np.einsum("nti,ntj->ij", cuts[:, :-1], cuts[:, 1:])
    sums = [np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)]
    for _ in range(rounds):  # gradient ascent with a step of its own for each weight
        word = _by(owner, model.weights[row], len(names)) * scale
        chance, pairs = forward_backward(word[at].reshape(-1, length, labels), model.transitions)
        missing = _by(at, hot - chance.reshape(-1, labels), len(names)) * scale
        gradient = _by(row, missing[owner], len(model.weights)) - 0.01 * model.weights
        for weights, change, total in ((model.weights, gradient, sums[0]), (model.transitions, seen - pairs - 0.1 * model.transitions, sums[1])):
            total += change**2
            weights += 0.3 * change / np.sqrt(total)
    return model


def label_texts(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and the mean chance of it over the text's words with letters."""
    found, bounds = split_words(texts)
    count = len(texts)
    total, letters = np.zeros((count, len(model.languages))), np.zeros(count)
    if len(found) and model.languages:
        scores, has_letter = known_words(model).look_up([w.lower() for w in found.dictionary.to_pylist()])
        at = found.indices.to_numpy()
        sizes = np.diff(bounds)
        runs = -(-sizes // SEQUENCE)
        text = np.repeat(np.arange(count), runs)
        start = bounds[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)) * SEQUENCE
        size = np.minimum(SEQUENCE, bounds[1:][text] - start)
        counted = has_letter[at]
        # Sequences of similar length are labelled together, so little is padded.
        order = np.argsort(size, kind="stable")
        for part in np.array_split(order, max(1, len(order) // 256)):
            places = np.arange(size[part].max())
            inside = places < size[part][:, None]
            where = np.where(inside, start[part][:, None] + places, 0)
            chance, _ = forward_backward(np.where(inside[..., None], scores[at[where]], 0.0), model.transitions)
            weight = (inside & counted[where]).astype(float)
            np.add.at(total, text[part], (chance * weight[..., None]).sum(axis=1))
            np.add.at(letters, text[part], weight.sum(axis=1))
    best = total.argmax(axis=1) if model.languages else np.zeros(count, int)
    known = letters > 0
    share = np.where(known, total[np.arange(count), best] / np.maximum(letters, 1), 0.0) if model.languages else np.zeros(count)
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], np.clip(share, 0, 1)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every whole text; ``und`` and 0 for a null text or one without letters."""

    def labelled(batches):
        for batch in batches:
            for part in slices(batch):
                names, share = label_texts(texts_of(part["text"]), model)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": share})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        labelled, "doc_id long, lang_pred string, score double")
