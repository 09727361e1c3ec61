"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the text has, and costs more.  Here each
text is encoded once, its tokens' character spans are joined with the sections' spans, and a
token that crosses a border is allocated by a stated rule: ``start`` gives it to the section
with its first character, ``share`` divides it by characters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import slices, texts_of
from kestrel.llm.tokens import encoder

RULES = ("start", "share")


def lines(text: str) -> np.ndarray:
    """First character of each line, its break included in it; one line for an empty text."""
    sizes = np.fromiter((len(x) + 1 for x in text.split("\n")), np.int64)
    return np.concatenate([[0], np.cumsum(sizes)[:-1]])


def allocate(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section: tokens span ``starts`` to ``ends``, sections begin at ``borders`` and reach the next."""
    if rule not in RULES:
        raise ValueError(f"the rule is one of {', '.join(RULES)}")
    own = np.maximum(np.searchsorted(borders, starts, side="right") - 1, 0)
    last = np.maximum(np.searchsorted(borders, ends - 1, side="right") - 1, own)
    counts = np.bincount(own, minlength=len(borders)).astype(float)
    if rule == "share":
        for k in np.flatnonzero(last > own).tolist():
            counts[own[k]] -= 1
            cuts = np.concatenate([[starts[k]], borders[own[k] + 1 : last[k] + 1], [ends[k]]])
            counts[own[k] : last[k] + 1] += np.diff(cuts) / (ends[k] - starts[k])
    return counts


def section_tokens(docs: DataFrame, tokenizer: str, sections: Callable[[str], np.ndarray] = lines, rule: str = "start") -> DataFrame:
    """One row per section of each text: doc_id, section (from 0), start, n_chars, n_tokens.

    ``sections`` gives the places where a text's sections begin, the first of them 0.  A null
    text is empty and has one section without tokens.  The counts of a text's sections add up to
    its own tokens under either rule.
    """

    def counted(batches):
        for batch in batches:
            for part in slices(batch):
                texts = texts_of(part["text"])
                spans, bounds = encoder(tokenizer).spans(texts)
                rows, starts, sizes, tokens = [], [], [], []
                for k, text in enumerate(texts.to_pylist()):
                    borders = sections(text)
                    own = spans[bounds[k] : bounds[k + 1]]
                    rows.append(np.full(len(borders), k))
                    starts.append(borders)
                    sizes.append(np.diff(np.append(borders, max(len(text), borders[-1]))))
                    tokens.append(allocate(own[:, 0], own[:, 1], borders, rule))
                row = np.concatenate(rows)
                number = np.arange(len(row)) - np.repeat(np.cumsum([len(r) for r in rows]) - [len(r) for r in rows], [len(r) for r in rows])
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"].take(pa.array(row)), "section": number, "start": np.concatenate(starts),
                                                  "n_chars": np.concatenate(sizes), "n_tokens": np.concatenate(tokens)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        counted, "doc_id long, section long, start long, n_chars long, n_tokens double")
