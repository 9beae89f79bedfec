"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another. The labels only tell toxic texts from others,
so the earlier categories are kinds of toxic text that are told apart by the words they
share, in whatever language; the last category is the label itself. Each model sees which words and stems
a text has and the probabilities of all earlier categories. In training those come
from models that did not see the text, so later models learn how far to trust them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.samples import labelled_sample

WORDS = re.compile(r"[^\W\d_]+")
#: The earlier categories of the chain, and the least surprise of a word that marks toxic texts.
KINDS, MARKS = ("kind_1", "kind_2"), 3.0
FOLDS = 5
#: Letters of a word's stem, which carries what is learned over to endings not seen in the sample.
STEM = 4


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text, and with a hyphen the stems that longer ones begin with."""
    words = set(WORDS.findall(text.lower())) if text else set()
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression, intercept last, by Newton's method. Without positive rows all are unlikely."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 1.5))
    if not y.any():
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = chance(x @ w)
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        move = np.linalg.solve(curve, slope)
        w -= move
        if np.abs(move).max() < 1e-5:
            break
    return w


def chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    """The vocabulary, and for each category in turn its weights."""

    vocabulary: dict[str, int] = field(default_factory=dict)
    models: dict[str, np.ndarray] = field(default_factory=dict)

    def features(self, texts: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.vocabulary)))
        for row, words in zip(x, texts):
            row[[self.vocabulary[w] for w in self.vocabulary.keys() & words]] = 1
        return x

    def predict(self, texts: list[set[str]]) -> np.ndarray:
        """One column of probabilities for each category."""
        x = self.features(texts)
        for w in self.models.values():
            x = np.hstack([x, chance(x @ w[:-1] + w[-1])[:, None]])
        return x[:, len(self.vocabulary) :]


def surprises(texts: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """How many deviations more often than by chance each word of five or more texts is in toxic ones."""
    seen, bad = Counter(), Counter()
    for words, y in zip(texts, toxic):
        seen.update(words)
        if y:
            bad.update(words)
    share = toxic.mean() if len(toxic) else 0
    return {w: (bad[w] - n * share) / np.sqrt(n * share * (1 - share) + 1) for w, n in seen.items() if n >= 5}


def kinds_of(texts: list[set[str]], toxic: np.ndarray) -> dict[str, np.ndarray]:
    """For each of ``KINDS`` which texts belong to it: toxic ones with a word that marks it; some belong to several.

    Marking words are dealt in order of frequency to the kind whose texts they are in most beyond chance, so words
    that go together mark one kind, and those of a new language or topic go to the smaller one.
    """
    holders: dict[str, set[int]] = {w: set() for w, surprise in surprises(texts, toxic).items() if surprise >= MARKS}
    bad = np.flatnonzero(toxic)
    for i in bad:
        for word in holders.keys() & texts[i]:
            holders[word].add(int(i))
    kinds: list[set[int]] = [set() for _ in KINDS]
    for word in sorted(holders, key=lambda w: (-len(holders[w]), w)):
        has = holders[word]
        beyond_chance = [len(has & kind) - len(has) * len(kind) / len(bad) for kind in kinds]
        kinds[int(np.argmax(beyond_chance))] |= has
    return {name: np.isin(np.arange(len(texts)), list(kind)).astype(float) for name, kind in zip(KINDS, kinds)}


def fit_chain(texts: list[set[str]], labels: dict[str, np.ndarray], vocabulary: int = 300) -> Chain:
    """Fit the categories of ``labels`` in their order, on the words that differ most between the last one's classes."""
    surprise = surprises(texts, list(labels.values())[-1])
    chosen = sorted(surprise, key=lambda w: (-abs(surprise[w]), w))[:vocabulary]
    chain = Chain({w: i for i, w in enumerate(chosen)})
    x = chain.features(texts)
    fold = np.arange(len(texts)) % FOLDS
    for name, y in labels.items():
        unseen = np.zeros(len(y))
        for k in range(min(FOLDS, len(y))):
            w = fit_linear(x[fold != k], y[fold != k])
            unseen[fold == k] = chance(x[fold == k] @ w[:-1] + w[-1])
        chain.models[name] = fit_linear(x, y)
        x = np.hstack([x, unseen[:, None]])
    return chain


def toxic_chances(text: Column, chain: Chain, block: int = 1000) -> Column:
    """A struct with the probability of every category. Null and empty texts are texts without words."""

    @F.pandas_udf(", ".join(f"{name} double" for name in chain.models))
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [chain.predict([words_of(t) for t in texts[i : i + block]]) for i in range(0, len(texts), block)]
            yield pd.DataFrame(np.concatenate(parts) if parts else [], columns=list(chain.models))

    return predicted(text)


def find_toxic(docs: DataFrame, labels: DataFrame, sample: int = 6000, threshold: float = 0.3) -> DataFrame:
    """doc_id, toxic, score and the chance of each kind for every row of ``docs``.

    At most ``sample`` labelled documents are learned from; without labels nothing is toxic. Repeated rows
    are judged alike; other columns of ``docs`` are neither read nor returned.
    """
    known = labelled_sample(docs, labels, "toxic", sample)

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(words_of(t)) for t in texts], dtype="object")

    rows = sorted(known.select("doc_id", "toxic", distinct_words("text").alias("words")).toLocalIterator())
    texts, toxic = [set(r.words) for r in rows], np.array([r.toxic for r in rows], dtype=float)
    chain = fit_chain(texts, kinds_of(texts, toxic) | {"toxic": toxic})
    judged = docs.select("doc_id", toxic_chances(F.col("text"), chain).alias("p"))
    return judged.select("doc_id", (F.col("p.toxic") >= threshold).alias("toxic"), F.col("p.toxic").alias("score"),
                         *(F.col(f"p.{kind}").alias(kind) for kind in KINDS))
