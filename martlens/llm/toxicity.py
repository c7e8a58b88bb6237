"""Toxicity scores from weak supervision.

Many weak voters read every text: each looks for a few lexicon entries of like
evidence, for insults that are known beforehand, or for a pattern such as addressing
somebody with an insult. A generative label model explains how often the
voters agree: it estimates each one's hit rates on toxic and on clean texts,
and how far pairs agree beyond that, so that voters who echo each other count
for less. Its posterior labels train a linear classifier over the lexicon's
words and the patterns, which scores every text.

The lexicon comes from a bounded sample of labelled texts; the label model
counts the votes on all texts. Texts are read once, where they lie, and only
how often each pattern of votes occurs is stored. Every round of the fit sums
these patterns up where they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.llm.lineage import checkpointed, hashed_sample
from martlens.llm.logistic import fit_logistic, sigmoid

#: Insults known beforehand.
INSULTS = frozenset(
    "idiot moron stupid dumb loser scum trash garbage worthless pathetic disgusting clown imbecile cretin bastard bitch "
    "asshole fuck fucking retard pig vermin subhuman".split()
)
WORD = re.compile(r"[^\W\d_]+")
#: Letters at a word's start that stand for its inflections and compounds.
STEM = 7

#: Voters that share the lexicon; with the patterns' voters they fit one 64-bit number.
LEXICON_VOTERS = 40
VOTERS = LEXICON_VOTERS + 3
#: Correlations up to this are taken for chance; over many voters they would add up.
CHANCE = 0.1


@dataclass
class Lexicon:
    """Words and stems (ending in ``*``) that mark toxic texts, each with its own number."""

    entries: dict[str, int] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.entries) + 3

    def findings(self, text: str | None) -> list[int]:
        """Numbers of the entries in a text, then those of the patterns that hold."""
        words = set(WORD.findall((text or "").lower()))
        hits = [self.entries[w] for w in words & self.entries.keys()]
        hits += [self.entries[s] for s in {w[:STEM] + "*" for w in words} & self.entries.keys()]
        known = words & INSULTS
        first = len(self.entries)
        if known:
            hits.append(first)
            if re.search(rf"\b(?:you|u|he|she|they)\b[^.!?]{{0,30}}\b(?:{'|'.join(sorted(known))})\b", text, re.IGNORECASE):
                hits.append(first + 1)
        if len(hits) > 2:
            hits.append(first + 2)
        return sorted(hits)


def votes(findings: np.ndarray, entries: int) -> int:
    """The voters that say toxic, one bit each: groups of neighbours in the lexicon, which lists the best evidence first, then the patterns."""
    bits = {int(f) * LEXICON_VOTERS // entries if f < entries else LEXICON_VOTERS + int(f) - entries for f in findings}
    return sum(1 << b for b in bits)


def learn_lexicon(labelled: DataFrame, size: int = 1000, least_texts: int = 3, least_evidence: float = 6.0) -> Lexicon:
    """Words and stems that appear in toxic texts more than chance allows, ``size`` at most.

    ``labelled`` has ``text`` and ``toxic``. The evidence is the log-likelihood
    ratio of a word's share of toxic texts against the overall share.
    """

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [set(WORD.findall((t or "").lower())) for t in batch["text"]]
            found = [w | {x[:STEM] + "*" for x in w if len(x) >= STEM} for w in found]
            yield pd.DataFrame({"word": [list(w) for w in found], "toxic": batch["toxic"]})

    counts = labelled.agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic")).first()
    if not counts["toxic"]:
        return Lexicon()
    share = counts["toxic"] / counts["all"]
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    part = lambda x, expected: F.when(x > 0, x * F.log(x / expected)).otherwise(0.0)
    best = (
        labelled.mapInPandas(words, "word array<string>, toxic int")
        .select(F.explode("word").alias("word"), "toxic")
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("k"))
        .where((F.col("k") >= least_texts) & (k / n > max(0.5, 2 * share)))
        .withColumn("evidence", part(k, n * share) + part(n - k, n * (1 - share)))
        .where(F.col("evidence") >= least_evidence)
        .orderBy(F.desc("evidence"), "word")
        .limit(size)
    )
    return Lexicon({row["word"]: i for i, row in enumerate(best.select("word").collect())})


@dataclass
class LabelModel:
    """P(voter j says toxic | clean or toxic), the share of toxic texts, and each voter's own weight."""

    prior: float
    rates: np.ndarray
    weight: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """P(toxic) for rows of 0/1 votes."""
        log_odds = np.log(self.rates[1] / self.rates[0]) * patterns + np.log((1 - self.rates[1]) / (1 - self.rates[0])) * (1 - patterns)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_odds @ self.weight)


@dataclass
class Moments:
    """Sums over texts, for clean and toxic ones: how many, each voter's votes, and each pair's common votes."""

    texts: np.ndarray
    votes: np.ndarray
    pairs: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.texts + other.texts, self.votes + other.votes, self.pairs + other.pairs)


def label_moments(model: LabelModel, patterns: np.ndarray, counts: np.ndarray) -> Moments:
    """What ``model`` makes of rows of 0/1 votes that occur ``counts`` times."""
    toxic = model.posterior(patterns)
    shares = np.array([1 - toxic, toxic]) * counts
    return Moments(shares.sum(1), shares @ patterns, np.array([(patterns * s[:, None]).T @ patterns for s in shares]))


def fit_label_model(summed: Callable[[LabelModel], Moments], voters: int, prior: float, rounds: int = 25) -> LabelModel:
    """Expectation maximization; ``summed`` gives the moments of all texts under a model.

    It begins with four fifths of every voter's votes taken for right. From
    the second round on, the voters' correlation within either label is
    measured. A voter's weight is 1 / (1 + the sum of its absolute correlations
    with the others), so a block of voters that always agree has one voice.
    """
    even = LabelModel(prior, np.full((2, voters), 0.5), np.ones(voters))
    found = summed(even)
    often = found.votes.sum(0) / max(found.texts.sum(), 1)
    model = LabelModel(prior, np.clip([0.2 * often / (1 - prior), 0.8 * often / prior], 1e-4, 0.9), np.ones(voters))
    for done in range(rounds):
        found = summed(model)
        rates = np.clip((found.votes + [[0.01], [0.8]]) / (found.texts + 2)[:, None], 1e-4, 0.99)
        together = np.zeros((voters, voters))
        for texts, votes, pairs, rate in zip(found.texts, found.votes, found.pairs, rates):
            away = pairs - np.outer(rate, votes) - np.outer(votes, rate) + texts * np.outer(rate, rate)
            spread = np.sqrt(rate * (1 - rate))
            alike = np.abs(away / max(texts, 1) / np.outer(spread, spread))
            together += np.where(alike > CHANCE, alike, 0) / 2
        np.fill_diagonal(together, 0)
        settled = np.abs(rates - model.rates).max() < 1e-3
        prior = float(np.clip(found.texts[1] / max(found.texts.sum(), 1), 1e-4, 0.5))
        model = LabelModel(prior, rates, 1 / (1 + together.sum(1)) if done else np.ones(voters))
        if settled and done > 1:
            break
    return model


def unpacked(votes: Iterable[int]) -> np.ndarray:
    """Rows of 0/1 votes from their numbers."""
    return (np.asarray(votes, np.int64)[:, None] >> np.arange(VOTERS) & 1).astype(float)


def summed_by_spark(counted: DataFrame) -> Callable[[LabelModel], Moments]:
    """Moments of stored vote patterns (votes, count); each partition sends one row of fixed size."""

    def summed(model: LabelModel) -> Moments:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = Moments(np.zeros(2), np.zeros((2, VOTERS)), np.zeros((2, VOTERS, VOTERS)))
            for batch in batches:
                total += label_moments(model, unpacked(batch["votes"]), batch["count"].to_numpy(float))
            yield pd.DataFrame({name: [value.ravel()] for name, value in vars(total).items()})

        rows = counted.mapInPandas(part, "texts array<double>, votes array<double>, pairs array<double>").toPandas()
        texts, votes, pairs = (np.sum([np.asarray(v) for v in rows[name]], axis=0) for name in ("texts", "votes", "pairs"))
        return Moments(texts, votes.reshape(2, VOTERS), pairs.reshape(2, VOTERS, VOTERS))

    return summed


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, findings: np.ndarray) -> float:
        return float(sigmoid(self.weights[-1] + self.weights[findings].sum()))

    def scores(self, text: str | Column) -> Column:
        """The toxicity of ``text`` from 0 to 1; null and empty texts get the score of a text without findings."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(np.array(self.lexicon.findings(t), int)) for t in texts], dtype=float)

        return score(text)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000, seed: int = 17) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    Labels are used for the lexicon and the share of toxic texts, from
    ``sample_rows`` labelled texts at most, chosen by a hash of their id. Vote
    patterns are counted over all texts. The classifier learns posterior
    labels of the sample. Null labels are left out; without toxic labels only
    the insults known beforehand tell.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = hashed_sample(chosen, "doc_id", sample_rows // 2, seed)
    sample = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    lexicon = learn_lexicon(sample)
    entries = len(lexicon.entries)

    def reading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.findings(t) for t in batch["text"]]
            yield pd.DataFrame({"findings": found, "votes": [votes(f, entries) for f in found]})

    kinds = "findings array<int>, votes long"
    counted = checkpointed(docs.select("text").mapInPandas(reading, kinds).groupBy("votes").count())
    toxic_share = sample.agg(F.avg("toxic")).first()[0] or 0.01
    if counted.isEmpty():
        return ToxicityModel(lexicon, np.zeros(lexicon.width + 1))
    model = fit_label_model(summed_by_spark(counted), VOTERS, float(np.clip(toxic_share, 0.001, 0.5)))

    rows = sample.select("text").mapInPandas(reading, kinds).groupBy("findings", "votes").count().toPandas()  # sample_rows at most
    x = np.zeros((len(rows), lexicon.width))
    for i, found in enumerate(rows["findings"]):
        x[i, list(found)] = 1
    y = model.posterior(unpacked(rows["votes"])) if len(rows) else np.zeros(0)
    return ToxicityModel(lexicon, fit_logistic(x, y, penalty=0.1, counts=rows["count"].to_numpy(float)))
