"""Toxicity of whole texts, window by window.

Every word enters the network with what its letters and the word itself say: the
log odds, in labelled texts, of the word and of the character runs in it.  That way
forms never seen before still carry the marks of their stem.  A bidirectional
gated recurrent network with attention scores overlapping windows of words, and a
text is as toxic as its most toxic window.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvkit.llm.recurrent import AttentionGru
from clvkit.llm.tables import read_table
from clvkit.llm.word_cache import WordCache

#: Bounds of the sample a model is fitted on: texts per label and characters per text.
#: Longer texts take part with pieces from all over the text.
FIT_TEXTS = 2000
FIT_CHARS = 5_000
FIT_PIECES = 20
HELD_OUT_FOLDS = 5

WINDOW, STEP = 32, 24  # words; neighbouring windows share eight
RUNS = (4, 5)  # lengths of character runs
PRIOR = 5.0  # texts that speak against any evidence
LEAST_ODDS = 0.8  # weaker evidence counts as none
MOST_ODDS = 6.0
STEPS = 300
WINDOWS_AT_ONCE = 4096
WORDS_AT_ONCE = 400_000
MARGIN = ".,;:!?\"'()[]{}«»“”„…-"


def _marks(word: str) -> list[str]:
    """The word as a whole, then its character runs; ``^`` and ``$`` are its ends."""
    word = f"^{word.lower().strip(MARGIN)}$"
    return ["=" + word] + [word[i : i + n] for n in RUNS for i in range(len(word) - n + 1)]


class WordEvidence:
    """Log odds of words and character runs, from the texts of either label."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self._seen = [Counter(), Counter()]
        for text, label in zip(texts, labels):
            self._seen[label].update({m for word in set(text.split()) for m in _marks(word)})
        self._share = PRIOR * np.clip(np.mean(labels), 0.01, 0.99)
        self._odds = {
            m: odds for m in self._seen[1] | self._seen[0] if (odds := self._log_odds(m, None))
        }

    def _log_odds(self, mark: str, own: int | None) -> float:
        """Log odds of a mark; ``own`` is the label of a text that does not count itself."""
        clean = self._seen[0][mark] - (own == 0) + PRIOR - self._share
        toxic = self._seen[1][mark] - (own == 1) + self._share
        odds = math.log(toxic / clean) - math.log(self._share / (PRIOR - self._share))
        return max(-MOST_ODDS, min(MOST_ODDS, odds)) if abs(odds) >= LEAST_ODDS else 0.0

    def settled(self) -> WordEvidence:
        """Only what scoring needs, without the counts."""
        self._seen = []
        return self

    def inputs(self, word: str, own: int | None = None) -> tuple[float, float, float]:
        """Odds of the word, the highest odds of its runs and their mean."""
        if own is None:
            whole, *runs = [self._odds.get(m, 0.0) for m in _marks(word)]
        else:
            whole, *runs = [self._log_odds(m, own) for m in _marks(word)]
        return (whole, max(runs), sum(runs) / len(runs)) if runs else (whole, 0.0, 0.0)


def _windows(words: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word inputs; a text without words has one, empty."""
    count = max(1, math.ceil((len(words) - WINDOW) / STEP) + 1)
    padded = np.zeros(((count - 1) * STEP + WINDOW, words.shape[1]), np.float32)
    padded[: len(words)] = words
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW, axis=0)[::STEP].transpose(0, 2, 1)


def _inputs(values: list[tuple[float, ...]]) -> np.ndarray:
    """Scaled inputs with a last one that tells words from padding."""
    words = np.ones((len(values), 4), np.float32)
    if values:
        words[:, :3] = np.array(values, np.float32) / MOST_ODDS
    return words


class ToxicityModel:
    """Word evidence and network, fitted on labelled texts."""

    def __init__(self, texts: list[str], labels: np.ndarray, toxic_share: float):
        self.evidence = WordEvidence(texts, labels)
        rng = np.random.default_rng(0)
        chosen, marks = [], []
        for text, label in zip(texts, labels):
            odds: dict[str, tuple] = {}
            words = text.split()
            for word in set(words):
                odds[word] = self.evidence.inputs(word, int(label))
            windows = _windows(_inputs([odds[w] for w in words]))
            # What marks a text is in one of its windows; the others say little.
            strongest = int(windows[:, :, :2].max(axis=2).max(axis=1).argmax())
            for at in {strongest} if label else {strongest, int(rng.integers(len(windows)))}:
                chosen.append(windows[at])
                marks.append(label)
        self.network = AttentionGru(inputs=4)
        self.network.fit(np.stack(chosen), np.array(marks), STEPS)
        # Both labels were shown equally often; put the true share back.
        self.network.shift(math.log(toxic_share / (1 - toxic_share)))
        self.evidence.settled()

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """The highest window score of each text, given as word inputs."""
        windows = [_windows(words) for words in texts]
        starts = np.cumsum([0] + [len(w) for w in windows[:-1]])
        stacked = np.concatenate(windows)
        scores = [
            self.network.score(stacked[i : i + WINDOWS_AT_ONCE])
            for i in range(0, len(stacked), WINDOWS_AT_ONCE)
        ]
        return np.maximum.reduceat(np.concatenate(scores), starts)


def is_held_out(doc_id: Column) -> Column:
    """The fold that no model is fitted on, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(True))


def fit_excerpt(text: Column) -> Column:
    """Texts of up to ``FIT_CHARS`` characters whole, of others evenly spread pieces.

    The first piece begins with the text and the last one ends with it.  Words that
    the edge of a piece cuts are left out.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    size = FIT_CHARS // FIT_PIECES
    pieces = [
        F.regexp_replace(
            F.substring(
                padded,
                F.floor((F.length(padded) - size) * i / (FIT_PIECES - 1)).cast("int") + 1,
                F.lit(size),
            ),
            r"^\S*\s+|\s+\S*$",
            "",
        )
        for i in range(FIT_PIECES)
    ]
    return F.when(F.length(text) <= FIT_CHARS, text).otherwise(F.concat_ws(" ", *pieces))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on at most ``FIT_TEXTS`` texts per label, none of them held out.

    Without labelled texts of both kinds there is no model.
    """
    usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1))
    usable = usable.select("doc_id", "toxic")
    sample = [
        usable.where(F.col("toxic") == label)
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(FIT_TEXTS)
        for label in (0, 1)
    ]
    rows = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(sample[0].union(sample[1])), "doc_id")
        .select("doc_id", "toxic", fit_excerpt(F.col("text")).alias("text"))
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    if rows["toxic"].nunique() < 2:
        return None
    share = usable.agg(F.avg("toxic")).first()[0]
    return ToxicityModel(rows["text"].to_list(), rows["toxic"].to_numpy(), share)


def score_toxicity(text: Column, model, default: float = 0.0) -> Column:
    """Score of each text under a broadcast model; without one every text gets ``default``."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = model.value
        if fitted is None:
            yield from (pd.Series(default, index=texts.index) for texts in batches)
            return
        cache = WordCache(lambda words: map(fitted.evidence.inputs, words))
        for texts in batches:
            scores, waiting, words = [], [], 0
            for text in texts:
                waiting.append(_inputs(cache.results(text.split())))
                words += len(waiting[-1])
                if words > WORDS_AT_ONCE:
                    scores.append(fitted.scores(waiting))
                    waiting, words = [], 0
            if waiting:
                scores.append(fitted.scores(waiting))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity`` to every row: how likely its text would be labelled toxic, 0 to 1.

    Null and empty texts are scored as texts without words.  Rows and other columns
    stay.  If nothing can be learned from the labels, all scores are 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))
    return docs.withColumn("toxicity", score_toxicity(F.col("text"), model))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, with the fold that can judge the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rated = rate_toxicity(docs, read_table(spark, folder, "labels"))
    return rated.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
