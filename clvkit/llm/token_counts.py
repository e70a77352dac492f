"""Token counts of whole texts without encoding the common words.

Most words of a text are one token.  Which ones is settled beforehand: every
vocabulary string that ends a word is encoded alone, and those that come back
as a single token need no merging ever again.  Texts are cut into the same
pre-tokens as the tokenizer cuts them; known single tokens count as one, and
only the rest goes through the tokenizer's merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clvkit.llm.tables import read_table
from clvkit.llm.word_cache import WordCache

WORD_END = "</w>"
COUNT_LIMIT = 2048


def single_token_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Pre-tokens, as the vocabulary writes them, that are exactly one token each."""
    entries = tokenizer.get_vocab(with_added_tokens=False)
    words = [e.removesuffix(WORD_END) for e in entries if e.endswith(WORD_END) and e != WORD_END]
    return frozenset(w for w in words if len(tokenizer.model.tokenize(w)) == 1)


class TokenCounter:
    """Counts tokens of texts under a lower-casing word-end vocabulary file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        self._pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._single = single_token_words(tokenizer)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._words = WordCache(self._count_words, limit=500_000)

    def _count_words(self, words: list[str]) -> list[int]:
        return list(map(self._count_word, words))

    def _count_word(self, word: str) -> int:
        pieces = self._special.split(word) if "<" in word else [word]
        count = len(pieces) - 1  # each special string is one token
        for piece in pieces:
            for token, _ in self._pre_tokens(self._normalize(piece)):
                count += 1 if token in self._single else len(self._merge(token))
        return count

    def count(self, text: str) -> int:
        words = text.replace("\n", " ").split(" ")
        return sum(self._words.results(words))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of each text, as the tokenizer file counts them; null counts as empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer_path)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = COUNT_LIMIT
) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens and whether they exceed ``limit``.

    Null texts count as empty: 0 bytes and 0 tokens.  Repeated rows stay, a null
    id is kept, other columns of the input are dropped, no rows give no rows.
    """
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, to plan context lengths and budgets."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_document_tokens(read_table(spark, folder, "documents"), path)
