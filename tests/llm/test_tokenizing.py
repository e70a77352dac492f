"""Token counts, piece encoding and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

from clvkit.llm.packing import CAPACITY, fullest_combination, pack_documents, padding, plan_windows, token_ids
from clvkit.llm.piece_encoding import PieceEncoder, _encoder, encode_and_decode
from clvkit.llm.token_counts import count_document_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, n_tokens int"

# Texts made up for the test, with odd spaces, control strings and rare characters.
TEXTS = [
    None, "", " ", "  a  b ", "tab\tline\n\n end ", "It's 12345 O'Clock, don't!", "ΟΔΟΣ İstanbul ½",
    "<|endoftext|> a<|startoftext|>b <s> </s>", "漢字 \U0001F600 ▁x\x00\x85y", "a" * 3000, "word " * 2000,
    "\U00019036\u024a \u02b8\U0001e6fe \ua7cb",  # characters that Unicode versions treat differently
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0), (5, TEXTS[5], 0)]
    return spark.createDataFrame(rows, SCHEMA)


def _texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    expected = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in _texts(docs)]
    found = count_document_tokens(docs, path, limit=1999).collect()
    assert [tuple(r)[:3] for r in found] == expected
    assert [r["over_limit"] for r in found] == [n > 1999 for _, _, n in expected]


def test_pieces_equal_the_library(docs):
    import hashlib

    from sentencepiece import SentencePieceProcessor

    path = f"{FOLDER}/piece_bpe_32k.model"
    library, own = SentencePieceProcessor(model_file=path), PieceEncoder(path)
    rng = random.Random(1)
    letters = " abcdeint▁\n漢é"
    for _ in range(2000):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 25)))
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    unbroken = "".join(rng.choices(["the", "re", "on", "tion", "er", "漢", "=="], k=5000))
    assert own.encode(unbroken) == library.encode(unbroken)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in _texts(docs):
        ids = library.encode(text)
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert [tuple(r) for r in encode_and_decode(docs, path).collect()] == expected


def test_many_different_words_are_encoded_once(monkeypatch):
    encoded = []
    monkeypatch.setattr(PieceEncoder, "encode_word", lambda self, word: encoded.append(word) or [])
    cache = _encoder.__wrapped__(f"{FOLDER}/piece_bpe_32k.model")[1]
    for _ in range(2):
        for start in range(0, 500_000, 1000):
            cache.results([str(n) for n in range(start, start + 1000)])
    assert len(encoded) == 500_000


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    pieces = pack_documents(docs, f"{FOLDER}/byte_bpe_50k.tiktoken").toPandas()
    expected = []
    for i, text in _texts(docs):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        for start in range(0, len(ids), CAPACITY):
            part = ids[start : start + CAPACITY]
            expected.append((-1 if i is None else i, start, len(part), zlib.crc32(part.tobytes()), len(ids)))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    found = pieces[columns].fillna(-1).astype("int64").itertuples(index=False, name=None)
    assert sorted(found) == sorted(expected)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ordered["offset"] == ends - ordered["length"]).all() and ends.max() <= CAPACITY


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space(space):
    from tokenizers import Tokenizer

    text = "some" + space * 2_000_000 + "words"
    expected = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert token_ids(text, f"{FOLDER}/byte_bpe_50k.tiktoken").tolist() == expected


def test_large_ids_beside_null_ones(spark):
    ids = [2**60 + 1, None, 2**53 + 1]
    table = spark.createDataFrame([(i, "text", 0) for i in ids], SCHEMA).coalesce(1)
    for found in (encode_and_decode(table, f"{FOLDER}/piece_bpe_32k.model"), pack_documents(table, f"{FOLDER}/byte_bpe_50k.tiktoken")):
        assert {r["doc_id"] for r in found.collect()} == set(ids)


def test_combinations_have_the_least_slack():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}
        chosen = fullest_combination(counts, 32)
        assert all(k <= counts[length] for length, k in chosen.items())
        sums = {max(counts)}
        for length, count in counts.items():
            for _ in range(count - (length == max(counts))):
                sums |= {s + length for s in sums if s + length <= 32}
        fill = sum(length * k for length, k in chosen.items())
        assert fill == max(sums) or padding(fill, 32) == 0
    plan = plan_windows({700: 10**12, 324: 10**12, 5: 7}, 1024)
    assert len(plan) < 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert count_document_tokens(none, f"{FOLDER}/word_bpe_49k.json").isEmpty()
    assert encode_and_decode(none, f"{FOLDER}/piece_bpe_32k.model").isEmpty()
    assert pack_documents(none, f"{FOLDER}/byte_bpe_50k.tiktoken").isEmpty()
