"""Secrets, chat formatting, toxicity and web archives on rows made up for the test."""

import io
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit.llm import chat_format, secrets, web_archive
from clvkit.llm.recurrent import AttentionGru
from clvkit.llm.toxicity import FIT_CHARS, rate_toxicity

# Credentials made up for the test.
ACCESS, BARE = "AKIA" + "Q7" * 8, "aB3/" * 10


def test_weak_parts_count_only_together(spark):
    rows = [
        (1, f"{ACCESS} then {BARE} at https://store.example:9000/x", "a"),
        (2, f"{BARE} https://store.example", "a"),
        (3, f"{ACCESS} {'far ' * 200}{BARE}", "a"),
        (4, "😀 Secret = 'token=ab' API-key apikey:abc", "a"),
        (5, None, "a"),
        (6, "token = " + "0f" * 20, "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    found = {r["doc_id"]: r["spans"] for r in secrets.secret_report(docs).collect()}
    assert found[1] == "access:0:20,bare_secret:26:66,endpoint:70:96"
    assert found[2] == "" and found[3] == "access:0:20" and found[5] == ""
    assert found[4] == "assign:2:20" and found[6] == "assign:0:48,hex:8:48"
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs).collect()}
    assert masked[1] == "[SECRET] then [SECRET] at https://store.example:9000/x"
    assert masked[2] == rows[1][1] and masked[5] is None and masked[6] == "[SECRET]"
    assert secrets.find_secrets(docs).columns == [*docs.columns, "secrets"]


def test_secrets_in_environment_files(spark):
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={BARE}\nS3_URL=https://store.example:9000\n"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secrets.find_secrets(docs).first()["secrets"]
    assert [(secrets.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found] == [
        ("access", ACCESS), ("bare_secret", BARE), ("endpoint", "https://store.example:9000")
    ]
    masked = secrets.mask_secrets(docs).first()["text"]
    assert masked == text.replace(ACCESS, "[SECRET]").replace(BARE, "[SECRET]")


def test_chat_round_trip_and_attachments(spark):
    control = "<|end|>\n&amp; </s>[INST] <<SYS>> &lt;"  # made-up text full of control strings
    part = chat_format.PART_TYPE
    rows = [
        (1, 0, "user", [("text", control, None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None)]),
        (1, 1, "assistant", [("text", control, None, None, None, None, None)]),
        (None, 0, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{part}>")
    formatted = chat_format.format_turns(turns)
    first = formatted.where("role = 'user'").first()
    (image,) = first["attachments"]
    assert (image["ref"], image["tokens"]) == ("a.png", 4)
    assert first["segment"][image["start"] :].startswith("<|image|>")
    answer = formatted.where("role = 'assistant'").first()
    trained = answer["segment"][answer["loss_start"] :][: answer["loss_length"]]
    assert chat_format.unescape(trained) == control and "<|end|>" not in trained
    read = {r["conv_id"]: r for r in chat_format.read_conversations(formatted).collect()}
    assert read[1]["n_turns"] == 2 and read[1]["loss_chars"] == len(control) and read[None]["n_turns"] == 1


def test_archives_round_trip(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c/\r\nX: y", None), (2, "u", "<p>é</p>"), (None, "n", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = web_archive.write_archives(pages, web_archive.shared_path(spark, "archives"))
    found = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in web_archive.read_archives(packages).collect()}
    assert found == {(1, "revisit", 2, 9), (2, "response", None, 9), (3, "response", None, 0), (None, "response", None, 1)}
    assert web_archive.write_archives(pages.limit(0), "unused").isEmpty()


def test_full_packages_are_followed_by_others(spark):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "concat('<p>', id) AS html")
    folder = web_archive.shared_path(spark, "archives")
    packages = web_archive.write_archives(pages, folder, package_bytes=600).cache()
    assert packages.count() > 8 and packages.agg(F.sum("n_records")).first()[0] == 40
    assert {r["page_id"] for r in web_archive.read_archives(packages).collect()} == set(range(40))


def test_directories_of_other_writers():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("stored.txt", b"0123456789")
        package.writestr("packed.txt", b"0" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    members = web_archive.stored_members(file, len(file.getvalue()))
    start, length = members["stored.txt"]
    assert list(members) == ["stored.txt"] and file.getvalue()[start : start + length] == b"0123456789"
    with pytest.raises(ValueError):
        web_archive.stored_members(io.BytesIO(b"no zip"), 6)


def test_gradients_match_differences():
    rng = np.random.default_rng(6)
    network, x, label = AttentionGru(3, 4), rng.standard_normal((5, 6, 3)), np.array([0, 1, 1, 0, 1.0])
    network.w = {k: v.astype(float) for k, v in network.w.items()}
    loss = lambda: -np.mean(np.log(np.where(label == 1, network.score(x), 1 - network.score(x))))
    for name, grad in network.gradients(x, label).items():
        weights, at = network.w[name], (0,) * network.w[name].ndim
        value = weights[at]
        weights[at] = value + 1e-5
        more = loss()
        weights[at] = value - 1e-5
        assert grad[at] == pytest.approx((more - loss()) / 2e-5, abs=1e-6)
        weights[at] = value


def test_toxicity_is_learned_from_stems(spark):
    rng = np.random.default_rng(7)
    # Nonsense words; "grubb" is the made-up stem that marks a toxic text.
    syllables = ["ta", "ne", "ri", "so", "lu", "mek", "dor", "vi"]
    word = lambda: "".join(rng.choice(syllables, 3))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.integers(1, 120))]
        if toxic := int(i % 4 == 0):
            words.insert(int(rng.integers(len(words) + 1)), "grubb" + word())
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    rated = rate_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).toPandas()
    held = rated[[i < 1000 and zlib.crc32(str(i).encode()) % 5 == 0 for i in rated["doc_id"]]]
    assert ((held["toxicity"] >= 0.5) == (held["doc_id"] % 4 == 0)).mean() > 0.95
    assert (rated[rated["doc_id"] >= 1000]["toxicity"] < 0.5).all()
    unlabelled = rate_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert unlabelled.agg(F.max("toxicity")).first()[0] == 0


def test_toxicity_is_learned_from_long_texts(spark):
    rng = np.random.default_rng(8)
    # Nonsense words again, in texts that are all too long to be fitted on whole.
    syllables = ["ta", "ne", "ri", "so", "lu", "mek", "dor", "vi"]
    rows = []
    for i in range(300):
        words = ["".join(s) for s in rng.choice(syllables, (1200, 3))]
        if i % 3 == 0:
            words[10::50] = ["grubb" + w for w in words[10::50]]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert docs.where(F.length("text") <= FIT_CHARS).isEmpty()
    rated = rate_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).toPandas()
    held = rated[[zlib.crc32(str(i).encode()) % 5 == 0 for i in rated["doc_id"]]]
    assert ((held["toxicity"] >= 0.5) == (held["doc_id"] % 3 == 0)).mean() > 0.95


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        assert kept.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert kept.count() == docs.count()


def test_pipeline_returns_columns_of_any_name(spark, data_root):
    import corpus_pipeline

    names = ["secrets", "toxicity", "copy", "first_id", "row", "digest", "score", "component_id", "a.b"]
    # Made-up texts and a made-up password.
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(5, text), (3, text), (9, "password = abcdef123"), (9, "password = abcdef123"), (7, None)]
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(*r, *[f"{n}-{r[0]}" for n in names]) for r in rows], schema)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    kept = docs.collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["text"]) == [(3, text), (9, "[SECRET]")]
    assert all(r[n] == f"{n}-{r['doc_id']}" for r in kept for n in names)
