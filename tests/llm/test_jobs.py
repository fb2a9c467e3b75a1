"""The jobs over whole tables: every column of their results, worked out in plain Python.

The texts and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlens.llm import byte_bpe, jobs, personal_data, training_order, warc

PROSE = "Quiet harbour towns wake late and nobody minds the shutters. "
ZEROS = "1.1.1." + "0" * 5000


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(i: int, n: int) -> int:
    return zlib.crc32(str(i).encode()) % n


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", " \n", PROSE * 3, PROSE * 3 + "x", ZEROS, "write to a.b@example.org or +49 (30) 123-4567", "é 漢字 🙂", "1" * 200]
    texts += [f"{PROSE * (i % 5 + 1)} row {i} of many {'zz kk ' * (i % 7)}" for i in range(200)]
    docs = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(9, 150)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    big = "<p>é</p>" * 300
    pages = [(1, "u", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "u", "small"), (None, "u", big + "!"), (6, "u", "x" * 999)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_personal_data(spark, folder, texts):
    got = by_id(jobs.run_personal_data(spark, folder))
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        base = [f"{s.kind}:{s.start}:{s.end}" for s in personal_data.base_spans(text)]
        row = got[doc_id]
        assert row["base_sha256"] == sha(",".join(base)) and set(base) <= set(row["spans"].split(","))
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s.startswith(k) for s in base) for k in ("email", "ip", "card", "phone")]
    assert got[5]["n_ip"] == 1 and got[6]["n_email"] == got[6]["n_phone"] == 1


def test_token_roundtrip(spark, folder, texts):
    library = Tokenizer.from_file(byte_bpe.default_vocabulary_path())
    got = by_id(jobs.run_token_roundtrip(spark, folder))
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert tuple(got[doc_id]) == (doc_id, len(ids), sha(",".join(map(str, ids))), sha(text))


def test_quality_scores(spark, folder, texts):
    got = by_id(jobs.run_quality_scores(spark, folder))
    assert got.keys() == texts.keys()
    for doc_id, row in got.items():
        assert row["held_out"] == (fold(doc_id, 5) == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)


def test_simhash_groups(spark, folder, texts):
    got = by_id(jobs.run_simhash_groups(spark, folder))
    assert got.keys() == texts.keys() and all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in got.values())
    assert [got[i]["fingerprint"] for i in range(3)] == ["0" * 16] * 3 and {got[i]["component_id"] for i in range(3)} == {0}


def test_text_likelihood(spark, folder, texts):
    got = by_id(jobs.run_text_likelihood(spark, folder))
    tokens = {i: text.split() for i, text in texts.items()}
    train = sum(len(words) + 1 for i, words in tokens.items() if fold(i, 7) != 2)
    for doc_id, row in got.items():
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (fold(doc_id, 7) == 2, len(tokens[doc_id]) + 1, train)
        assert row["n_known"] <= row["n_tokens"] and row["score"] < 0 and row["base_score"] < 0


def test_text_likelihood_sends_no_filter_to_all_workers(spark, folder, texts, monkeypatch):
    """A filter that goes to all of them is met by all texts once for each of its parts."""
    monkeypatch.setattr(SparkContext, "broadcast", lambda *_: pytest.fail("broadcast"))
    assert jobs.run_text_likelihood(spark, folder).count() == len(texts)


def test_page_archives(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    want = {}
    for p in pages:
        payload = (p["html"] or "").encode()
        again = p["page_id"] == 1
        want[p["page_id"]] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 2 if again else None)
    got = jobs.run_page_archives(spark, folder).collect()
    assert len(got) == len(pages) and {r["page_id"]: tuple(r)[1:] for r in got} == want


def test_archives_unpack_to_plain_ones(spark, folder, tmp_path):
    """Record by record, as any reader of plain WARC files would go."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    warc.write_archives(pages, f"{tmp_path}/out")
    lengths = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            fields = warc.parse_header(header)
            block, data = data[: int(fields["content-length"])], data[int(fields["content-length"]) :]
            assert data.startswith(b"\r\n\r\n")
            data = data[4:]
            if fields["warc-type"] == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                assert fields["warc-payload-digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
            lengths.append(len(block))
    assert len(lengths) == pages.count() and lengths.count(0) == 1


def test_repeated_passages(spark, folder, texts):
    got = by_id(jobs.run_repeated_passages(spark, folder))
    assert got[3]["n_removed"] == 0 and tuple(got[4]) == (4, 31, 30, sha("x"))
    assert tuple(got[0]) == (0, 0, 0, sha(""))


def test_training_order_of_long_white_space(spark, folder):
    """White space of any length is encoded as the tokenizers library does."""
    encode = training_order._encoder(training_order.load_ranks())
    library = Tokenizer.from_file(byte_bpe.default_vocabulary_path())
    for text in ["a" + " " * 150_000 + "b", "\n" * 120_000 + "b c", "a " + " \t" * 60_000, " " * 100_001 + "é" + " " * 100_000 + "\nx"]:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids
    assert len(encode("a" + " " * 1_200_000 + "b")) > 2
    rows = jobs.run_training_order(spark, folder)
    assert sorted(r["slot"] for r in rows.select("slot").collect()) == list(range(rows.count()))
    assert set(rows.select(F.explode("doc_ids")).distinct().toPandas()["col"]) == set(range(209))
