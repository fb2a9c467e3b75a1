"""Each text operator against a brute-force version or an exact round trip.

All texts, addresses, card and phone numbers, keys and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forumlens.llm import byte_bpe, contamination, language_model, personal_data, quality_network, simhash, token_attribution, training_order, vector_forest, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The harbour was quiet that morning and nobody had yet opened the shutters of the small cafe near the pier"
TEXTS = [
    None, "", " \t\n", "one", "Two  words here", PROSE, PROSE, PROSE + " again", "ÄÖ straße 漢字 🙂🙂 it's", "x" * 3000, "ab " * 4000,
    "<|endoftext|> and   spaces \n\n end ", "mail anna.b@example.org, 10.0.0.255 or 300.1.1.1", "card 4111 1111 1111 1111, tel +49 30 1234567-89",
    "a@b.c@d.e +1.2.3.4 4111-1111-1111-1112 999.1.1.1.1", 'token = "f3a9c1d27b4e8f605a1bc2d3e4f50617"',
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns named like those the operators add."""
    rows = [(i, t, "kept", 1.5, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, simhash double, n long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_bpe.broadcast_vocabulary(spark)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def expected_base_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_personal_data_by_format(docs, no_docs):
    model = personal_data.fit_personal_data_model(docs)
    found = by_id(personal_data.find_personal_data(docs, model, redacted="redacted"))
    for i, text in enumerate(TEXTS):
        spans = [tuple(s) for s in found[i]["spans"]]
        assert [s for s in spans if s[0] in personal_data.KINDS] == expected_base_spans(text or "")
        assert found[i]["score"] == "kept"
        assert spans or found[i]["redacted"] == text
    assert ("secret", 9, 41) in [tuple(s) for s in found[15]["spans"]]
    assert "f3a9" not in found[15]["redacted"]
    assert personal_data.find_personal_data(no_docs, personal_data.fit_personal_data_model(no_docs)).count() == 0


def test_personal_data_on_random_signs():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        text = "".join(rng.choice(list("0123456789999...--  +()@ab,"), size=40))
        assert [(s.kind, s.start, s.end) for s in personal_data.base_spans(text)] == expected_base_spans(text), text


def test_tokens_equal_those_of_the_tokenizer(docs, vocabulary, no_docs):
    reference = Tokenizer.from_file(byte_bpe.default_vocabulary_path())
    found = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary))
    for i, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert found[i]["token_ids"] == ids
        assert found[i]["decoded"] == reference.decode(ids, skip_special_tokens=False) == (text or "")
    assert byte_bpe.encode_texts(no_docs, vocabulary).count() == 0


def test_quality_network_learns_and_reads_the_whole_text(spark, docs, no_docs):
    rng = np.random.default_rng(1)
    prose = lambda: " ".join(rng.choice(PROSE.split(), size=60))
    junk = lambda: "".join(rng.choice(list("#$%&*0123456789"), size=300))
    rows = [(i, prose() if i % 2 else junk()) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    network = quality_network.fit_quality_network(texts, labels.where("doc_id < 300").unionAll(spark.createDataFrame([(None, 1), (5, None)], labels.schema)))
    scored = quality_network.score_quality(texts.where("doc_id >= 300"), network).collect()
    assert np.mean([(r["quality_score"] > 0.5) == (r["doc_id"] % 2 == 1) for r in scored]) > 0.95
    long = "word " * 200_000
    assert network.score([long.encode()])[0] != network.score([(long + junk()).encode()])[0]
    assert all(0 <= r["quality_score"] <= 1 for r in quality_network.score_quality(docs, network).collect())
    unlabelled = quality_network.fit_quality_network(no_docs, labels.where("doc_id < 0"))
    assert unlabelled.score([b"", b"text"]).tolist() == [0.5, 0.5]


def test_section_counts_add_up(docs, vocabulary):
    counts = defaultdict(list)
    for r in token_attribution.section_token_counts(docs, vocabulary).orderBy("doc_id", "section").collect():
        counts[r["doc_id"]].append(r)
    bpe = vocabulary.value
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert sum(r["n_tokens"] for r in counts[i]) == len(bpe.encode(text))
        assert "".join(text[r["start"] : r["end"]] for r in counts[i]) == text
    n, crossing = token_attribution.tokens_by_section(bpe, "the morning", np.array([0, 6]))
    assert (n.tolist(), crossing.tolist()) == ([1, 1], [0, 1])  # " morning" lies mostly behind the cut


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 8)).astype(np.float32)
    vectors[20:60] = vectors[20]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    asked = sorted({*range(0, 300, 20), *range(20, 60)})  # all copies are queries as well
    for r in vector_forest.nearest_vectors(table, F.col("vec_id").isin(asked)).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    v = vectors.astype(np.float64)
    norms = np.sqrt((v * v).sum(axis=1))
    for q in asked:
        score = (v * v[q]).sum(axis=1) / norms / norms[q]
        assert found[q] == [i for i in sorted(range(300), key=lambda i: (-score[i], i)) if i != q][:5]
    assert set(found) == set(asked)
    assert vector_forest.nearest_vectors(table.where("vec_id > 999"), F.lit(True)).count() == 0
    assert vector_forest.nearest_vectors(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_vector_forest_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((4000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_forest.nearest_vectors(table, F.col("vec_id") % 50 == 0, leaf_rows=64, search_rows=6000).collect()
    v = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = {(q, int(i)) for q in range(0, 4000, 50) for i in np.argsort(-(v @ v[q]))[1:6]}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(right)


def test_vector_forest_searches_further_where_needed(spark):
    """Vectors without any clusters: a small share of the leaves holds few of the nearest."""
    vectors = np.random.default_rng(9).standard_normal((6000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_forest.nearest_vectors(table, F.col("vec_id") % 20 == 0, leaf_rows=64, search_rows=500).collect()
    v = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = {(q, int(i)) for q in range(0, 6000, 20) for i in np.argsort(-(v @ v[q]))[1:6]}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(right)


def slow_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits=4):
    """Smallest reachable id of each, by trying all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= max_bits and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(docs, no_docs):
    found = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: slow_fingerprint(t) for i, t in enumerate(TEXTS)}
    assert {i: r["simhash"] % (1 << 64) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == slow_groups(prints)
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_groups_do_not_pass_through_the_driver(spark, capsys):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.col("id") % 100).alias("text"))
    found = simhash.near_duplicate_groups(docs)
    assert found.where("doc_id IS NULL").count() == 0 and len(found.collect()) == 300
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_linked_groups_of_stars_and_chains(spark):
    star = [(500, i) for i in range(400, 600)]
    chain = [(1000 + i * 37 % 101, 1000 + (i + 1) * 37 % 101) for i in range(100)]
    links = spark.createDataFrame([*star, *chain, *chain[:5], (7, 7), (None, 3), (9, 8)], "a long, b long")
    root = {r["node"]: r["root"] for r in simhash.linked_groups(links).collect()}
    assert root == {i: 400 for i in range(400, 600)} | {i: 1000 for i in range(1000, 1101)} | {8: 8, 9: 8}


@pytest.mark.parametrize("crowded", [2, 64])
def test_close_fingerprints_keep_all_groups(spark, crowded):
    rng = np.random.default_rng(5)
    prints = []
    for centre in rng.integers(0, 1 << 63, size=6).tolist():
        for _ in range(25):  # chains away from each centre
            prints.append(centre)
            for bit in rng.choice(63, size=3, replace=False).tolist():
                centre ^= 1 << bit
    distinct = sorted(set(prints))
    table = spark.createDataFrame([(p, 1) for p in distinct], "bits long, n long")
    links = simhash.close_fingerprints(table, crowded=crowded)
    group = {r["node"]: r["root"] for r in simhash.linked_groups(links).collect()}
    expected = slow_groups({p: p for p in distinct})
    pairs = {(group.get(p, p), expected[p]) for p in distinct}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_training_order_round_trip(docs, no_docs, vocabulary):
    layout = training_order.Layout(length=64, shard_slots=16)
    folder = f"{tempfile.mkdtemp(prefix='forumlens-order-')}/shards"
    rows = training_order.write_training_order(docs, folder, training_order.load_ranks(), layout=layout).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    sequences = list(training_order.read_sequences(folder, 0, 10**6))
    assert len(sequences) == len(rows)
    resumed = list(training_order.read_sequences(folder, 17, 5))
    assert all((a == b).all() for a, b in zip(resumed, sequences[17:22], strict=True))
    encode = training_order._encoder(training_order.load_ranks())
    expected = Counter(t for text in TEXTS for t in encode(text or ""))
    assert Counter(t for r in rows for t in sequences[r["slot"]][: r["n_tokens"]].tolist() if t != layout.end) == expected
    assert training_order.write_training_order(no_docs, folder + "-none", training_order.load_ranks()).count() == 0


@pytest.mark.parametrize("total", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(total):
    slots = training_order.feistel_slots(np.arange(total), total, key=9)
    assert sorted(slots.tolist()) == list(range(total))


def test_benchmark_items_are_found_in_context(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), size=6)) for _ in range(3000)]
    sentence = lambda n: " ".join(rng.choice(words, size=n))
    items = [(i, f"{sentence(20)}? {sentence(10)}.") for i in range(30)]
    text_of = dict(items)
    docs = [(i, f"{sentence(400)} {text_of[i].upper() if i % 2 else text_of[i]} {sentence(300)}") for i in range(10)]
    docs += [(100 + i, sentence(500)) for i in range(20)] + [(200, None), (201, ""), (202, text_of[3].split("?")[0]), (203, text_of[4])]
    benchmark = contamination.split_items(spark.createDataFrame([*items, (None, None), (99, "")], "item_id long, text string"))
    table = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, item_id string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.contaminated_documents(table, benchmark).collect()}
    assert found == {(i, i) for i in range(10)} | {(203, 4)}
    assert found == {(r["doc_id"], r["item_id"]) for r in contamination.contaminated_documents(table, benchmark, index_chars=1500).collect()}
    kept = contamination.without_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in found}
    assert contamination.contaminated_documents(table, benchmark.where("item_id < 0")).count() == 0


def test_block_search_equals_a_full_scan():
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(60)]
    index = contamination.ItemIndex([(i, " ".join(rng.choice(words, size=12)), None) for i in range(300)])
    for _ in range(40):
        terms = [index.terms[w] for w in set(rng.choice(words, size=15).tolist()) if w in index.terms]
        full = Counter()
        for t in terms:
            for item, score in zip(index.postings[t].items, index.postings[t].scores, strict=True):
                full[item] += score
        assert dict(index.search(terms, 0.4)) == pytest.approx({i: s for i, s in full.items() if s >= 0.4})


def test_archives_round_trip(spark):
    big, odd = "<p>é</p>" * 300, "a\r\n\r\nWARC/1.1\r\n\r\nb" * 100
    pages = [(1, "http://a/ b", big), (2, "http://b", big), (3, None, big), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u\nx", odd)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"{tempfile.mkdtemp(prefix='forumlens-warc-')}/archive"
    warc.write_archives(table, folder, records_per_file=2)
    rows = {int(r["record_id"].strip("<>").split(":")[-1]): r for r in warc.read_archives(spark, folder).collect()}
    assert {i for i, r in rows.items() if r["record_type"] == "revisit"} == {1, 2}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert rows[i]["payload_digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        if rows[i]["record_type"] == "response":
            assert bytes(rows[i]["payload"]) == payload
        else:
            assert rows[i]["refers_to"].strip("<>").endswith(":3")
    only = warc.read_archives(spark, folder, payloads=False).where("record_type = 'revisit'").collect()
    assert len(only) == 2 and all(r["payload"] is None for r in only)
    warc.write_archives(table.where("page_id < 0"), folder + "-none")
    assert warc.read_archives(spark, folder + "-none").count() == 0


@pytest.mark.parametrize("frequent_words", [200_000, 3])
def test_text_likelihood_counts_are_exact(docs, frequent_words):
    training = docs.where("doc_id % 4 != 1")
    model = language_model.fit_language_model(training, frequent_words=frequent_words)
    found = by_id(language_model.score_texts(docs, model))
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in TEXTS]
    counts = Counter(w for i, row in enumerate(tokens) if i % 4 != 1 for w in row)
    total = sum(counts.values())
    assert model.words.tokens == total
    for i, row in enumerate(tokens):
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(row), sum(counts[w] > 0 for w in row))
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in row))
        assert found[i]["score"] < 0
    assert found[5]["score"] > found[5]["base_score"]  # its copy was learnt from


@pytest.mark.parametrize("range_bytes", [1 << 20, 2000])
def test_text_likelihood_knows_a_single_copy(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(language_model, "RANGE_BYTES", range_bytes)
    rng = np.random.default_rng(10)
    rows = [[f"w{i}" for i in rng.integers(0, 300, size=60)] for _ in range(40)]
    model = language_model.fit_language_model(spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string"))
    asked = spark.createDataFrame([(0, " ".join(rows[7])), (1, " ".join(sorted(rows[7])))], "doc_id long, text string")
    found = by_id(language_model.score_texts(asked, model, part_segments=3))
    assert found[0]["score"] > 0.5 * found[1]["score"]  # the same words in another order


def test_text_likelihood_is_the_same_in_parts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 200_000)
    model = language_model.fit_language_model(docs)
    assert model.segments > 3
    whole, parts = (by_id(language_model.score_texts(docs, model, part_segments=n)) for n in (model.segments, -(-model.segments // 3)))
    assert {i: r["score"] for i, r in whole.items()} == pytest.approx({i: r["score"] for i, r in parts.items()})


@pytest.mark.parametrize("small", [False, True])
def test_learning_and_scoring_at_once_is_the_same(spark, docs, no_docs, monkeypatch, small):
    if small:
        for name, value in {"RANGE_BYTES": 3000, "BLOCK_TOKENS": 50, "SLICE_BYTES": 200}.items():
            monkeypatch.setattr(language_model, name, value)
    learn = F.when(F.col("doc_id") != 3, F.col("doc_id") % 4 != 1)  # null: not learnt from
    model = language_model.fit_language_model(docs.where(learn))
    want = by_id(language_model.score_texts(docs, model))
    rows = language_model.learn_and_score(docs.unionByName(docs.where("doc_id = 5")), learn).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert (row["n_tokens"], row["n_known"], row["n"], row["train_tokens"]) == (*(want[row["doc_id"]][c] for c in ("n_tokens", "n_known", "n")), model.words.tokens)
        assert (row["base_score"], row["score"]) == pytest.approx((want[row["doc_id"]]["base_score"], want[row["doc_id"]]["score"]))
    assert language_model.learn_and_score(no_docs, learn).count() == 0
    assert {r["train_tokens"] for r in language_model.learn_and_score(docs, F.lit(False)).collect()} == {0}


def test_packed_grams_unpack():
    rng = np.random.default_rng(12)
    words = [rng.bytes(8) for _ in range(500)]
    texts = [" ".join(words[i].hex() for i in rng.integers(0, 500, size=300)) for _ in range(9)]
    grams = np.unique(language_model.Grams.of(texts, language_model._WordHashes()).table)[1:]
    counts = rng.integers(0, 1 << 40, size=len(grams)).astype(np.uint64)
    rows = pa.Table.from_batches([language_model._packed(grams, counts, language_model._range_bounds(7))])
    found, numbers, sizes = language_model._unpacked(rows)
    assert (found == grams).all() and (numbers == counts).all() and len(sizes) == 7


def test_filter_gives_back_levels():
    rng = np.random.default_rng(8)
    grams = rng.integers(4, 1 << 62, size=20_000).astype(np.uint64)
    levels = rng.integers(1, 9, size=len(grams))
    part = language_model.FilterPart(0, 1, np.frombuffer(language_model.build_segment(grams, levels), dtype=np.uint8).reshape(1, -1))
    assert (part.levels(grams) >= levels).all()
    assert (part.levels(grams) == levels).mean() > 0.99
    assert (part.levels(rng.integers(4, 1 << 62, size=20_000).astype(np.uint64)) == 0).mean() > 0.99


def test_full_filter_seldom_errs():
    rng = np.random.default_rng(11)
    grams = rng.integers(4, 1 << 62, size=language_model.SEGMENT_BITS // language_model.BITS_PER_ENTRY).astype(np.uint64)
    bits = language_model.build_segment(grams, np.ones(len(grams), dtype=np.int64))
    part = language_model.FilterPart(0, 1, np.frombuffer(bits, dtype=np.uint8).reshape(1, -1))
    assert (part.levels(rng.integers(4, 1 << 62, size=200_000).astype(np.uint64)) == 0).mean() > 0.99


def test_levels_keep_counts_within_a_quarter():
    floors = language_model.level_floors(1).astype(float)
    assert (floors[2:] - 1 <= 1.25 * floors[1:-1]).all()


def test_stages_keep_the_columns_and_their_order(spark, docs):
    table = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    folder = tempfile.mkdtemp(prefix="forumlens-stages-")
    spark.createDataFrame([(1, "What is it? It is a harbour seal.")], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(16)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table_after = stage(spark, table, folder)
        assert table_after.columns == table.columns
        assert stage(spark, table.where("doc_id < 0"), folder).count() == 0
    once = {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, table, folder).collect()}
    assert 5 in once and 6 not in once
    encoded = corpus_pipeline.encode_tokens(spark, table, folder)
    assert encoded.where("decodes_exactly").count() == len(TEXTS)


def test_ids_are_stored_before_they_are_decoded(spark, docs, capsys):
    table = docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"))
    encoded = corpus_pipeline.encode_tokens(spark, table, "")
    assert encoded.where("decodes_exactly").count() == len(TEXTS)
    encoded.explain("simple")
    assert capsys.readouterr().out.count("MapInArrow") == 1
