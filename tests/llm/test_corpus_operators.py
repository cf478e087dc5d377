"""The corpus operators on small tables made up for these tests, with odd rows, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetscope.llm import (bpe, language_model, licenses, neighbours, packing, quality, simhash, token_counts,
                            toxicity, warc)
from fleetscope.llm.common import tokenizer_file
from fleetscope.session import checkpoint_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the river runs past the old mill and the children watch the boats go by until the evening light fades away"
# Made up for the tests: ties, repeated rows, nulls, blank and very long texts, special tokens, odd letters.
TEXTS = [PROSE, PROSE, PROSE + " again", None, "", " \t\n", "x", "Ωσ ΣΑΣ é́ İ 漢字🙂", "a b <|endoftext|> c",
         "word " * 3000, "y" * 5000, "under the MIT License under the mit license", "line\nline\nline\n\n",
         "CC-BY-NC Apache License, Version 2.0", "don't they'll 123 ¿qué? \x1c \x85 　 end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_encoding_equals_the_tokenizer_library(docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(bpe.encode_and_decode(docs, path), "token_ids", "decoded")
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i][0], "<u4").tolist() == ids
        assert found[i][1] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(no_docs, path).count() == 0


def test_automaton_spells_random_words():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    draw = random.Random(5)
    for _ in range(2000):
        word = "".join(draw.choice("aabehinorst") for _ in range(draw.randint(1, 25)))
        assert encoder.automaton.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_token_counts_use_and_fill_the_cache(spark, docs, no_docs, tmp_path):
    path, cache = tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "counts")
    library = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for i, t in enumerate(TEXTS)}
    assert by_id(token_counts.count_tokens(docs, path, cache), "n_bytes", "n_tokens") == expected
    distinct = len({t or "" for t in TEXTS})
    assert spark.read.parquet(cache).count() == distinct
    assert by_id(token_counts.count_tokens(docs, path, cache), "n_bytes", "n_tokens") == expected
    assert spark.read.parquet(cache).count() == distinct
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_plans_use_every_piece_once():
    draw = random.Random(3)
    for counts in ({1: 50_000, 700: 90, 600: 11}, {512: 3}, {}, {draw.randint(1, 1023): draw.randint(1, 999) for _ in range(300)}):
        used: Counter = Counter()
        for lengths, times in packing.plan(counts):
            assert sum(lengths) <= 1024 and times > 0
            for length in lengths:
                used[length] += times
        assert used == counts


def test_packed_documents_fill_sequences_without_gaps(docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 1024 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    assert packing.pack_documents(no_docs, path).count() == 0


def test_fingerprint_groups_equal_all_pairs(spark, docs, no_docs):
    found = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    prints = [simhash.fingerprint(t or "") for t in TEXTS]
    assert all(found[i][0] == f"{p:016x}" for i, p in enumerate(prints))
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[k] for k, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i][1] for i in range(len(prints))] == label
    assert simhash.near_duplicates(no_docs).count() == 0


def test_each_group_keeps_exactly_one_row(spark):
    other = "a quite different text about ships that cross the cold northern sea in winter with salt and iron"
    rows = [(None, PROSE), (7, PROSE), (3, PROSE), (3, PROSE), (None, other), (None, other), (5, "x"), (5, "x")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(PROSE, 3), (other, None), ("x", 5)])


@pytest.mark.parametrize("large", [512, 1])
@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, radius, large):
    draw = random.Random(radius)
    bits = {draw.getrandbits(64) for _ in range(5)}
    for _ in range(40):  # chains and clusters a few bits apart
        value = draw.choice(sorted(bits))
        for _ in range(draw.randint(1, 4)):
            value ^= 1 << draw.randrange(64)
        bits.add(value)
    values = [b - (1 << 64) if b >> 63 else b for b in sorted(bits)]
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "bits long"), radius, large).collect()

    def groups(pairs):
        root = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    near = [(a, b) for a in values for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
    assert groups([(e["src"], e["dst"]) for e in edges]) == groups(near)


def test_quality_counts_and_verdicts(spark, docs, no_docs):
    draw = random.Random(6)
    long_texts = [draw.choices([*PROSE.split(), "many", "such", "days", "number", "of"], k=2000) for _ in range(31)]
    junk = " ".join(w + draw.choice(["###", "***", "$$$", "%%%"]) for w in long_texts.pop())
    rows = [(100 + i, " ".join(words), None, None, None) for i, words in enumerate(long_texts)]
    everything = docs.unionByName(spark.createDataFrame([*rows, (99, junk, None, None, None)], SCHEMA))
    trusted = spark.createDataFrame([(100 + i,) for i in range(0, 30, 2)], "doc_id long")
    found = by_id(quality.score_quality(everything, trusted), "quality_rules")
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        rules = found[i][0]
        assert (rules["n_words"], rules["word_chars"], rules["n_dup_lines"], rules["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert rules["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert all(found[100 + i][0]["kept"] for i in range(30)) and not found[99][0]["kept"]
    assert quality.score_quality(no_docs, trusted).count() == 0


def test_toxic_texts_are_found_with_evidence(spark, docs, no_docs):
    # Made-up insults, so that nothing but the labelled examples can show them.
    rows = [(i, f"{PROSE} {'you grobnik ' if i % 4 == 0 else ''}{i}", i % 4 == 0) for i in range(200)]
    examples = spark.createDataFrame([(i, t, int(y)) for i, t, y in rows], "doc_id long, text string, toxic int")
    asked = docs.unionByName(spark.createDataFrame([(50, "What a grobnik!", None, None, None)], SCHEMA))
    found = by_id(toxicity.score_toxicity(asked, examples), "toxicity")
    assert found[50][0]["predicted"] == 1 and found[50][0]["evidence"][0]["toxic"] == 1
    assert all(found[i][0]["predicted"] == 0 and 0 <= found[i][0]["score"] <= 1 for i in range(len(TEXTS)))
    assert toxicity.score_toxicity(no_docs, examples).count() == 0
    assert toxicity.score_toxicity(docs, examples.limit(0)).filter("toxicity.predicted = 1").count() == 0


def test_copy_of_a_toxic_example_with_a_rare_insult_is_toxic(spark):
    # Made-up insults: one that many toxic examples have, and one that a single example has.
    draw = random.Random(8)
    texts = [" ".join(draw.choices(PROSE.split(), k=20)) + (" you grobnik" if i % 8 == 0 else "") for i in range(200)]
    texts.append("nobody asked for the opinion of this miserable snarfel of a neighbour")
    examples = spark.createDataFrame([(i, t, int(i % 8 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(900, texts[-1]), (901, "the boats"), (902, texts[1])], "doc_id long, text string")
    found = by_id(toxicity.score_toxicity(asked, examples), "toxicity")
    assert found[900][0]["predicted"] == 1 and found[900][0]["evidence"][0]["doc_id"] == 200
    assert found[901][0]["predicted"] == 0 and 0 < found[901][0]["evidence"][0]["similarity"] < 0.95
    assert found[902][0]["predicted"] == 0 and found[902][0]["evidence"][0]["doc_id"] == 1


def test_scores_equal_a_plain_computation(spark):
    # Made-up words; repeated rows and a very long text among them.
    draw = random.Random(2)
    words = ["".join(draw.choices("aeiklmnorst", k=draw.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=30)) + (" grobnik" if i % 5 == 0 else "") for i in range(150)]
    examples = spark.createDataFrame([(i, t, int(i % 5 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    asked = [*texts[:3], texts[0], " ".join(draw.choices(words, k=20_000)), *[" ".join(draw.choices(words, k=9)) for _ in range(40)]]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")

    def terms(text):
        return Counter(t for w in text.lower().split() for t in (w, *[w[:n] + "-" for n in toxicity.PREFIXES if n <= len(w)]))

    hashes, weights, other = toxicity.term_weights(docs, examples)
    known = dict(zip(hashes.tolist(), weights))
    number = {t: int(toxicity.xxh64_intdigest(t) >> 1) for text in [*texts, *asked] for t in terms(text)}

    def vector(text):
        found = {t: (1 + np.log(n)) * known.get(number[t], other) for t, n in terms(text).items()}
        length = np.sqrt(sum(w * w for w in found.values()))
        return {t: w / length for t, w in found.items()}

    vectors = [vector(t) for t in texts]
    found = by_id(toxicity.score_toxicity(docs, examples), "toxicity")
    for i, text in enumerate(asked):
        own = vector(text)
        near = sorted((sum(w * v.get(t, 0) for t, w in own.items()) for v in vectors), reverse=True)[:toxicity.NEIGHBOURS]
        assert np.allclose([e["similarity"] for e in found[i][0]["evidence"]], near, atol=1e-4)
    assert found[0] == found[3] and found[0][0]["predicted"] == 1 and found[1][0]["predicted"] == 0


def test_block_bounds_lose_no_neighbour():
    draw = np.random.default_rng(4)
    vectors = []
    for _ in range(500):
        terms = np.sort(draw.choice(40, draw.integers(1, 6), replace=False))
        weights = draw.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    index = toxicity.BlockMaxIndex(vectors, [0] * 500, list(range(500)), 40)
    dense = np.zeros((500, 40))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    for terms, weights in vectors[:50]:
        _, near = index.nearest(terms, weights, 10)
        assert np.allclose(near, np.sort(dense[:, terms] @ weights)[::-1][:10], atol=1e-6)


def test_licence_phrases_and_altered_notices(spark, docs, no_docs):
    found = by_id(licenses.find_licenses(docs), "n_words", "spans")
    assert [(s["label"], s["first_word"]) for s in found[11][1]] == [("mit", 0), ("mit", 4)]
    assert [(s["label"], s["first_word"]) for s in found[13][1]] == [("cc-by-nc", 0), ("apache-2", 3)]
    assert found[3] == (0, []) and found[9][0] == 3000
    altered = ("Permission is hereby granted, free of charge, to really any person obtaining a copy of this software "
               "and associated documentation files")
    row = licenses.find_licenses(spark.createDataFrame([(1, altered)], "doc_id long, text string")).first()
    assert {s["label"] for s in row["spans"]} == {"mit"} and not any(s["is_phrase"] for s in row["spans"])
    assert licenses.find_licenses(no_docs).count() == 0


def test_language_model_is_a_distribution_and_beats_word_counts(spark, docs, no_docs):
    draw = random.Random(1)
    varied = language_model.train(spark.createDataFrame([(" ".join(draw.choices("abcdef", k=40)),) for _ in range(9)], "text string"))
    symbols = varied.words.select("word").unionByName(spark.createDataFrame([(1,)], "word long"))  # 1: an unknown word
    pairs = symbols.select(F.col("word").alias("before")).crossJoin(symbols)
    sums = language_model.pair_chances(pairs, varied).groupBy("before").agg(F.sum("chance").alias("sum")).collect()
    assert len(sums) == 8 and np.allclose([r["sum"] for r in sums], 1)
    training = spark.createDataFrame([(i, PROSE) for i in range(20)], "doc_id long, text string")
    scored = by_id(language_model.score_texts(docs, language_model.train(training)), "n_tokens", "n_known", "base_score", "score")
    assert scored[3][:2] == scored[4][:2] == (1, 1) and scored[0][3] > scored[0][2]
    assert scored[0][:2] == (len(PROSE.split()) + 1,) * 2
    empty = language_model.train(no_docs)
    assert language_model.score_texts(no_docs, empty).count() == 0
    assert all(s[1] == 0 for s in by_id(language_model.score_texts(docs, empty), "n_tokens", "n_known").values())


def test_rarer_words_have_contexts_too(spark):
    # Made-up words, more than a small table of frequent ones could hold.
    texts = [(i, f"left{i} right{i}") for i in range(700)]
    training = spark.createDataFrame(texts * 3, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "left650 right650"), (2, "left650 right651")], "doc_id long, text string")
    scored = by_id(language_model.score_texts(asked, language_model.train(training)), "score")
    assert scored[1][0] > scored[2][0] + 1


def test_language_model_with_few_short_codes_and_little_disk(spark):
    draw = random.Random(3)
    texts = [(" ".join(draw.choices("abcdefgh", range(1, 9), k=60)),) for _ in range(12)]
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.glob("*/_SUCCESS"))
    model = language_model.train(spark.createDataFrame(texts, "text string"), most=3)
    assert len(model.frequent.count) == 3
    # Of all that fitting writes, the texts' words, their counts and the model's figures stay.
    assert {path.parent.name.rsplit("-", 1)[0] for path in set(folder.glob("*/_SUCCESS")) - before} == {"word-blocks", "word-counts", "figures"}
    symbols = model.words.select("word").unionByName(spark.createDataFrame([(1,)], "word long"))  # 1: an unknown word
    chances = language_model.pair_chances(symbols.select(F.col("word").alias("before")).crossJoin(symbols), model).collect()
    sums = {}
    for row in chances:
        sums[row["before"]] = sums.get(row["before"], 0) + row["chance"]
    assert len(sums) == 10 and np.allclose(list(sums.values()), 1)


@pytest.mark.parametrize("lengths", ["alike", "spread", "one very long"])
def test_neighbours_reach_the_exact_ones(spark, lengths):
    draw = np.random.default_rng(2)
    length = {"alike": np.ones(600), "spread": draw.lognormal(size=600), "one very long": np.where(np.arange(600) == 7, 1e4, 1)}
    drawn = (draw.normal(size=(600, 8)) * length[lengths][:, None]).astype(np.float32)
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(drawn)]
    rows += [(i, rows[40][1]) for i in range(600, 660)]  # many equal vectors
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0, 2.0])]
    repeated = rows[:100] * 2 + [(None, rows[3][1])]
    vectors = spark.createDataFrame(rows + odd + repeated, "vec_id long, embedding array<float>")
    found = neighbours.search(neighbours.build_index(vectors, shard=200), vectors.filter("vec_id % 20 = 0")).collect()
    points, hits, asked = np.array([r[1] for r in rows]), 0, 0
    for i in range(0, 660, 20):
        products = points @ points[i]
        best = sorted((-products[k], k) for k in range(len(rows)) if k != i)[:20]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == i)
        assert [r[0] for r in own] == list(range(1, 21))
        assert len({k for _, k, _ in own}) == 20
        assert all(abs(score - products[k]) <= 1e-9 * max(1, abs(score)) for _, k, score in own)
        hits, asked = hits + len({k for _, k in best} & {k for _, k, _ in own}), asked + 20
    assert hits >= 0.9 * asked
    assert not [r for r in found if r["query_id"] >= 1000 or r["vec_id"] >= 1000]


def test_neighbours_of_nothing(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    nothing = vectors.filter("vec_id > 2")
    assert neighbours.search(neighbours.build_index(nothing), vectors).count() == 0
    assert neighbours.search(neighbours.build_index(vectors), nothing).count() == 0


def test_pages_with_unclosed_tags_take_linear_time():
    for page in ("<a " * 350_000, "<a " * 350_000 + ">", "<title>" * 150_000, "<x " * 350_000 + "<p>"):
        start = time.process_time()
        warc.page_text(page), warc.page_metadata(page, "http://example.org/")
        assert time.process_time() - start < 3  # minutes, if each tag searched the rest of the page
    assert warc.page_text("1 <b>2</b> <p>3 < 4 <i 5") == "1 2\n3 < 4 <i 5"


def test_long_notices_and_repeated_phrases(spark):
    notice = [f"word{i}" for i in range(200)]
    altered = " ".join(notice[:70] + ["more"] + notice[70:150] + notice[151:])
    docs = spark.createDataFrame([(1, f"before it {altered}"), (2, " ".join(notice[:100])), (3, "CC BY NC " * 500)],
                                 "doc_id long, text string")
    found = by_id(licenses.find_licenses(docs, notices={" ".join(notice): "long"}), "spans")
    assert {s["label"] for s in found[1][0]} == {"long"} and found[2][0] == []
    assert [s["first_word"] for s in found[3][0]] == list(range(0, 1500, 3))


def test_quality_verdict_does_not_depend_on_the_amount_of_trusted_text(spark):
    draw = random.Random(4)
    words = "river stone garden winter bridge letter market silver window".split()
    prose = [" ".join(line for _ in range(5) for line in draw.sample(words, 9)) for _ in range(30)]
    junk = ["".join(draw.choices("qxzjkvw 0123456789", k=300)) for _ in range(10)]
    verdicts = []
    for times in (1, 10):
        rows = [(i, text) for i, text in enumerate(prose + junk)]
        rows += [(100 + i, text) for i, text in enumerate((prose[:10] + junk[:3]) * (times - 1))]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        trusted = docs.filter("doc_id < 10 or doc_id >= 100 and (doc_id - 100) % 13 < 10").select("doc_id")
        found = by_id(quality.score_quality(docs, trusted), "quality_rules")
        verdicts.append([found[i][0]["kept"] for i in range(40)])
    assert verdicts[0] == verdicts[1] == [True] * 30 + [False] * 10


def test_derived_records_refer_to_their_response(spark):
    page = ("<title>A &amp; B</title><script>var x='</p>'</script><p>One<b>two</b><br>three<!-- no --> "
            "<a href='/next'>go</a><p>caf&eacute;")
    rows = [("<urn:uuid:1>", "http://a.example/x", "2026-01-01", "HTTP/1.1 200 OK", page), ("<urn:uuid:2>", None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string")
    found = {(r["refers_to"], r["record_type"]): r for r in warc.derived_records(responses).collect()}
    assert len(found) == 4 and len({r["record_id"] for r in found.values()}) == 4
    text, about = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text["block"] == "A & B\nOnetwo\nthree go\ncafé" and "http://a.example/next" in about["block"]
    assert text["source_digest"] == warc.digest(page.encode()) and text["block_digest"] == warc.digest(text["block"].encode())
    assert text["content_length"] == len(text["block"].encode()) and "HTTP/1.1 200 OK" in about["source_headers"]
    assert found["<urn:uuid:2>", "conversion"]["block"] == ""


def test_pipeline_stages_keep_the_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.schema == docs.schema and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, base).groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


def test_pipeline_keeps_odd_rows_and_clashing_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    names = ["quality_rules", "toxicity", "token_ids", "length"]
    docs = spark.read.parquet(f"{base}/documents.parquet").selectExpr("*", *[f"'own' as {n}" for n in names])
    odd = docs.limit(3).selectExpr("cast(null as bigint) as doc_id", *docs.columns[1:])
    some = docs.unionByName(docs.limit(5)).unionByName(odd).unionByName(odd.withColumn("text", F.lit(None).cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        some = stage(spark, some, base)
        assert some.columns == docs.columns and some.count() > 0
        assert some.select(*names).distinct().collect() == [("own",) * 4]
        assert stage(spark, docs.limit(0), base).count() == 0
    packed = corpus_pipeline.packed_sequences(spark, some, base)
    assert packed.filter("length * 4 != octet_length(token_ids)").count() == 0 < packed.count()
    assert corpus_pipeline.packed_sequences(spark, docs.limit(0), base).count() == 0


def test_document_encodings_digest_ids_and_text(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    found = by_id(bpe.document_encodings(spark, base), "n_tokens", "ids_sha256", "decoded_sha256")
    for r in spark.read.parquet(f"{base}/documents.parquet").limit(50).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert found[r["doc_id"]] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                      hashlib.sha256(text.encode()).hexdigest())
