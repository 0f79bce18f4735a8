"""Each operator against a plain version of its rule, on small rows with odd ones among them."""

import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racetables.llm import exact_dedup, id_coder, licenses, mixing, ngram_join, packing, shingles, signature_tree, token_archive, token_counts, toxicity, vector_dedup, warc
from racetables.llm.columns import buffers
from racetables.llm.components import connected_components
from racetables.llm.tokens import TextEncoder, with_end
from racetables.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER)
DOCUMENT = "doc_id long, text string, source string, keep_id string, n_rows int, _id int, row string"
RANDOM = np.random.default_rng(5)
WORDS = ["alpha", "beta", "gamma", "delta", "Epsilon", "zeta,", "eta.", "thé", "iota", "kappa", "lambda", "mu", "nu", "xi", "pi", "rho"]


def sentence(n):
    return " ".join(RANDOM.choice(WORDS, n))


def changed(text, places):
    words = text.split(" ")
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


BASE = sentence(120)
#: Made up for the test: copies, near copies, repeated rows, nulls, and texts of odd white space.
ROWS = [
    (1, BASE, "a"), (2, BASE, "a"), (2, BASE, "a"), (3, BASE.replace(" ", "\t \n", 3), "b"), (4, changed(BASE, [60]), "b"),
    (5, changed(BASE, [10, 60]), "a"), (6, changed(BASE, [10, 60, 90]), "a"), (7, changed(BASE, range(0, 120, 9)), None), (8, None, "a"), (9, "", "a"),
    (10, " \n\t ", None), (11, "one", "b"), (12, "One two", "b"), (13, "one two", "b"), (None, "one two three", "b"), (14, "one  two three", "b"),
    (None, "nobody's", "a"), (15, sentence(5000), "a"), (16, "x" * 50_000, "b"), (17, "漢字   ünï\x1ccode\x01 a\r\n\r\n  b ", "b"), (18, "<|endoftext|> I'm  ", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash", 3, 7, "clash") for row in ROWS], DOCUMENT)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def ids_of(text):
    return np.array([*LIBRARY.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_tokens_equal_those_of_whole_texts():
    texts = [text for _, text, _ in ROWS] + ["\n", "a\n", " a", "\n\na b", "é€, ,b 1,234", "a\xa0 b", "don't stops' Œuvre$$$ ёж!? ×2 a÷b <|endoftext|>", "a<|endoftext|>b  <|endoftext|>  c\n<|endoftext|>\n", "<|endoftext|><|endoftext|>d", "x\x1cy ʰa a1, a\u0301b"]
    ids, ends = with_end(*TextEncoder(TOKENIZER).encode(texts))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [ids_of(text).tolist() for text in texts]
    small = TextEncoder(TOKENIZER, cached_pieces=3)
    assert all(small.encode([text])[0].tolist() == ids_of(text)[:-1].tolist() for text in texts)


def test_words_are_encoded_once_whatever_mark_follows():
    encode = TextEncoder(TOKENIZER)
    text = "One word, a word. Her word! Из слово, слово."
    assert encode.encode([text])[0].tolist() == ids_of(text)[:-1].tolist()
    assert [piece for piece in encode.codes if "word" in piece or "слово" in piece] == [" word", " слово"]


def test_pieces_of_random_texts_give_the_ids_of_the_library():
    # Made up for the test: white space of all kinds between words, marks, parts of words and a special token.
    parts = ["a", "Ze", "é", "ж", "ʰ", "\u0301", "1", ".", ",", "'", "'s", '"', "|", "<|endoftext|>", " ", " ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u205f", "\u3000", "、", "…", "漢", "😀", "Â", "\u200b"]
    texts = ["".join(RANDOM.choice(parts, n)) for n in RANDOM.integers(0, 14, 3000)] + [None, ""]
    for kind in (pa.string(), pa.large_string()):
        ids, ends = TextEncoder(TOKENIZER).encode(pa.array(["left out", *texts], kind)[1:])
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == [ids_of(text)[:-1].tolist() for text in texts]


def test_exact_copies(docs, empty):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text, _ in ROWS]
    keep = {t: min((i for (i, *_), n in zip(ROWS, normal, strict=True) if n == t and i is not None), default=None) for t in normal}
    expected = sorted((str(i), str(keep[t]), normal.count(t), sha256(t.encode()).hexdigest()) for (i, *_), t in zip(ROWS, normal, strict=True))
    found = exact_dedup.find_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.digest.hex()) for r in found) == expected
    assert sum(r.kept for r in found) == len(set(normal))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(normal))
    assert exact_dedup.drop_copies(empty).count() == 0


def test_digest_index_remembers_earlier_batches(spark, docs):
    index = exact_dedup.DigestIndex(spark, "remembered_digests", f"{new_work_dir(spark, 'index')}/index", 4)
    first = exact_dedup.find_copies(docs.where("doc_id > 1"), index).where("kept").count()
    assert exact_dedup.find_copies(docs.where("doc_id > 1"), index).where("kept").count() == first
    later = exact_dedup.find_copies(docs.where("doc_id = 1"), index).collect()
    assert [(r.keep_id, r.kept) for r in later] == [(2, False)]
    spark.sql("DROP TABLE remembered_digests")


def shingle_set(text, k):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_all_pairs(docs, empty, words, percent):
    sets = [shingle_set(text, words) for _, text, _ in ROWS]
    groups = signature_tree.Groups(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                groups.join(i, j)
    label = groups.labels().tolist()
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if label[i] == g and ROWS[i][0] is not None), default=None) for g in label}
    expected = sorted((str(ROWS[i][0]), len(sets[i]), str(least[g])) for i, g in enumerate(label))
    found = ngram_join.similar_groups(docs, words, percent).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected
    kept = ngram_join.drop_similar(docs, words, percent)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert ngram_join.similar_groups(empty, words, percent).count() == 0


def test_large_clusters_are_compared_in_chunks(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in ngram_join.similar_groups(docs, 3, 80).collect()}
    monkeypatch.setattr(ngram_join, "CHUNK", 2)
    assert {(r.doc_id, r.component_id) for r in ngram_join.similar_groups(docs, 3, 80).collect()} == whole


def test_signature_tree_finds_all_links():
    texts = [changed(BASE, RANDOM.integers(0, 120, RANDOM.integers(0, 9))) for _ in range(150)]
    sets = list(shingles.shingle_sets(*buffers(pa.array(texts)), 3))
    for percent in (70, 85, 95):
        found, plain = signature_tree.Groups(150), signature_tree.Groups(150)
        for a, b in signature_tree.linked_pairs(sets, percent):
            found.join(a, b)
        for i in range(150):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    plain.join(i, j)
        assert (found.labels() == plain.labels()).all()


def test_bitmaps_never_miss_a_link():
    texts = [changed(sentence(n), RANDOM.integers(0, n, k)) for n in (3, 40, 120) for k in (0, 1, 9)]
    texts += [changed(t, RANDOM.integers(0, len(t.split(" ")), k)) for t in texts for k in (0, 1, 2, 5, 9)]
    sets = list(shingles.shingle_sets(*buffers(pa.array(texts)), 3))
    for percent in (70, 90):
        wide, exact = signature_tree.Groups(len(sets)), signature_tree.Groups(len(sets))
        for a, b in signature_tree.possible_pairs([signature_tree.token_bitmap(s) for s in sets], np.array([len(s) for s in sets]), percent):
            wide.join(a, b)
        for a, b in signature_tree.linked_pairs(sets, percent):
            exact.join(a, b)
            assert wide.find(a) == wide.find(b)
        assert len(set(wide.labels())) > len(sets) // 12


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), new_work_dir(spark, "components"))
    assert {r.node: r.component for r in found.collect()} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_packing_is_a_round_trip(docs, empty):
    found = packing.pack(docs, TOKENIZER, 64).toPandas()
    texts = sorted(zlib.crc32(ids_of(text)[a : a + 64].tobytes()) for _, text, _ in ROWS for a in range(0, len(ids_of(text)), 64))
    assert sorted(found.ids_crc32) == texts
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= 64
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_packs_have_little_padding():
    histogram = {n: int(RANDOM.integers(1, 300)) for n in range(1, 1025)}
    packs = packing.plan_packs(histogram, 1024)
    placed = {}
    for pattern, count in packs:
        assert sum(pattern) <= 1024 and count > 0
        for n in pattern:
            placed[n] = placed.get(n, 0) + count
    assert placed == histogram
    assert sum(n * c for n, c in histogram.items()) > 0.97 * 1024 * sum(c for _, c in packs)


def test_token_files_are_a_round_trip(spark, docs, empty):
    path = new_work_dir(spark, "tokens")
    token_archive.write_ids(docs, TOKENIZER, path)
    found = sorted(token_archive.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert sorted(r.ids for r in found) == sorted(ids_of(text).tolist() for _, text, _ in ROWS)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in found)
    path = new_work_dir(spark, "tokens")
    token_archive.write_ids(empty, TOKENIZER, path)
    assert token_archive.read_ids(spark, path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 513, 70_000])
def test_id_blocks(n):
    for ids in (RANDOM.integers(0, 50_257, n), np.zeros(n, int), np.arange(n) % 7, (50_256 * RANDOM.random(n) ** 8).astype(int)):
        ids = ids.astype(np.uint32)
        data = id_coder.encode_block(ids, 50_257)
        assert (id_coder.decode_block(data) == ids).all()
    if n > 1000:
        damaged = bytearray(data)
        damaged[len(data) // 2] ^= 255
        with pytest.raises(ValueError):
            id_coder.decode_block(bytes(damaged))


def test_sections_share_out_all_tokens(docs, empty):
    for rule in token_counts.RULES:
        found = token_counts.count_section_tokens(docs, TOKENIZER, rule=rule).toPandas()
        assert found.n_tokens.sum() == sum(len(ids_of(text)) - 1 for _, text, _ in ROWS)
        assert len(found) == sum(len((text or "").split("\n")) - (text or "").endswith("\n") for _, text, _ in ROWS)
    given = token_counts.count_section_tokens(docs.where("doc_id = 12"), TOKENIZER, F.array(F.lit(4), F.lit(99), F.lit(4))).collect()
    assert [(r.section, r.start, r.n_bytes, r.n_tokens) for r in given] == [(0, 0, 4, 2), (1, 4, 3, 0)]
    middle = token_counts.count_section_tokens(docs.where("doc_id = 12"), TOKENIZER, F.array(F.lit(4)), "middle").collect()
    assert [r.n_tokens for r in middle] == [1, 1]
    assert token_counts.count_section_tokens(empty, TOKENIZER).count() == 0


def test_sources_are_mixed_to_their_weights(spark, empty):
    rows = [(i, sentence(20), "big" if i % 10 else "small") for i in range(2000)] + [(5000, None, None), (5001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, max_repeats=3.0, block_tokens=8000, cell_tokens=1000).toPandas()
    assert found.doc_id.nunique() == len(rows)
    reads = found.groupby("source", dropna=False).n_tokens.sum()
    assert reads["big"] == 1800 * 20 and abs(reads["small"] - 3 * 200 * 20) <= 40
    inside = found[found.source == "small"].groupby("block").n_tokens.sum() / found.groupby("block").n_tokens.sum()
    assert abs(inside - 0.25).max() < 0.01
    assert mixing.mixed_documents(docs, max_repeats=3.0).count() == len(found)
    totals = spark.createDataFrame([("a", 100), ("b", 10), ("c", 0)], "source string, tokens long")
    exponent = mixing.choose_exponent(totals, min_entropy=0.5)
    share = np.array([100.0, 10.0]) ** exponent / (np.array([100.0, 10.0]) ** exponent).sum()
    assert abs(-(share * np.log(share)).sum() - 0.5) < 1e-5
    assert mixing.mix(empty).count() == 0


def test_texts_without_words_are_read_in_every_whole_pass(spark):
    rows = [(i, "one two three" if i % 20 == 0 else [None, "", " "][i % 3], "big") for i in range(400)] + [(1000 + i, "one two three" if i % 20 == 0 else "", "small") for i in range(200)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2.0, block_tokens=30).toPandas()
    reads = found.groupby("doc_id").size()
    assert [reads.get(i, 0) for i, _, _ in rows] == [1] * 400 + [2] * 200
    assert found.block.min() == 0 and found.block.max() == found[found.n_tokens > 0].block.max() == 3


def test_close_vectors_equal_all_pairs(spark, monkeypatch):
    centres = RANDOM.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.28 * RANDOM.normal(size=16)).tolist(), i % 2) for i in range(160)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)] + [(204, rows[0][1], 0), (300, rows[0][1], None), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, [None] * 16, 0), (305, [], 0), (306, [1e-200] * 16, 1)]
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    groups, links = signature_tree.Groups(len(rows)), [0] * len(rows)
    for i in usable:
        for j in usable:
            a, b = (np.array(rows[k][1]) / np.abs(rows[k][1]).max() for k in (i, j))
            if i != j and rows[i][2] == rows[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[i] += 1
                groups.join(i, j)
    label = groups.labels().tolist()
    least = {g: min(rows[i][0] for i in range(len(rows)) if label[i] == g) for g in label}
    expected = sorted((rows[i][0], links[i], least[label[i]]) for i in range(len(rows)))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for tile in (2048, 10):
        monkeypatch.setattr(vector_dedup, "TILE", tile)
        assert sorted((r.vec_id, r.n_links, r.component_id) for r in vector_dedup.near_duplicates(frame).collect()) == expected
    assert vector_dedup.near_duplicates(frame.where("vec_id < 0")).count() == 0


def test_archives_are_a_round_trip(spark):
    long = "<p>" + sentence(40) + "</p>"
    rows = [(1, "http://a.test/ä b", "short"), (2, "http://a.test/2", "short"), (3, None, long), (4, "http://a.test/4\r\nX: y", long), (5, "", None), (6, "http://a.test/6", "\r\n\r\n" + long), (None, "http://a.test/n", long), (8, "http://a.test/8", "x" * 200_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, archive string")
    index = warc.write_archives(pages, new_work_dir(spark, "warc"))
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    for page_id, url, html in rows:
        payload, record = (html or "").encode(), found[page_id]
        assert (record.url, record.payload_bytes, record.payload_digest) == (url, len(payload), sha256(payload).hexdigest())
        revisit = page_id in (4, None)
        assert (record.record_type, record.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(record.payload) == payload
    assert [r.page_id for r in warc.read_records(index.where("page_id = 8")).collect()] == [8]
    assert warc.read_records(warc.write_archives(pages.where("page_id < 0"), new_work_dir(spark, "warc"))).count() == 0


def test_licences_equal_a_scan_of_all_places(spark, empty):
    texts = [
        "Under the MIT License. x under THE mit-license", "Apache License, Version 2.0", "CC BY-NC 4.0 cc by", "under the mit", None, "", "the license of mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the", "x " * 3000 + "cc by nc" + " y" * 3000,
        "Licensed under the GNU General Public License, version 3", "cc cc by nc nc", "under the mit licenseé",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted((i, label) for phrase, label in licenses.NOTICES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= row.score <= 1
    labels = {r.doc_id: r.labels for r in found}
    assert labels[7] == "mit" and labels[9] == "gpl" and labels[6] == ""
    assert licenses.scan_licenses(empty).count() == 0


def test_licence_wording_equals_a_comparison_at_every_start():
    everyday = {w: 900 for w in licenses.words_of("the of to in and is this a by any you may not or with for are that")}
    index = licenses.RareWordIndex(1000, everyday)
    wordings = [licenses.words_of(wording) for _, wording, _ in licenses.TEMPLATES]
    filler = licenses.words_of("the of new public license x copy")
    texts = [[w for wording in wordings for w in [*wording, b"x"]], *([*a, b"x", *b, b"x", *c] for a in wordings for b in wordings for c in wordings)]
    for _ in range(300):  # made up for the test: wordings one after the other, cut short and with changed, lost and added words
        text = []
        for i in RANDOM.integers(0, len(wordings), 4):
            for word in wordings[i][RANDOM.integers(0, 3) :]:
                text += [[word], [word], [filler[RANDOM.integers(len(filler))]], [], [word, b"new"]][max(0, RANDOM.integers(-40, 5))]
        texts.append(text[RANDOM.integers(0, 9) :])
    for text in texts:
        expected = {}
        for (label, _, phrase), wording in zip(licenses.TEMPLATES, wordings, strict=True):
            key = licenses.words_of(phrase)
            padded = [b""] * len(wording) + text + [b""] * len(wording)
            for start in {s - i for s in range(len(padded)) if padded[s : s + len(key)] == key for i in range(len(wording) - len(key) + 1)}:
                share = sum(index.weight(w) for w, x in zip(wording, padded[start:], strict=False) if w == x) / sum(map(index.weight, wording))
                if share > licenses.LEAST_COVERED:
                    expected[label] = max(share, expected.get(label, 0))
        assert index.scan(text)[1] == pytest.approx(expected)
    assert index.scan(texts[0])[1].keys() == {label for label, _, _ in licenses.TEMPLATES}


def test_long_licence_given_as_a_template(spark):
    # Made up for the test: a licence of 2,000 words, of which texts hold all, four fifths or half in place.
    wording = [f"w{i % 700}" if i % 3 else "the" for i in range(2000)]
    wording[900:903] = key = ["own", "key", "phrase"]
    without = lambda n: " ".join(w if i % 10 >= n or w in key else "x" for i, w in enumerate(wording))
    texts = ["so " * 50 + without(0), without(2) + " end", without(5), without(0).replace("own key", "own  new key"), " ".join(wording[100:]), None, "own key phrase"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.scan_licenses(docs, [("house", " ".join(wording), " ".join(key))])
    assert {r.doc_id for r in found.collect() if r.labels == "house"} == {0, 1, 4}


def test_share_of_capitals_counts_the_whole_text():
    for text in ("Ab", "É" + "é" * 4096, "aB" * 4095, "x" * 8190 + "Y", "Ab c" * 5000, "a" * 9000 + "ÀB" * 3000):
        assert toxicity.features(text, frozenset())[5] == sum(c.isupper() for c in text) / len(text)


def test_toxic_texts_of_the_held_out_fold(spark, docs):
    rows = [(i, sentence(60) + (" you idiot loser" if i % 5 == 3 else "") + (" drekbart drekish" if i % 10 == 8 else ""), int(i % 5 == 3)) for i in range(600)]  # made up for the test
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(frame.drop("toxic"), frame.drop("text")).select("row.*", "held_out", "score", "predicted").toPandas().merge(frame.drop("text").toPandas())
    assert (found.held_out == [zlib.crc32(str(i).encode()) % 5 == 0 for i in found.doc_id]).all()
    held = found[found.held_out]
    assert len(held) > 50 and (held.predicted == held.toxic).mean() > 0.97 and found.score.between(0, 1).all()
    odd = toxicity.score_toxicity(docs, frame.drop("text").where("toxic = 0"))
    assert odd.count() == len(ROWS) and odd.select("row.*").columns == docs.columns
    assert {r.score for r in odd.collect()} == {0.0}
