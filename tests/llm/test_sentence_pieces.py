import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from racetables.llm.sentence_pieces import PieceEncoder, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "\n", "Hello  world", " <s>a</s> ▁b", "漢字と文字", "😀\x00\t", "x" * 5000, "the tion  ing" * 300, "a    b\n\n  c ", "1234 ==== ----", "жизнь — ёж"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library_s(library):
    encoder = PieceEncoder(MODEL)
    chance = random.Random(3)
    parts = [*"aab  \n▁xyzt12 enstréж漢字的The—“", "  ", "    ", "tion", "the", "\x00", "<s>", "😀", "aaa", "===", "----"]
    texts = [t or "" for t in TEXTS] + ["".join(chance.choices(parts, k=chance.randrange(40))) for _ in range(5000)]
    for text in texts:
        assert encoder.encode([text])[0].tolist() == library.encode(text), text
    few = PieceEncoder(MODEL, cached_pieces=5)
    assert all(few.encode([text])[0].tolist() == library.encode(text) for text in texts[:50])


def test_each_prefix_ends_in_one_piece(library):
    encoder = PieceEncoder(MODEL)
    for word in ("▁unbelievable", "▁Straßenbahn", "▁▁▁▁x", "aaaaaaaaaaa", "▁intern漢ation"):
        table = encoder.last_pieces(word)
        for end in range(1, len(word) + 1):
            pieces = encoder.merged(word[:end])
            assert table[end] == encoder.id_of.get(pieces[-1], -1)
            assert sum(word[:end].endswith(piece) and (len(piece) == end or table[end - len(piece)] < 0 or encoder.stay_apart(table[end - len(piece)], i)) for piece, i in encoder.id_of.items()) == (table[end] >= 0)


def test_texts_are_encoded_and_decoded(spark, library):
    docs = spark.createDataFrame([(i or None, text, "clash") for i, text in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, ids string")
    encoded = encode_texts(docs, MODEL)
    found = decode_ids(encoded, MODEL).collect()
    expected = [(i or None, library.encode(text or "")) for i, text in enumerate([*TEXTS, TEXTS[4]])]
    assert sorted((str(r.doc_id), r.ids, r.text) for r in found) == sorted((str(i), ids, library.decode(ids)) for i, ids in expected)
    assert decode_ids(encode_texts(docs.where("doc_id < 0"), MODEL), MODEL).count() == 0
    assert decode_ids(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), MODEL).first().text == ""
