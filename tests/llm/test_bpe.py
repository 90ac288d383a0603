"""Token ids against the tokenizers library itself, on made-up texts."""

import random
import sys
import unicodedata

import numpy as np
import pytest
from pyspark.sql import Row

from platewise.llm.bpe import Encoder, encode_documents, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def plain(coder, text):
    return coder.tokenizer.encode(text, add_special_tokens=False).ids


ALPHABETS = [
    "abcdefghijklmnopqrstuvwxyz",
    "theandingtion",
    "a'stredlvm",
    "!'#.-sx",
    "中文字符漢é́ȩ̀ß가각",
    "0123abc<|endoftext|>",
    "aaaa",
]


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_long_unsplit_text_equals_plain_encoding(vocabulary, alphabet):
    coder, rng = Encoder(vocabulary, leaf_chars=16), random.Random(7)
    for length in (17, 40, 100, 333, 1500):
        for _ in range(12):
            text = "".join(rng.choice(alphabet) for _ in range(length))
            assert coder.encode_unsplit(text).tolist() == plain(coder, text)


def test_white_space_of_all_kinds(vocabulary):
    coder = Encoder(vocabulary)
    texts = ["", None, "  ", "One  two\n\nthree\t'S", "a b c\x1cd\x85e", "x ́y", "<|endoftext|> end <|startoftext|>",
             "I'm we'll THEY'RE", "İstanbul ΣΑΣ", "word " * 3000,
             "(x) (x), (x)., a1 a1, a1!! don't don't, end. END.%%% ,,, é, É! ª, x.y, x.y"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain(coder, text or "")


def test_letters_that_turn_into_letters_and_marks(vocabulary):
    coder, rng = Encoder(vocabulary), random.Random(3)
    letters = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isalpha()
               and not unicodedata.normalize("NFC", unicodedata.normalize("NFC", char).lower()).isalpha()]
    texts = [f"{char}, K{char}.x {char}{char}! KA{char}?" for char in letters] + ["K\u0130\u015e\u0130, \u0130.", "\u0130" * 1100 + "!"]
    texts += ["".join(rng.choice("\u0130i\u0307\u0301aS.,! ") for _ in range(40)) for _ in range(300)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain(coder, text), text.encode("unicode_escape")


def test_documents_with_nulls_repeats_and_extra_columns(spark, vocabulary):
    rows = [Row(doc_id=1, text="Hello there", token_ids="clash"), Row(doc_id=1, text="Hello there", token_ids=None),
            Row(doc_id=None, text=None, token_ids="x"), Row(doc_id=3, text="", token_ids="x")]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"), vocabulary).collect()
    coder = Encoder(vocabulary)
    assert sorted((r.doc_id or 0, len(r.token_ids), r.decoded) for r in found) == sorted(
        (r.doc_id or 0, len(plain(coder, r.text or "")),
         coder.tokenizer.decode(plain(coder, r.text or ""), skip_special_tokens=False)) for r in rows)
