"""Encode texts with a byte-pair vocabulary and decode them again, exactly as the tokenizers library does.

The vocabularies served here drop white space, so a text is the sequence of its
words and each distinct word is encoded once per process.  A word too long for
that (a text without white space, a base64 block) is cut into leaves that are
encoded side by side and joined as a tree: at each join a window around the cut
is encoded again, and grows until it shares a token with either side.  A token
sequence is the byte-pair encoding of its text exactly if each pair of
neighbours is, and after such a join every pair comes from a real encoding, so
the result equals encoding the whole word at once.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewise.llm.support import slices, table

WORD_VOCABULARY = "word_bpe_49k.json"
LEAF_CHARS = 1024
FIRST_WINDOW = 32
KNOWN_PIECES = 1_000_000
WORDS_AT_ONCE = 1000
TEXTS_AT_ONCE = 2048
WORD_END = "</w>"
MARKS = ".,!?;:%*#&$|"
SPLIT_LETTER = "\u0130"  # The only letter that lower-casing turns into a letter and a mark.


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; by default the word vocabulary in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts word by word; ids are kept as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self.pieces: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        apart = [self._plain([text])[0].ids for text in ("a", "b")]
        composed, decomposed = self._plain(["\u00e9", "e\u0301"])
        if self._plain([" a \n b "])[0].ids != apart[0] + apart[1] or composed.ids != decomposed.ids:
            raise ValueError("the vocabulary must drop white space and compose accents (NFC)")

    def _plain(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch(texts, add_special_tokens=False)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        words = pc.ascii_split_whitespace(pc.fill_null(pa.array(texts, pa.string()), ""))
        coded = words.flatten().dictionary_encode()
        found = self._word_ids(coded.dictionary).take(coded.indices)
        ends = found.offsets.to_numpy()[words.offsets.to_numpy()] * 4
        ids = memoryview(found.values.to_numpy()).cast("B")
        return [bytes(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of distinct words.

        Marks after a run of letters are always apart from it.  So both are
        looked up on their own, which leaves far fewer pieces to encode.  A
        letter that composing or lower-casing turns into a letter and a mark
        would draw the marks behind it to itself, so words with one stay whole.
        """
        runs = pc.utf8_rtrim(words, MARKS)
        lettered = pc.and_(pc.utf8_is_alpha(runs), pc.utf8_is_alpha(pc.utf8_normalize(runs, "NFC")))
        lettered = pc.and_not(lettered, pc.match_substring(runs, SPLIT_LETTER))
        words = pc.if_else(lettered, pc.ascii_lower(words), words)
        cuts = np.zeros(2 * len(words) + 1, np.int32)
        np.cumsum(pc.binary_length(words), out=cuts[2::2])
        cuts[1::2] = cuts[:-1:2] + pc.binary_length(pc.if_else(lettered, runs, words)).to_numpy()
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), words.buffers()[2]).dictionary_encode()
        names = pieces.dictionary.to_pylist()
        if len(self.pieces) > KNOWN_PIECES:
            self.pieces.clear()
        ids = list(map(self.pieces.get, names))
        new = [k for k, found in enumerate(ids) if found is None]
        self._learn([names[k] for k in new])
        for k in new:
            ids[k] = self.pieces[names[k]]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        known = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        both = known.take(pieces.indices)
        return pa.ListArray.from_arrays(both.offsets.take(pa.array(np.arange(0, len(cuts), 2))), both.values)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, runs of letters many at once."""
        letters = [piece for piece in pieces if piece.isalpha() and SPLIT_LETTER not in piece and len(piece) <= self.leaf_chars]
        for start in range(0, len(letters), WORDS_AT_ONCE):
            self._learn_letters(letters[start:start + WORDS_AT_ONCE])
        others = [piece for piece in pieces if piece not in self.pieces]
        short = [piece for piece in others if len(piece) <= self.leaf_chars]
        self.pieces.update(zip(short, self._ids(short), strict=True))
        self.pieces.update((piece, self.encode_unsplit(piece).tobytes()) for piece in others if len(piece) > self.leaf_chars)

    def _learn_letters(self, runs: list[str]) -> None:
        """Encode runs of letters as one text; each ends with the only token that ends a word."""
        ids = self._ids([" ".join(runs)])[0]
        ends = (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) * 4 + 4).tolist()
        if len(ends) == len(runs):
            self.pieces.update((run, ids[a:b]) for run, a, b in zip(runs, [0, *ends], ends, strict=False))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids],
                                           skip_special_tokens=False)

    def encode_unsplit(self, text: str) -> np.ndarray:
        """Ids of one long word: leaves encoded side by side, then joined in pairs.

        Accents are composed first, since a cut could part a letter from its accent.
        """
        text = unicodedata.normalize("NFC", text)
        cuts = [*range(0, max(1, len(text) - self.leaf_chars // 2), self.leaf_chars), len(text)]
        parts = [self._tokens(found, start) for found, start in
                 zip(self._plain([text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]), cuts, strict=False)]
        while len(parts) > 1:
            joined = [self._join(text, parts[k], parts[k + 1]) for k in range(0, len(parts) - 1, 2)]
            parts = joined + parts[len(joined) * 2:]
        return np.array([token[0] for token in parts[0]], "<u4")

    @staticmethod
    def _tokens(found, start: int) -> list[tuple[int, int, int]]:
        """Tokens as (id, first character, end)."""
        return [(i, a + start, b + start) for i, (a, b) in zip(found.ids, found.offsets, strict=True)]

    def _join(self, text: str, left: list, right: list) -> list:
        """Two neighbouring encodings as one, by encoding a growing window around their border."""
        if not left or not right:
            return left + right
        border, reach = right[0][1], FIRST_WINDOW
        while True:
            i, r = len(left) - 1, 0
            while i > 0 and (border - left[i][1] < reach or left[i - 1][2] > left[i][1]):
                i -= 1
            while r < len(right) - 1 and (right[r][2] - border < reach or right[r + 1][1] < right[r][2]):
                r += 1
            start, end = left[i][1], right[r][2]
            window = self._tokens(self._plain([text[start:end]])[0], start)
            first = 0 if i == 0 else _shared(window, left[i:], range(len(window)))
            last = len(window) if r == len(right) - 1 else _shared(window, right[:r + 1], range(len(window) - 1, -1, -1))
            if first is not None and last is not None and first < last:
                keep = i if i == 0 else i + left[i:].index(window[first])
                rest = [] if last == len(window) else right[right.index(window[last]):]
                return left[:keep] + window[first:last] + rest
            reach *= 2


def _shared(window: list, other: list, order: range) -> int | None:
    """Place in the window of the first token, in the given order, that the other side has too.

    A token counts only if it starts a character; bytes of one character can
    be several tokens with the same span.
    """
    found = set(other)
    return next((k for k in order if window[k] in found and (k == 0 or window[k - 1][2] <= window[k][1])), None)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per worker process, so tasks share the words it has seen."""
    return Encoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the token ids of ``text`` and the text that they decode to, for every row.

    A null text counts as empty: no ids, an empty decoded text.  Repeated rows
    give repeated results; columns beside ``doc_id`` and ``text`` are ignored.
    """
    names = ["doc_id", "token_ids", "decoded"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for doc_ids, texts in slices(batches, TEXTS_AT_ONCE):
            found = coder.encode(texts)
            ends = np.cumsum([0] + [len(x) // 4 for x in found]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), ids,
                                              pa.array(coder.decode(found), pa.string())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, decoded string")


def token_digests_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of its decoded text, to compare two tokenizations."""
    encoded = encode_documents(table(spark, base, "documents"), read_vocabulary())
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
