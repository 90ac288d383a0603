"""Clean texts line by line, then reject those that lose too much.

Every line is held against three rules: punctuation (words that end in runs of
marks, or a stray fragment without an end), navigation (items between
separators) and boilerplate (licence, cookie and sign-up phrases).  Lines that
fail go; a text that loses more than ``MAX_LOST`` of its words goes as a whole.
Texts that are very short or mostly repeat themselves are rejected beforehand.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from platewise.llm.support import table, with_columns

MIN_WORDS = 50
MAX_REPEATED = 0.5
MAX_LOST = 0.5
MAX_NOISY_WORDS = 0.3
MIN_FRAGMENT_WORDS = 4
WORDS_PER_PHRASE = 40

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(".!?…:;\"'”’»)。！？")
SEPARATORS = frozenset(["|", ">", ">>", "»", "«", "•", "·", "/", "::", "→"])
NOISY_END = re.compile(r"(?:[#*$%&|<>~^=_+]|[!?]{2}|[^\w\s.]{3})(?!\S)")
BOILERPLATE = re.compile(  # for folded text: a search that ignores case tries every phrase at every letter
    r"all rights reserved|licen[sc]ed under|released under the|©|\(c\) \d{4}|copyright"
    r"|privacy policy|terms of (?:use|service)|cookies? (?:policy|settings)|we use cookies|accept (?:all )?cookies"
    r"|sign up|log ?in|subscribe|newsletter|click here|read more|share (?:this|on)|follow us"
    r"|enable javascript|page not found|lorem ipsum")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, lost_words long, clean_text string, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, inside = Counter(windows), bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            inside[at:at + 3] = b"\1\1\1"
    return sum(inside)


def folded(text: str) -> str:
    """Lower case, with the letters that equal an i or s when case is ignored written as these."""
    return text.replace("İ", "i").replace("ı", "i").replace("ſ", "s").lower()


def line_fails(line: str) -> bool:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; empty lines never do."""
    words = line.split()
    if not words:
        return False
    if len(words) < MIN_FRAGMENT_WORDS and not line.rstrip().endswith(SENTENCE_ENDS):
        return True
    if len(NOISY_END.findall(line)) > MAX_NOISY_WORDS * len(words):
        return True
    if 5 * sum(map(SEPARATORS.__contains__, words)) >= len(words):
        return True
    phrases = len(BOILERPLATE.findall(folded(line)))
    return phrases > 0 and phrases * WORDS_PER_PHRASE >= len(words)


def measure(text: str | None) -> tuple:
    """The values of MEASURES for one text; a null text has no words and fails."""
    text = text or ""
    words, lines = text.encode().split(), text.split("\n")
    filled = [line for line in lines if line.strip(WHITE_SPACE)]
    repeated = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    left = [line for line in lines if not line_fails(line)]
    clean = "\n".join(left)
    lost = len(words) - len(clean.encode().split())
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(filled) - len(set(filled)), repeated, base_failed, lost, clean,
            not base_failed and lost <= MAX_LOST * len(words))


def apply_line_rules(docs: DataFrame) -> DataFrame:
    """Add MEASURES to rows with a ``text``: word and line statistics, the cleaned text and whether to keep it.

    Works on any other columns too; one that bears a measure's name is replaced.
    """
    return with_columns(docs, ["text"], MEASURES, lambda: lambda texts: list(zip(*map(measure, texts), strict=True)))


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows that pass, as they came: whole texts and the same columns."""
    names = [name.split()[0] for name in MEASURES.split(", ")]
    marked = docs.select(docs["text"].alias("text"), *(docs[c].alias(f"in_{c}") for c in docs.columns))
    return apply_line_rules(marked).where("kept").drop("text", *names).toDF(*docs.columns)


def line_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Statistics and verdict per document."""
    return apply_line_rules(table(spark, base, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_words")
