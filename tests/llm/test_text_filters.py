"""Line rules, URL verdicts and quality scores on texts and URLs made up for the tests."""

import math
import random
import re
import string
import sys
from collections import Counter

import pytest
from pyspark.sql import Row

from platewise.llm.line_rules import BOILERPLATE, apply_line_rules, folded, keep_clean, line_fails, measure, repeated_words
from platewise.llm.quality import fit_quality_model, score_quality
from platewise.llm.url_filter import fit_url_model, judge_urls, log_ratios

WORDS = "river town people story winter harvest bridge market rain letter stone garden".split()
PROSE = "\n".join(" ".join(f"{word}{n}" for word in WORDS) + "." for n in range(9))


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(14))]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        assert repeated_words(words) == len(inside)


@pytest.mark.parametrize("line,fails", [
    ("", False), ("The river rose again in the night.", False), ("Home", True), ("Home | News | About us | Contact", True),
    ("Subscribe to our newsletter for more of this.", True), ("what### is$$$ this&&& text***", True),
    ("We use cookies and you can read more in our privacy policy. " + "and so on " * 20 + ".", True),
    ("She did log in to the archive. " + "and so on " * 20 + ".", False)])
def test_single_lines(line, fails):
    assert line_fails(line) == fails


def test_phrases_are_found_in_any_case():
    """The search is for folded text, which holds a letter a to z wherever a search that ignores case finds one."""
    assert not BOILERPLATE.flags & re.IGNORECASE
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    lower = folded(characters)
    assert len(lower) == len(characters)
    for letter in string.ascii_lowercase:
        same = {characters[found.start()] for found in re.finditer(letter, lower)}
        assert same == set(re.findall(letter, characters, re.IGNORECASE))
    for phrase in ("SİGN UP", "ſubscrıbe", "Clic\u212a Here", "(C) ١٩٩٩", "©", "Licenſed Under"):
        assert line_fails(f"The {phrase} is here today.") and not line_fails("The river is here today.")


def test_texts_that_lose_most_lines_are_rejected():
    menu = "\n".join(f"Home {n} | News {n} | About {n} | Contact {n}" for n in range(30))
    assert measure(PROSE)[-1] and measure(PROSE + "\nHome | News")[-2] == PROSE
    assert not measure(PROSE + "\n" + menu)[-1]
    assert not measure(None)[-1] and measure(None)[:5] == (0, 0, 0, 0, 0)


def test_line_rules_keep_rows_and_columns_as_they_came(spark):
    rows = [Row(doc_id=1, text=PROSE, kept="clash"), Row(doc_id=1, text=PROSE, kept=None), Row(doc_id=None, text=None, kept="x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(keep_clean(docs).collect(), key=str) == sorted(rows[:2], key=str)
    assert apply_line_rules(docs.limit(0)).count() == 0


def test_urls_follow_the_longest_rule_then_the_model(spark):
    good = [f"http://a{n}.org/fr/histoire/{n}" for n in range(80)]
    bad = [f"https://b{n}.NET/zzqx/{n}" for n in range(80)]
    odd = [None, "", "no scheme", "http://", "http://www.example.net/en/x?q#f", "http://notexample.net/en/", "x://org?/fr/",
           "http://c.com/histoire/9", "http://c.com/zzqx/9"]
    pages = spark.createDataFrame([(n, url, "clash") for n, url in enumerate(odd + good + bad)],
                                  "page_id long, url string, rule string")
    found = {row.page_id: row for row in judge_urls(pages).collect()}
    assert len(found) == len(odd + good + bad)
    assert all((found[n].host, found[n].path, found[n].rule) == ("", "", None) for n in range(4))
    assert (found[4].rule, found[4].verdict, found[4].path) == ("example.net/en/", "allow", "/en/x")
    assert (found[5].rule, found[5].verdict) == ("net/", "block")
    assert (found[6].host, found[6].path, found[6].rule) == ("org", "", None)
    assert (found[7].verdict, found[8].verdict) == ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0


def test_models_read_queries_and_urls_without_scheme(spark):
    urls = [f"http://a{n}.org/fr/?q=histoire{n}" for n in range(80)] + [f"http://b{n}.net/?q=zzqx{n}#zzqx" for n in range(80)]
    odd = ["http://c.com/?q=histoire9", "http://c.com/?q=zzqx9#zzqx", "a9.org/fr/?q=histoire9", "b9.net/?q=zzqx9#zzqx"]
    pages = spark.createDataFrame(list(enumerate(odd + urls)), "page_id long, url string")
    found = {row.page_id: row.verdict for row in judge_urls(pages).collect()}
    assert [found[n] for n in range(4)] == ["allow", "block"] * 2


def test_url_scores_equal_plain_counts(spark):
    """More different runs of characters than 65,536, each with a count of its own."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_./é"
    learned = [("".join(rng.choices(letters, k=60)), rng.choice(["allow", "block"])) for _ in range(3000)]
    texts = [learned[0][0], "", "abc", "ééé/unseen?", "".join(rng.choices(letters, k=40))]

    def grams(text):
        marked = "\u0002" * 3 + text + "\u0003"
        return [marked[at:at + 4] for at in range(len(marked) - 3)]
    counts = {kind: Counter() for kind in ("allow", "block")}
    for text, kind in learned:
        counts[kind].update(key for gram in grams(text) for n in range(4) for key in (("gram", gram[3 - n:]),
                                                                                     ("context", n, gram[3 - n:3])))
    assert len(counts["allow"] | counts["block"]) > 1 << 16

    def chance(gram, seen):
        p = 1 / 128
        for n in range(4):
            p = (seen["gram", gram[3 - n:]] + 2 * p) / (seen["context", n, gram[3 - n:3]] + 2)
        return p
    model = fit_url_model(spark.createDataFrame(learned, "text string, verdict string"))
    found = {r.text: r.score for r in log_ratios(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()}
    assert found == {text: pytest.approx(sum(math.log(chance(g, counts["allow"]) / chance(g, counts["block"]))
                                             for g in grams(text)) / len(grams(text))) for text in texts}


def test_quality_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(5)
    good, bad = "river town people story winter harvest".split(), "win cash click bonus !!! $$$".split()
    docs = [(n, " ".join(rng.choices(good if n % 2 else bad, k=40)), "clash") for n in range(400)]
    frame = spark.createDataFrame([*docs, (None, None, "x"), (1000, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(300)], "doc_id long, quality int")
    scored = score_quality(frame, fit_quality_model(frame, labels)).collect()
    assert len(scored) == len(docs) + 2 and all(0 <= row.score <= 1 for row in scored)
    held = [row for row in scored if row.doc_id is not None and 300 <= row.doc_id < 400]
    assert all((row.score > 0.5) == (row.doc_id % 2 == 1) for row in held)
    assert score_quality(frame, fit_quality_model(frame, labels.limit(0))).first().score == 0.5
