"""Choose which URLs to keep: explicit host and path rules, then a character language model.

URLs that a rule decides teach two character models, one of accepted and one of
rejected URLs.  Both are variable-order Markov models: the probability of a
character after up to ``ORDER`` earlier ones is smoothed with the probability
after one fewer, down to a uniform one.  A URL that no rule decides is judged by
the log-likelihood ratio of the two models per character, against a threshold
calibrated on rule-decided URLs that the models did not learn from.

Every run of characters has its own count, so the model grows with the crawl.
It is a table, joined to the distinct runs of ``ORDER`` + 1 characters in the
URLs; each of these gets one log-likelihood ratio, and an URL their mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.support import ASCII_UPPER, stored, table

ORDER = 3
SMOOTHING = 2.0
ALPHABET = 128.0
CRAWL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ASCII_UPPER, ASCII_UPPER.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty where there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def url_text(url: Column) -> Column:
    """What the models read: host and all that follows it; the whole URL if it has no ``://``, empty for null."""
    host = url_host(url)
    rest = F.substring(_after_scheme(url), F.length(host) + 1, F.length(url))
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.concat(host, rest)), url, F.lit(""))


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and the start of the path."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        rule_host, _, rule_path = rule.partition("/")
        same_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(same_host & path.startswith("/" + rule_path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(text: Column) -> Column:
    """Each character and the closing end mark, behind the ORDER characters or start marks before it."""
    marked = F.concat(F.lit("\u0002" * ORDER), text, F.lit("\u0003"))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - ORDER), lambda at: F.substring(marked, at, ORDER + 1))


def _parts(gram: Column) -> Column:
    """The last character after 0..ORDER earlier ones, then those contexts alone, numbered by ``place``."""
    return F.array(*(F.struct(F.lit(size + kind * (ORDER + 1)).alias("place"),
                              F.substring(gram, ORDER + 1 - size, size + 1 - kind).alias("part"))
                     for kind in (0, 1) for size in range(ORDER + 1)))


def fit_url_model(labelled: DataFrame) -> DataFrame:
    """How often each ``part`` of a ``place`` occurs in the ``text`` rows labelled ``allow`` and ``block``."""
    grams = (labelled.select("verdict", F.explode(_grams(F.col("text"))).alias("gram")).groupBy("gram")
             .agg(F.count_if(F.col("verdict") == "allow").alias("allowed"),
                  F.count_if(F.col("verdict") == "block").alias("blocked")))
    return (grams.select("allowed", "blocked", F.inline(_parts(F.col("gram")))).groupBy("place", "part")
            .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))


def log_ratios(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Log-likelihood of each distinct ``text`` as accepted less that as rejected, per character, as ``score``.

    A class without rows in the model has a uniform distribution.
    """
    def probability(verdict: str) -> Column:
        """Smoothed over longer and longer contexts; counts of grams come first, then those of contexts."""
        def count(place: int) -> Column:
            return F.coalesce(F.col("seen")[place][verdict], F.lit(0))
        return reduce(lambda shorter, size: (count(size) + SMOOTHING * shorter) / (count(size + ORDER + 1) + SMOOTHING),
                      range(ORDER + 1), F.lit(1.0 / ALPHABET))

    grams = texts.select("text").distinct().select("text", F.explode(_grams(F.col("text"))).alias("gram"))
    parts = grams.select("gram").distinct().select("gram", F.inline(_parts(F.col("gram"))))
    seen = parts.join(model, ["place", "part"], "left").groupBy("gram").agg(
        F.array_sort(F.collect_list(F.struct("place", "allowed", "blocked"))).alias("seen"))
    ratios = stored(seen.select("gram", F.ln(probability("allowed") / probability("blocked")).alias("ratio")), "url-grams")
    # Sorted, so that rounding does not depend on the order of rows.
    found = grams.join(ratios, "gram").groupBy("text").agg(F.array_sort(F.collect_list("ratio")).alias("ratios"))
    return found.select("text", (F.aggregate("ratios", F.lit(0.0), lambda a, b: a + b) / F.size("ratios")).alias("score"))


def judge_urls(pages: DataFrame, rules=CRAWL_RULES) -> DataFrame:
    """Host, path, rule, verdict (``allow`` or ``block``) and model score of every row with a ``url``.

    Other columns stay.  A null or malformed URL has an empty host and path and
    goes to the model, which reads whole URLs, with query and fragment.  Without rule-decided URLs of both kinds there is nothing
    to compare, and the model allows.  ``score`` is null where a rule decides.
    """
    verdict_of = F.create_map(*(F.lit(x) for rule in rules for x in rule))
    judged = pages.drop("host", "path", "rule", "verdict", "score", "url_text").select(
        "*", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("url_text", url_text(F.col("url")))
    open_case = F.col("rule").isNull()
    known = judged.where(~open_case).select(F.col("url_text").alias("text"), verdict_of[F.col("rule")].alias("verdict"))
    held_out = F.crc32(F.col("text").cast("binary")) % 5 == 0
    model = stored(fit_url_model(known.where(~held_out)), "url-model")

    tested = known.where(held_out)
    scores = stored(log_ratios(tested.select("text").union(judged.where(open_case).select("url_text")), model), "url-scores")
    means = tested.join(scores, "text").agg(
        F.avg(F.when(F.col("verdict") == "allow", F.col("score"))).alias("allowed"),
        F.avg(F.when(F.col("verdict") == "block", F.col("score"))).alias("blocked"))
    threshold = means.select(((F.col("allowed") + F.col("blocked")) / 2).alias("threshold")).scalar()

    scores = scores.select(F.col("text").alias("url_text"), F.col("score"))
    scored = judged.where(open_case).join(scores, "url_text", "left").select(*judged.columns, "score")
    return (scored.union(judged.where(~open_case).withColumn("score", F.lit(None).cast("double")))
            .withColumn("verdict", F.when(~open_case, verdict_of[F.col("rule")])
                        .when(F.col("score") < threshold, "block").otherwise("allow"))
            .drop("url_text"))


def url_verdicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Verdict per crawled page."""
    return judge_urls(table(spark, base, "pages").select("page_id", "url"))
