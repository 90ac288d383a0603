"""The corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    words = ["kitchen", "driver", "order", "street", "evening", "waits", "carries", "the", "a", "to", "warm", "bag"]

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=12)).capitalize() + "." for _ in range(12))
    good = {n: prose() for n in range(120)}
    bad = {n: " ".join(word.upper() + "!!" for word in prose().split()) for n in range(200, 260)}
    texts = good | bad | {300: good[5], 301: good[5].replace(" ", "  ").lower(), 302: None, 303: ""}
    (tmp_path / "t").mkdir()
    spark.createDataFrame([(n, text, "en", "s", len(text or "")) for n, text in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "t" / "documents.parquet"))
    spark.createDataFrame([(n, int(n < 200), 0) for n in [*good, *bad] if n % 4], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "t" / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "t")).collect()
    assert {row.doc_id for row in packed} == set(good)
