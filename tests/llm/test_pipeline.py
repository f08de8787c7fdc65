"""All stages of the cleaning pipeline, one after the other, on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _found string, print string"


def prose(seed: int, n: int, alphabet: str) -> str:
    draw = random.Random(seed)
    names = ["".join(random.Random(k).choices(alphabet, k=5)) for k in range(300)]
    return " ".join(draw.choices(names, k=n))


def test_every_stage_does_its_work(spark, tmp_path):
    texts = {k: prose(k, 80, "abcdefg" if k % 2 else "nopqrst") for k in range(40)}
    leak = prose(900, 30, "abcdefg")
    texts |= {50: texts[3], 51: f"{texts[5]} {leak} {texts[7]}", 52: f"{prose(952, 60, 'abcdefg')} write to q.f@mail.example", 53: None, 54: "", 55: "12 !!", 56: prose(56, 20_000, "abcdefg")}
    rows = [(k, t, "ab" if k % 2 else "no", None, None if t is None else len(t), "x", "y") for k, t in texts.items()]
    spark.createDataFrame([*rows, rows[0]], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, str(tmp_path)), "stage")
        left[name] = sorted(r["doc_id"] for r in docs.select("doc_id").collect())
        assert name == "pieces" or docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        if name == "personal data":
            assert "@" not in docs.where("doc_id = 52").first()["text"] and docs.where("n_chars != length(text)").count() == 0
    sound = [*range(40), 51, 52, 56]
    assert left["language"] == sorted([*sound, 0, 50])
    assert left["near duplicates"] == sorted(sound)
    assert left["benchmark leaks"] == left["personal data"] == left["pieces"] == sorted({*sound} - {51})
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(left["pieces"])
