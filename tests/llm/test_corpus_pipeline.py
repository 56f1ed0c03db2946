"""All stages of the corpus pipeline on texts with planted copies, which the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(words)]


def lines(words: list[str]) -> str:
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, len(words), 10))


def test_copies_and_leaks_go_and_the_rest_is_tokenized(spark, tmp_path):
    clean = {i: lines(prose(i, 120)) for i in range(150)}
    texts = dict(clean)
    item, changed = prose(900, 40), prose(3, 120)
    changed[55] = "changed"
    # Copies on many lines and on one, exact and edited; a test item; and shouting, which is labelled bad.
    texts |= {200: clean[1], 201: clean[2] + "\nOne more line.", 202: lines(changed)}
    one_line = " ".join(prose(901, 120))
    texts |= {210: one_line, 211: one_line, 212: one_line.replace(" ", " extra ", 1)}
    texts[220] = " ".join(prose(902, 60) + item + prose(903, 60))
    bad = {i: "!! ".join(prose(i, 80)).upper() for i in range(300, 450)}
    tables = {"documents": ([(i, t, "en", "made up", len(t)) for i, t in (texts | bad).items()],
                            "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, int(i < 300), 0) for i in [*clean, *bad]], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, " ".join(item))], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*clean, 210}
    assert all(len(r.token_ids) > 100 for r in found.values())
