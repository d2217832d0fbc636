"""The corpus pipeline on small made-up documents: every stage, odd rows included."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from doclens.session import checkpoint_root

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, redacted string"


def made_up_folder(spark, folder, documents, labels, items=()):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id string, text string")):
        spark.createDataFrame(list(rows), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def document(i, text):
    return (i, text, "en", "web", len(text or ""), "own column")


def test_stages(spark, tmp_dir):
    # Made-up texts; "gronk" stands for an insult.
    draw = random.Random(6)
    words = [a + b + c for a in ("ba", "lo", "mi", "su") for b in ("ren", "tal", "vik") for c in ("a", "os", "um")]

    def text(n=40, extra=()):
        return " ".join([*draw.choices(words, k=n), *extra])

    secret = 'password = "talvikos12"'
    plain = [document(i, text(40, [secret] * (i % 6 == 0))) for i in range(60)]
    toxic = [document(100 + i, text(10, ["gronk"] * 6)) for i in range(40)]
    item = text(15)
    special = [document(200, item + " " + text()), document(201, text(30, [secret])), document(202, None), document(203, ""),
               document(300, plain[0][1]), document(301, plain[1][1] + " barena")]
    docs = plain + toxic + special + [plain[5]]
    labels = [(i, 1, int(i >= 100)) for i, *_ in plain[:50] + toxic[:30]]
    folder = made_up_folder(spark, tmp_dir, docs, labels, [("q1", item)])
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, folder).checkpoint()
        if name != "mix":
            assert table.columns == DOCUMENTS.replace(",", "").split()[::2]
        kept[name] = sorted(r.doc_id for r in table.collect())
    assert kept["toxicity"] == sorted([*range(60), 5, *range(200, 204), 300, 301])
    assert kept["near_duplicates"] == sorted([*range(60), *range(200, 204)])
    assert kept["decontamination"] == kept["personal_data"] == sorted([*range(60), 201, 202, 203])
    rows = {r.doc_id: r for r in table.collect()}
    assert 202 not in rows and all(r.redacted == "own column" for r in rows.values())
    assert not any("talvikos12" in r.text for r in rows.values())


def test_run_leaves_one_folder(spark, tmp_dir):
    docs = [document(i, f"one text number {i} and some more words") for i in range(20)]
    folder = made_up_folder(spark, tmp_dir, docs, [(0, 1, 1), (1, 1, 0)])
    before = set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    # Two labels are too few to reject anything.
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 0
    made = set(os.listdir(checkpoint_root(spark).removeprefix("file:"))) - before
    assert len([name for name in made if name.startswith("corpus-")]) == 1


def test_empty_tables(spark, tmp_dir):
    folder = made_up_folder(spark, tmp_dir, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
