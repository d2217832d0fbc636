"""Turn a folder of raw documents into a training mix, one stage after the other.

Each stage takes (spark, docs, folder) and returns the documents that go on, with all their
columns; the last one adds how often the mix takes each. ``run`` writes every stage's
result to the shared scratch folder, so a lost executor costs no more than one stage, and
deletes it once the next one is written.

Documents have doc_id, text and source; further columns are passed on. Null and empty texts
aren't toxic, copies or contaminated, hold no personal data and take no place in the mix.
Repeated rows count as copies of each other. Every stage makes an empty table of an empty one.

    python corpus_pipeline.py --input FOLDER --output MIX.parquet
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclens.jobs import cli
from doclens.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from doclens.llm.queries import read_table
from doclens.session import broadcast_if_small, cut_lineage, discard_scratch, scratch_path


#: Documents of each label that it takes to reject any.
FEWEST_LABELLED = 10


def _without(docs: DataFrame, dropped: DataFrame, columns: dict) -> DataFrame:
    """Rows of docs whose values of ``columns`` (name in dropped: expression over docs) aren't in dropped."""
    dropped = cut_lineage(dropped.select(*[F.col(c).alias(f"_dropped_{c}") for c in columns]).distinct())
    same = [value.eqNullSafe(F.col(f"_dropped_{c}")) for c, value in columns.items()]
    return docs.join(broadcast_if_small(dropped, dropped.count() * 64), same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't scored as toxic; the model learns from the folder's labels.

    With fewer than ``FEWEST_LABELLED`` documents of either label there is no telling, and all stay.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    if model.fitted_on < FEWEST_LABELLED:
        return docs
    return docs.filter(toxicity.toxicity(spark, F.col("text"), model) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the lowest doc_id; repeated rows count as copies."""
    found = near_duplicates.near_duplicates(docs)
    rest = _without(docs, found.filter("NOT kept"), {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")})
    repeated = found.filter("kept AND n_shingles > 0").groupBy("doc_id", "text_key").count().filter("count > 1")
    if repeated.isEmpty():
        return rest
    keys = {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")}
    once = _without(rest, repeated, keys)
    again = rest.join(repeated.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")),
                      F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark items."""
    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    found = decontamination.find_contamination(keyed, read_table(spark, folder, "benchmark"), keep=("text_key",))
    return _without(docs, found.filter("n_hit > 0"), {"text_key": F.xxhash64("text")})


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind, and n_chars set anew where it was."""
    pairs = docs.select(F.struct(*docs.columns).alias("doc"), personal_data.redact_personal_data(F.col("text")).alias("redacted"))
    new = {"text": F.col("redacted")}
    if "n_chars" in docs.columns:
        length = F.char_length("redacted").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("redacted") != F.col("doc.text"), length).otherwise(F.col("doc.n_chars"))
    return pairs.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix of sources takes, with their number of copies."""
    return mixing.take_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs, last = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            discard_scratch(spark, last)
        last = path
    return docs


def main(argv: list[str] | None = None) -> int:
    p = cli.parser(__doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="folder with documents, labels and benchmark (Parquet)")
    p.add_argument("--output", required=True, help="where to write the mix (Parquet)")
    args = p.parse_args(argv)
    run(cli.session(args, "corpus_pipeline"), args.input).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
