"""From raw documents to a training mix.

Toxic documents go first; then exact copies, near duplicates and documents that quote the benchmark;
what is left is mixed by source.  Each stage reads what the stage before kept, from a table in the
shared folder, so a restart or a lost executor never repeats an earlier stage.

Defined results: documents with a NULL or empty text are neither toxic nor near duplicates, and one of
them stays; extra columns pass through every stage but the last; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron.llm.decontamination import contamination
from padron.llm.exact_duplicates import exact_duplicates
from padron.llm.mixing import mix_sources
from padron.llm.near_duplicates import near_duplicates
from padron.llm.toxicity import fit_toxicity, held_out, without_toxic
from padron.session import run_folder, written


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the doc_ids in ``dropped``, which are stored first so that their size is known."""
    ids = written(dropped.select("doc_id"), f"{run_folder(docs.sparkSession, name)}/dropped")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return without_toxic(docs, fit_toxicity(docs, labels.where(~held_out())))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest doc_id."""
    return _without(docs, exact_duplicates(docs).where("not kept"), "copies")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree by 80 % or more."""
    return _without(docs, near_duplicates(docs, percent=80).where("not kept"), "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth quotes the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"), "contaminated")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words of each remaining document the training mix takes."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``tables_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = written(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
