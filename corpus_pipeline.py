"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.llm.exact_dedup import exact_groups
from cohortstats.llm.jobs import piece_audit
from cohortstats.llm.language import held_out, identify, learn_profiles
from cohortstats.llm.mixing import mixed_documents
from cohortstats.llm.packing import pack
from cohortstats.llm.simhash import near_groups
from cohortstats.llm.stored import keep_last, stored, tables_made
from cohortstats.llm.tokens import tokenizer_path
from cohortstats.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; name the language where none is given, ``und`` where there was none to learn from."""
    profiles = learn_profiles(docs, ~held_out(4, 2))
    # Further columns travel in one struct, so that their names meet none of the prediction's own.
    rows = docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("given"))
    found = identify(rows.where(F.col("text").rlike(r"\p{L}")), profiles)
    new = {"text": F.col("text"), "lang": F.coalesce(F.col("given")["lang"], F.col("lang_pred"))}
    return found.select(*(new.get(c, F.col("given")[c]).alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of equal documents, and one of rows that repeat its id and text.

    Rows without a ``doc_id`` stay, and so do all texts of an id that one group keeps.
    """
    groups = exact_groups(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    apart = stored(groups.where(~F.col("kept") | (F.col("rows") > 1)), "exact-copies")
    single = docs.join(apart.select("doc_id"), "doc_id", "left_anti")
    repeated = apart.where(F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Rows without a ``doc_id`` stay, and so do all texts of an id that comes first in one group.
    """
    first = near_groups(docs).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"))
    return docs.join(stored(first.where(~F.col("first")).select("doc_id"), "near-copies"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; a document can come twice, or in parts."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return piece_audit(pack(docs, tokenizer_path()))


STAGES = [
    ("languages", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder.

    As soon as a stage's result is stored, all tables made before it are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    with tables_made() as made:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            keep_last(spark, made)
    return docs
