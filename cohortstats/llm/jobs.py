"""Complete jobs over the ``documents`` and ``embeddings`` tables of a folder.

Each job reads its table, applies one operator to all of it and returns the
columns that a data team audits: keys, counts and checksums of the operator's
output instead of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstats.llm.cover_tree import highest_products
from cohortstats.llm.exact_dedup import exact_groups
from cohortstats.llm.language import held_out, identify, learn_profiles
from cohortstats.llm.licenses import scan_licenses
from cohortstats.llm.mixing import mix_totals
from cohortstats.llm.neighbours import nearest
from cohortstats.llm.packing import pack
from cohortstats.llm.quality import CUT, learn_ranking, score_quality
from cohortstats.llm.simhash import near_groups
from cohortstats.llm.stored import stored
from cohortstats.llm.token_files import read_token_files, write_token_files
from cohortstats.llm.tokens import ID_BYTES, tokenizer_path
from cohortstats.llm.toxicity import KINDS, learn_chain, predict_toxicity
from cohortstats.llm.vectors import of_one_length
from cohortstats.llm.whitening import fit_whitening, identity_error, whiten
from cohortstats.session import new_run_dir
from cohortstats.sources.tables import read_table


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return near_groups(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether its row stays."""
    return exact_groups(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return piece_audit(pack(read_table(spark, folder, "documents"), tokenizer_path()))


def piece_audit(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_totals(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    apart = held_out(4, 2)
    profiles = learn_profiles(docs, ~apart)
    return identify(docs.select("doc_id", apart.alias("held_out"), "text"), profiles).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth one, to watch the quality of the graph."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one, in steps of 1/1024."""
    return highest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, steps=1024)


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """A row for each of ``vectors`` (``vec_id``, ``vector`` of whole numbers) and whitened component.

    ``deviation`` is the squared distance from the mean times the squared number of
    rows ``n``, which is a whole number and so the same on every cluster.
    ``explained`` is the component's share of the variance, and ``identity_error`` how
    far the covariance of all whitened vectors is from the identity.
    """
    rows = stored(of_one_length(vectors, "vector"), "vectors")
    learned = fit_whitening(rows, components)
    if not len(learned.values):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums = F.lit(learned.count).cast("long"), F.lit([int(s) for s in learned.sums]).cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: (n * x - s) * (n * x - s))
    whole = stored(whiten(rows.withColumn("deviation", F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b)), learned), "whitened")
    error, share = identity_error(whole, learned), F.lit([float(v / learned.total) for v in learned.values])
    each = whole.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened", F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labelled ones."""
    docs, apart = read_table(spark, folder, "documents").select("doc_id", "text"), held_out(5, 0)
    labels = read_table(spark, folder, "labels").where(~apart).select("doc_id", (F.col("quality") == 1).alias("good"))
    ranking = learn_ranking(docs, labels)
    scored = score_quality(docs.select("doc_id", apart.alias("held_out"), "text"), ranking)
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic, and of each kind of toxicity that the labelled documents show."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = learn_chain(docs, read_table(spark, folder, "labels").select("doc_id", "toxic"), ["toxic"], kinds=KINDS)
    found = predict_toxicity(docs, chain)
    return found.select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"), *(F.col(c).alias(f"{c}_chance") for c in chain.categories))
