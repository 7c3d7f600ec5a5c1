"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fuelstats.llm import exact, minhash, packing, quality, queries, substrings
from fuelstats.llm.frames import freeing_shuffles, scratch_folder
from fuelstats.sources.filesystem import join
from fuelstats.sources.tables import write_dataset
from fuelstats.workspace import checkpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality or abusive documents with classifiers trained on ``sf_dir`` labels."""
    classifiers = quality.train_classifiers(docs, queries.quality_labels(spark, sf_dir))
    return quality.filter_by_quality(
        docs, classifiers, *queries.document_site_columns()
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate substrings of 35 words or more and recompute ``n_chars``."""
    return substrings.deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2,048-token sequences."""
    tokenizer_path = queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_pieces(packing.split_into_pieces(docs, tokenizer_path))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    df = queries.documents(spark, sf_dir)
    with freeing_shuffles(spark), scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in STAGES:
            df = write_dataset(stage(spark, df, sf_dir), join(scratch_dir, name))
        return checkpoint(df)
