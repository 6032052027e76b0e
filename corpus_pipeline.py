"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT``.

Each stage processes the full output of the previous one. All but the last preserve their input
columns, including any extra ones, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, struct

from cartlift.llm.corpus import read_table
from cartlift.llm.jaccard_join import drop_near_duplicates
from cartlift.llm.jobs import SOURCE_WEIGHTS, get_pseudonym_key
from cartlift.llm.language_id import fit_language_identifier, identify_languages
from cartlift.llm.mixing import apply_mix, plan_mix
from cartlift.llm.packing import split_into_pieces, pack_pieces
from cartlift.llm.pseudonyms import pseudonymize
from cartlift.session import get_session
from cartlift.sources.storage import TableStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop any document it rejects.

    Texts that are null or have no letters are dropped. A null ``lang`` is set to the prediction.
    """
    predictions_df = identify_languages(
        _nest_document(docs), fit_language_identifier(docs)
    )
    document = col("document").withField("lang", coalesce("document.lang", "lang_pred"))
    return (
        predictions_df.filter(~col("rejected"))
        .select(document.alias("kept"))
        .select("kept.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    Duplicate rows are kept once. Documents with no words or no ID match nothing and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with same-length pseudonyms, so ``n_chars`` stays valid. No rows are dropped."""
    pseudonymized_df = pseudonymize(_nest_document(docs), get_pseudonym_key(spark))
    document = col("document").withField("text", col("text"))
    return pseudonymized_df.select(document.alias("changed")).select("changed.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Upsampled copies keep their ``doc_id``. Documents without words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its ``ids`` and position in a 2048-token sequence.

    Duplicate rows are packed separately, and a null or empty text yields a single EOS token.
    """
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on ``documents`` in ``sf_dir``, writing each result under the stage's name.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_store = TableStore.for_output(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_store.write_parquet(name, stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``document`` struct to avoid column name collisions."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data_dir, arguments.output_dir)
