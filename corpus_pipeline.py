"""From raw documents to packed training sequences.

Each stage is a function that takes a Spark session, the previous stage's output, and the directory
of the corpus tables. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.language import fit_language_model, with_language
from claimlake.llm.line_dedup import remove_duplicate_lines
from claimlake.llm.quality import fit_quality_model, with_quality
from claimlake.llm.queries import GOOD_QUALITY, read_table, build_sequence_layout
from claimlake.llm.simhash import find_near_duplicates
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import build_session

log = logging.getLogger(__name__)


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the other columns in a struct to avoid name collisions with stage outputs."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unnest_extra_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select(
        [
            F.col("text") if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents it cannot confidently classify.

    Null texts and texts without letters are dropped. If there are no languages to train on, nothing is dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        log.warning("No document has a language to learn from, so all are kept")
        return docs
    return _unnest_extra_columns(
        with_language(_nest_extra_columns(docs), model).filter("accepted"), docs
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents whose nearest labelled neighbours are mostly labelled good.

    Null and empty texts are dropped. If no document is labelled good, nothing is dropped.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not model.labels.any():
        log.warning("No document is labelled good, so all are kept")
        return docs
    return _unnest_extra_columns(
        with_quality(_nest_extra_columns(docs), model).filter(
            F.col("score") >= GOOD_QUALITY
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    Null and already blank texts are kept. ``n_chars`` is recomputed if present.
    """
    deduped_df = remove_duplicate_lines(_nest_extra_columns(docs))
    result_df = _unnest_extra_columns(
        deduped_df.filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")),
        docs,
    )
    return (
        result_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else result_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group. All texts without words form one group."""
    groups_df = find_near_duplicates(
        _nest_extra_columns(docs),
        shingle_words=3,
        max_distance=3,
        carry=["text", "others"],
    )
    return _unnest_extra_columns(groups_df.filter("kept"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a packed sequence. A null text yields only the end-of-text token."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the places of the pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
