"""Build packed training sequences from raw documents: language ID, near-deduplication, decontamination, packing.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes the session, the output of the previous stage, and the corpus directory.
All stages accept an empty DataFrame, and all but the last preserve extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stockwright.llm.decontamination import remove_contaminated
from stockwright.llm.jobs import (
    MAX_BIT_DISTANCE,
    SEQUENCE_LENGTH,
    SHINGLE_WORDS,
    document_pieces,
    read_table,
)
from stockwright.llm.language_id import filter_identified_docs, train_language_filters
from stockwright.llm.packing import pack_pieces
from stockwright.llm.simhash import drop_near_duplicates
from stockwright.session import build_session
from stockwright.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the languages found in the corpus's `lang` column.

    Texts that are null, empty or contain no letters are dropped. Classification uses only the full text, so
    a null or wrong label or a null id does not drop a row, and duplicate rows are kept or dropped together.
    """
    return filter_identified_docs(docs, train_language_filters(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on the full text, keeping the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all null and blank texts. Ties are broken by the row values.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item anywhere in their text.

    Null and empty texts are kept, ids are ignored, and duplicate rows are kept or dropped together.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token `ids` and position, as input for `packing.assemble_sequences`.

    A null or empty text becomes a single end token, and a long text is split into pieces. Duplicate rows and
    rows with a null id are packed like any other. Pieces of equal length are ordered by hash.
    """
    packed_df = pack_pieces(document_pieces(docs), SEQUENCE_LENGTH)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
