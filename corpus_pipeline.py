"""Build training shards from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output. Outputs are written to shared storage and read back, so losing an
executor never recomputes an earlier stage. All stages process the full text, pass through extra columns regardless
of their names, and return an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py CORPUS SHARDS --work-dir WORK
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tallyboard import filesystem
from tallyboard.llm import jobs
from tallyboard.llm.decontamination import drop_contaminated
from tallyboard.llm.language import filter_by_language
from tallyboard.llm.mixing import assign_cyclic_weights, mix_sources
from tallyboard.llm.sharding import assign_shards, write_shards
from tallyboard.llm.simhash import drop_near_duplicates
from tallyboard.llm.trigrams import fit_trigram_model
from tallyboard.operators.rows import union_by_name
from tallyboard.scratch import new_folder, short_lived_tables
from tallyboard.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus languages, and correct their ``lang``.

    Candidate languages are the distinct values of ``lang``. Documents with null or empty text are dropped; a null
    ``lang`` is filled in.
    """
    return filter_by_language(docs, fit_trigram_model(docs), host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Exact duplicate rows are reduced to one. Null ids sort last.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark in ``sf_dir``. Documents with no words are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    A null source is treated as its own source, and duplicate rows count as separate documents.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS), jobs.MIXTURE_CONFIG
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row of the mixture; each copy of a document is assigned separately."""
    return assign_shards(docs, jobs.NUM_SHARDS, jobs.SEED)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return a fingerprint of the stage settings and each input file's path, size and modification time."""
    tables = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    files = union_by_name(
        df.select(
            *(
                df.metadataColumn("_metadata")[name].alias(name)
                for name in metadata_fields
            )
        )
        for df in tables
    )
    settings = (
        jobs.SHINGLE_WORDS,
        jobs.MAX_BIT_DISTANCE,
        jobs.SOURCE_WEIGHTS,
        jobs.MIXTURE_CONFIG,
        jobs.NUM_SHARDS,
        jobs.SEED,
    )
    (digest,) = (
        files.distinct()
        .agg(F.hex(bit_xor(xxhash64(lit(repr(settings)), *metadata_fields))))
        .first()
    )
    return f"input-{digest or 'empty'}"


def _get_staging_dir(spark: SparkSession, sf_dir: str, work_dir: str | None) -> str:
    if work_dir:
        return filesystem.join(work_dir, _input_fingerprint(spark, sf_dir))
    staging_dir = new_folder(spark, "corpus")
    filesystem.make_folder(spark, staging_dir)
    filesystem.remove_at_exit(spark, staging_dir)
    return staging_dir


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Stage outputs are deleted when the application exits, unless a shared ``work_dir`` is given. In that case, a later
    run with the same files and settings resumes after the last completed stage.
    """
    staging_dir = _get_staging_dir(spark, sf_dir, work_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = filesystem.join(staging_dir, f"{stage_number}-{name}")
        with short_lived_tables(spark):
            filesystem.publish_folder(
                spark,
                path,
                lambda temp_path: stage(spark, docs, sf_dir).write.parquet(temp_path),
            )
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps each stage's result, so that a run can resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if filesystem.exists(spark, args.shards):
        parser.error(f"{args.shards} already exists")
    write_shards(run(spark, args.corpus, args.work_dir), args.shards)


if __name__ == "__main__":
    main()
