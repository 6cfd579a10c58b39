"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the output of the previous stage. All but the last return documents with every
column passed through unchanged, regardless of its name. Texts are never truncated, nulls in
columns that a stage does not read have no effect, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterlight.llm import decontamination, jobs, mixing, near_duplicates, toxicity
from quarterlight.llm.tables import read_table
from quarterlight.sources.workspace import Scratch, materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a weakly supervised classifier flags as toxic.

    Only the text is scored, so duplicate rows are kept or dropped together. Null or empty text is
    scored as having no abusive cues. Without labels, training uses only the built-in labeling
    functions.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~jobs.is_held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates.

    The document with the lowest id is kept (nulls last), and identical rows collapse to one.
    Null and empty texts form a single group.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark passage.

    Each row is checked on its own text, even if its id is null or duplicated. Null and empty texts
    are kept. If the benchmark is empty, all rows are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that their sources match the target weights.

    A null source is treated as a regular source. Null or empty text has no words but is sampled at
    its source's rate, and sources with no words are dropped. Duplicate rows share one random draw.
    """
    return mixing.mix_sources(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token records and return each record's location and checksum.

    Every row, including duplicates, produces one record, ordered by id with nulls first. The record
    for a null or empty text contains only the end token id.
    """
    return jobs.export_and_verify_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Token records are written to ``output_dir``, or by default to a new folder in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *document_stages, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        previous_tables = []
        for _, stage in document_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
            scratch.drop(*previous_tables)
            previous_tables = [docs]
        return materialize_as_table(last_stage(spark, docs, sf_dir, output_dir))
