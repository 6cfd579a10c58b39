"""Jobs that run the corpus operators on a data directory and report on its documents or pages."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.functions.numbers import coalesce_false
from quarterlight.llm import (
    collocations,
    copied_passages,
    decontamination,
    divergence,
    html_templates,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sharding,
    token_records,
    toxicity,
    urls,
)
from quarterlight.llm.columns import coalesce_empty
from quarterlight.llm.tables import read_table
from quarterlight.operators.frames import union_all
from quarterlight.sources.workspace import resolve_output_dir

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold, whose labels must not be trained on."""
    return coalesce_false(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    mix_plan = mixing.plan_copies(
        read_table(spark, data_dir, "documents"), mixing.MixConfig(seed=seed)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Score each document for toxicity, holding out one fold's labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(folds)
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def shard_assignment(spark: SparkSession, data_dir: str, regions: int = 2) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added.

    A region has twelve shards. The added shard starts a new region, so rows move only to that
    shard, never between existing ones.
    """
    n_shards = regions * sharding.RACKS_PER_REGION * sharding.SHARDS_PER_RACK
    text = coalesce_empty("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    expanded_placement = sharding.placement(
        F.col("doc_id"), sharding.build_uniform_layout(n_shards + 1)
    )
    return sharding.assign_shards(docs, sharding.build_uniform_layout(n_shards)).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        expanded_placement["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Report how many words of each document match a benchmark passage, and from which items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return decontamination.find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove all long repeated substrings and report the bytes removed from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(coalesce_empty("text")).cast("long")
    return repeats.remove_repeats(docs, min_bytes).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def first_copies(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Deduplicate long passages and report the words removed from each document.

    A passage is kept only in the first document that contains it.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return copied_passages.remove_copied_passages(docs, window_words).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, top: int = 2_000
) -> DataFrame:
    """Return each language's highest-scoring collocations of two to four words.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its
    weakest split, and ``n`` is the language's total word count.
    """
    phrases = collocations.mine_collocations(
        read_table(spark, data_dir, "documents"), top
    )
    aliases = {"count": "a", "left_count": "l", "right_count": "r", "lang_words": "n"}
    count_columns = (F.col(name).alias(alias) for name, alias in aliases.items())
    return phrases.select(
        "lang", F.col("rank").cast("long"), "phrase", *count_columns, "score"
    )


def source_divergence(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Report each source's divergence from others in its language and its overrepresented terms."""
    audit = divergence.audit_sources(
        read_table(spark, data_dir, "documents"), min_documents
    )
    return union_all(
        df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, df in (("pair", audit.pairs), ("term", audit.terms))
    )


def duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its lowest ID."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(
        docs, near_duplicates.SimilarityConfig(threshold)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allow or block with a model fit on rules and host keywords."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(urls.label_urls_by_rules(pages), pages)
    classified = urls.classify_urls(pages, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing its host's template."""
    extracted = html_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length, symbol and repetition counts and its quality rule results."""
    base_rules = F.lit([rule.name for rule in quality.BASE_RULES])
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def export_and_verify_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write documents as token records, then read back each record's offset and checksum."""
    spark = docs.sparkSession
    path = resolve_output_dir(spark, output_dir)
    if tokenizer_file is None:
        if TOKENIZER_FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE}."
            )
        tokenizer_file = os.path.join(
            os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER
        )
    token_records.write_token_records(docs, path, tokenizer_file)
    return token_records.read_token_records(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as binary token records, and verify them by reading them back."""
    docs = read_table(spark, data_dir, "documents")
    return export_and_verify_tokens(docs, output_dir, tokenizer_file)
