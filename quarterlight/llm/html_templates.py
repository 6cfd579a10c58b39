"""Extract the main text of pages by inferring each host's template from equivalence classes.

Tokens that a template emits together occur equally often on every page, so they share an
occurrence vector (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).
Frequent tokens with the same vector form a class. The classes that are ordered and properly nested
make up the template, and the variable content between their tokens fills its slots. The article
slot is chosen by majority vote across pages, which also reveal the boxes that are sometimes empty.

A vector is fingerprinted by a sum of page hashes, and every later step is a count aggregation. All
pages of a host therefore contribute without being collected in a single task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quarterlight.llm.columns import left_join_lookup, readable
from quarterlight.llm.html_slots import (
    Template,
    select_article_slot,
    hash_class_orders,
    extract_article_text,
    find_empty_boxes,
)
from quarterlight.llm.html_tokens import MAIN, TEXT_KINDS, Token, tokenize_page
from quarterlight.llm.text_arrays import iter_chunks
from quarterlight.llm.urls import url_host
from quarterlight.sources.workspace import Scratch, materialize_as_table

_CHUNK_BYTES = 2 << 20
_PAGES_PER_BATCH = 256

_OUTLINE_SCHEMA = pa.schema(
    [("host", pa.string()), ("page_hash", pa.int32())]
    + [(name, pa.list_(pa.int64())) for name in ("keys", "kinds", "prose", "hints")]
)
_FINDING_SCHEMA = pa.schema(
    [("host", pa.string())]
    + [(name, pa.int64()) for name in ("vector", "token_order", "slot", "box")]
    + [(name, pa.bool_()) for name in ("is_marked", "varies")]
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for including tokens and equivalence classes in a template.

    A token must occur on ``min_support`` of its host's pages, and a text token also on at least
    ``min_text_pages`` pages. A class must be valid, with the same token order, on
    ``min_agreement`` of the pages that contain it.
    """

    min_support: float = 0.1
    min_text_pages: int = 4
    min_agreement: float = 0.9


def _build_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize each page, keeping every token field except the text."""
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        pages = (zip(*tokenize_page(markup)) for markup in chunk["html"].to_pylist())
        *fields, _ = map(list, zip(*pages))
        yield pa.record_batch(
            [chunk["host"], chunk["page_hash"], *fields], _OUTLINE_SCHEMA
        )


def _find_equivalence_classes(
    outlines: DataFrame, thresholds: TemplateThresholds, scratch: Scratch
) -> DataFrame:
    """Aggregate frequent ``tokens``, ``texts`` and ``pages`` by host and occurrence vector."""
    # After sorting, a token's first occurrence on a page is the one that differs from the previous.
    sorted_tokens = F.sort_array(F.arrays_zip("keys", "kinds"))
    occurrences = outlines.withColumn("ordered", sorted_tokens).select(
        "host",
        "page_hash",
        "ordered",
        F.posexplode("ordered").alias("position", "token"),
    )
    is_first = ~F.col("token").eqNullSafe(F.get("ordered", F.col("position") - 1))
    is_text = F.col("token.kinds").isin(*TEXT_KINDS)
    token_stats = (
        occurrences.groupBy(
            "host", F.col("token.keys").alias("key"), is_text.alias("is_text")
        )
        .agg(
            F.xxhash64(F.sum("page_hash"), F.count("*")).alias("vector"),
            F.count_if(is_first).alias("pages"),
        )
        .where(~F.col("is_text") | (F.col("pages") >= thresholds.min_text_pages))
    )
    host_page_counts = scratch.keep(
        outlines.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    return (
        left_join_lookup(token_stats, host_page_counts, "host")
        .where(F.col("pages") >= F.col("host_pages") * thresholds.min_support)
        .groupBy("host", "vector")
        .agg(
            F.max("pages").alias("pages"),
            F.collect_list("key").alias("tokens"),
            F.collect_list(F.when(F.col("is_text"), F.col("key"))).alias("texts"),
        )
        .where(F.size("tokens") > F.size("texts"))
    )


def _analyze_page(page: dict) -> Iterator[dict]:
    tokens = list(map(Token, page["keys"], page["kinds"], page["prose"], page["hints"]))
    class_by_key = {
        key: eq_class["vector"]
        for eq_class in page["classes"] or ()
        for key in eq_class["tokens"]
    }
    order_hashes = hash_class_orders(tokens, class_by_key)
    for vector, order_hash in order_hashes.items():
        yield {"host": page["host"], "vector": vector, "token_order": order_hash}
    valid_keys = {
        key
        for key, vector in class_by_key.items()
        if order_hashes.get(vector) is not None
    }
    for box in find_empty_boxes(tokens, valid_keys):
        yield {"host": page["host"], "vector": class_by_key[box], "box": box}
    if vote := select_article_slot(tokens, valid_keys):
        slot, is_page_specific = vote
        yield {
            "host": page["host"],
            "vector": class_by_key[slot.key],
            "slot": slot.key,
            "is_marked": slot.kind >= MAIN,
            "varies": is_page_specific,
        }


def _analyze_page_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each equivalence class, empty box and article slot vote on each page."""
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            pages = batch.slice(start, _PAGES_PER_BATCH).to_pylist()
            rows = [finding for page in pages for finding in _analyze_page(page)]
            yield pa.RecordBatch.from_pylist(rows, _FINDING_SCHEMA)


def _assemble_templates(
    classes: DataFrame, findings: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Build one template per host from its valid classes and the slots with a majority vote."""
    class_findings = findings.join(classes, ["host", "vector"])
    has_consistent_order = F.col("token_order").isNotNull() & (
        F.col("count") >= F.col("pages") * thresholds.min_agreement
    )
    valid_classes = class_findings.where(has_consistent_order).select("host", "vector")
    slots = (
        class_findings.where(F.col("slot").isNotNull())
        .join(valid_classes, ["host", "vector"], "semi")
        .groupBy("host", "slot", "pages", "is_marked")
        .agg(F.sum("count").alias("votes"), F.bool_or("varies").alias("varies"))
        # A single page is not enough to tell which of its generic containers are boilerplate.
        .where("2 * votes > pages AND (is_marked OR votes > 1)")
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("pages", "slot")))["slot"].alias(
                "article_slots"
            ),
            F.bool_or("varies").alias("varies"),
        )
    )
    is_often_empty = F.col("count") >= F.col("pages") * thresholds.min_support
    boilerplate = class_findings.groupBy("host").agg(
        F.flatten(F.collect_list(F.when(has_consistent_order, F.col("texts")))).alias(
            "texts"
        ),
        F.collect_list(F.when(is_often_empty, F.col("box"))).alias("boxes"),
    )
    # If all pages contain the same article, do not treat it as part of the template.
    fixed_texts, boxes = (
        F.when(F.col("varies"), F.col(name)) for name in ("texts", "boxes")
    )
    templates = boilerplate.join(slots, "host").select(
        "host", fixed_texts, "article_slots", boxes
    )
    return templates.toDF("host", *Template._fields)


def infer_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Infer the token keys of ``fixed_texts``, ``article_slots`` and ``boxes`` for each ``host``.

    Slots are ordered by layout frequency, rarest first. A template's size is at most the host's
    mean tokens per page divided by ``min_support``. The result can be stored and applied to later
    crawls.
    """
    inputs = pages.select(
        url_host(readable("url")).alias("host"),
        F.hash("url", "html").alias("page_hash"),
        readable("html").alias("html"),
    )
    with Scratch(pages.sparkSession) as scratch:
        outlines = scratch.keep(
            inputs.mapInArrow(_build_outlines, from_arrow_schema(_OUTLINE_SCHEMA))
        )
        classes = scratch.keep(_find_equivalence_classes(outlines, thresholds, scratch))
        class_list = F.collect_list(F.struct("vector", "tokens")).alias("classes")
        classes_by_host = scratch.keep(classes.groupBy("host").agg(class_list))
        with_classes = left_join_lookup(outlines, classes_by_host, "host")
        findings = with_classes.mapInArrow(
            _analyze_page_batches, from_arrow_schema(_FINDING_SCHEMA)
        )
        finding_counts = scratch.keep(findings.groupBy(*_FINDING_SCHEMA.names).count())
        return materialize_as_table(
            _assemble_templates(classes, finding_counts, thresholds)
        )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html", _CHUNK_BYTES):
        pages = zip(*chunk.select(["html", *Template._fields]).to_pydict().values())
        texts = [
            extract_article_text(
                tokenize_page(markup),
                Template(set(fixed_texts or ()), slots or (), boxes or ()),
            )
            for markup, fixed_texts, slots, boxes in pages
        ]
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` (one block per line) for each row.

    Templates are inferred from ``pages`` unless provided. Character references are decoded and
    whitespace within a block is collapsed to one space; ``<br>`` ends a block. A null, empty or
    boilerplate-only page yields an empty string. A page that matches no template is extracted using
    its markup alone, and pages without a host are grouped as one host. Each page is parsed in full
    in a single pass, regardless of length or nesting depth. Duplicate rows yield the same text,
    other columns are ignored, and empty input yields an empty result.
    """
    if templates is None:
        templates = infer_templates(pages)
    inputs = pages.select(
        "page_id",
        "url",
        url_host(readable("url")).alias("host"),
        readable("html").alias("html"),
    )
    schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return left_join_lookup(inputs, templates, "host").mapInArrow(
        _extract_text_batches, schema
    )
