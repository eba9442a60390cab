"""Extract the main text of web pages by comparing pages from the same host.

Pages are parsed once, in the task that reads them, and compared by their outlines, which contain no text. A host's
distinct pages are hash-partitioned into *cohorts* of bounded size to avoid skew from large hosts. Cohorts only
distribute the work: they all use one wrapper, induced from every layout of the host, and template detection uses counts
aggregated over all of them. Texts are materialized once and never shuffled: the selected block indices are joined back.

Null or empty HTML gives empty text. Pages without a host, and the only page of a host, have nothing to be compared
with, so extraction uses only their markup and text length. Each input row, including duplicates, gives one output row,
and an empty table gives an empty result. Pages are never truncated.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    nullif,
)

from lapledger.llm import batches
from lapledger.llm.dom import parse_page
from lapledger.llm.frames import select_columns
from lapledger.llm.url_filter import extract_host
from lapledger.llm.wrappers import (
    Block,
    Cohort,
    Outline,
    align,
    layout_of,
    merge_layouts,
    outlined,
)
from lapledger.operators.membership import BloomFilter
from lapledger.operators.numbered import NumberedTable
from lapledger.runtime.scratch import ScratchFolder, materialize
from lapledger.runtime.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings

# Approximate fan-in of the tree merge that reduces a host's layouts to a single wrapper.
LAYOUTS_PER_MERGE = 64

# Results for this many materialized pages or cohorts are batched into one row when they are joined back.
PAGES_PER_LOT, COHORTS_PER_LOT = 2048, 16

_PARSED_SCHEMA = (
    "texts array<string>, outline binary, layout string, digest binary, wording binary"
)


def _serialize_outline(outline: Outline) -> bytes:
    # Use plain tuples: this package's classes are pickled by value, so executors can't resolve them by name.
    return pickle.dumps((outline.elements, list(map(tuple, outline.blocks))))


def _deserialize_outline(packed: bytes) -> Outline:
    elements, blocks = pickle.loads(packed)
    return Outline(elements, list(map(Block._make, blocks)))


def _parse_html(html: bytes) -> tuple:
    outline, texts = outlined(parse_page(html.decode()))
    outline_digest, text_digest = (
        xxhash.xxh3_128_digest(text.encode())
        for text in (repr(outline), "\n".join(texts))
    )
    return (
        texts,
        _serialize_outline(outline),
        layout_of(outline),
        outline_digest,
        text_digest,
    )


def _parse_batches(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    field_types = (
        pa.list_(pa.string()),
        pa.binary(),
        pa.string(),
        pa.binary(),
        pa.binary(),
    )
    struct_type = pa.struct(
        zip(
            ("texts", "outline", "layout", "digest", "wording"),
            field_types,
            strict=True,
        )
    )
    for texts in slices:
        yield pa.array(list(map(_parse_html, batches.as_list(texts))), struct_type)


def _parse_pages(pages_df: DataFrame) -> NumberedTable:
    """Parse each page, returning its ``page_id``, ``url``, ``host`` and the fields of ``_PARSED_SCHEMA``.

    ``digest`` hashes the outline and ``wording`` hashes the texts. A page without a host gets a synthetic one derived
    from its digest.
    """
    input_df = select_columns(pages_df, page_id="page_id", url="url", html="html")
    parts = batches.map_text_batches("html", _parse_batches, _PARSED_SCHEMA).alias(
        "parts"
    )
    host = coalesce(
        nullif(extract_host("url"), lit("")), concat(lit("/"), F.hex("parts.digest"))
    ).alias("host")
    parsed_df = input_df.select("page_id", "url", parts).select(
        "page_id", "url", host, "parts.*"
    )
    scratch = ScratchFolder(pages_df.sparkSession, "parsed-pages")
    return NumberedTable(
        scratch,
        parsed_df,
        "rows",
        PAGES_PER_LOT,
        compression="zstd",
        **{"parquet.block.size": 16 << 20},
    )


def _assign_cohorts(
    parsed_df: DataFrame, cohort_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated pages with their cohorts, and the hosts that have more than one cohort."""
    host_sizes_df = parsed_df.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("n_cohorts")
    )
    large_hosts_df = materialize(host_sizes_df.filter("n_cohorts > 1"), "large-hosts")
    digest_ranges_df = parsed_df.groupBy("host", "wording").agg(
        F.min("digest").alias("first"), F.max("digest").alias("last")
    )
    markup_variants_df = materialize(
        digest_ranges_df.filter("first != last"), "restyled-pages"
    )
    joined_df = parsed_df.join(markup_variants_df, ["host", "wording"], "left").join(
        large_hosts_df, "host", "left"
    )
    cohort = expr("coalesce(pmod(xxhash64(digest), n_cohorts), 0) AS cohort")
    # collect_set also deduplicates map-side, so the duplicates of a page aren't all shuffled to one task.
    members = expr(
        "collect_set(struct(digest, outline, coalesce(digest = first, true) AS counted)) AS members"
    )
    return (
        joined_df.groupBy("host", cohort)
        .agg(members)
        .selectExpr("host", "cohort", "inline(members)"),
        large_hosts_df,
    )


def assign_cohorts(pages_df: DataFrame, cohort_pages: int) -> DataFrame:
    """Return each distinct page's ``host``, ``cohort``, ``digest`` and ``outline``.

    ``counted`` is true for one page per distinct text and host.
    """
    return _assign_cohorts(_parse_pages(pages_df).rows, cohort_pages)[0]


def _merge_layout_groups(groups: pa.Array) -> pa.Array:
    return pa.array([merge_layouts(layouts.as_py()) for layouts in groups], pa.string())


def _build_host_wrappers(parsed_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Build each host's ``wrapper`` by tree-merging all its layouts."""
    layouts_df = scratch.materialize(
        parsed_df.select("host", "layout").distinct(), "layouts"
    )
    result_df = None
    level = 0
    merged_layout = arrow_udf(_merge_layout_groups, "string")(
        collect_list("layout")
    ).alias("layout")
    bucket = expr("pmod(xxhash64(layout), n_parts) AS part")
    while True:
        bucket_counts_df = layouts_df.groupBy("host").agg(
            ceil(count("*") / LAYOUTS_PER_MERGE).alias("n_parts")
        )
        joined_df = layouts_df.join(
            scratch.materialize(bucket_counts_df, f"parts-{level}"), "host"
        )
        wrappers_df = scratch.materialize(
            joined_df.groupBy("host", "n_parts", bucket).agg(merged_layout),
            f"wrappers-{level}",
        )
        completed_df = wrappers_df.filter("n_parts = 1").selectExpr(
            "host", "layout AS wrapper"
        )
        result_df = completed_df if result_df is None else result_df.union(completed_df)
        layouts_df = (
            wrappers_df.filter("n_parts > 1").select("host", "layout").distinct()
        )
        level = level + 1
        if layouts_df.isEmpty():
            return result_df


def _iter_rows(tables: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        table.slice(index, 1).to_pylist()[0]
        for table in tables
        for index in range(len(table))
    )


def _align_cohorts(tables: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(tables):
        digests, outlines, counted = zip(
            *sorted(tuple(member.values()) for member in row["members"]), strict=True
        )
        aligned = (
            outlines,
            align(
                list(map(_deserialize_outline, outlines)), row["wrapper"], row["host"]
            ),
            counted,
        )
        values = row["host"], row["wrapper"] is not None, digests, pickle.dumps(aligned)
        yield pa.record_batch(
            [[value] for value in values], ["host", "large", "digests", "aligned"]
        )


def _fit_cohort(row: dict, n_counts: int | None = None) -> Cohort:
    outlines, slots, counted = pickle.loads(row["aligned"])
    return Cohort(list(map(_deserialize_outline, outlines)), slots, counted).learn(
        dict(row.get("shared") or ()), n_counts
    )


def _compute_cohort_counts(
    tables: Iterable[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(tables):
        counts = Cohort.COUNTS[step](_fit_cohort(row, step))
        columns = [
            pa.array(list(values), pa.int64()) for values in (counts, counts.values())
        ]
        yield pa.record_batch(
            [pa.repeat(row["row_id"], len(counts)), *columns],
            ["row_id", "key", "amount"],
        )


def _select_content(tables: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(tables):
        block_indices = pa.array(_fit_cohort(row).contents(), pa.list_(pa.int32()))
        yield pa.record_batch(
            {
                "host": [row["host"]] * len(block_indices),
                "digest": row["digests"],
                "kept": block_indices,
            }
        )


def _with_host_totals(cohorts: NumberedTable, scratch: ScratchFolder) -> DataFrame:
    """Add a ``shared`` map to each cohort, with the host-level totals of its keys that also occur in other cohorts."""
    enriched_df = cohorts.rows
    shared_df = None
    key = col("key")
    for step in range(len(Cohort.COUNTS)):
        schema = "row_id bigint, key bigint, amount bigint"
        counts_df = (
            enriched_df.filter("large")
            .drop("digests")
            .mapInArrow(partial(_compute_cohort_counts, step=step), schema)
        )
        # The first step is by far the largest and the cheapest, so it is recomputed rather than materialized.
        counts_df = (
            scratch.materialize(counts_df, f"counts-{step}") if step else counts_df
        )
        totals_df = counts_df.groupBy("key").agg(
            F.sum("amount").alias("total"), count("*").alias("n_cohorts")
        )
        totals_df = scratch.materialize(
            totals_df.filter("n_cohorts > 1").select("key", "total"), f"totals-{step}"
        )
        # Most first-step keys are texts unique to one page, so prefilter with a Bloom filter to avoid reshuffling them.
        counts_df = (
            counts_df if step else BloomFilter(totals_df, key).possible(counts_df, key)
        )
        matched_df = scratch.materialize(
            counts_df.drop("amount").join(totals_df, "key"), f"shared-{step}"
        )
        shared_df = matched_df if shared_df is None else shared_df.union(matched_df)
        totals_map = expr(
            "map_from_entries(collect_list(struct(key, total))) AS shared"
        )
        enriched_df = cohorts.joined(
            shared_df.groupBy("row_id").agg(totals_map), "shared"
        )
    return enriched_df


def _find_content_blocks(
    parsed_df: DataFrame, cohort_pages: int, scratch: ScratchFolder
) -> DataFrame:
    """Return each parsed page's ``row_id`` and ``kept``, the indices of its main content blocks."""
    assigned_df, large_hosts_df = _assign_cohorts(parsed_df, cohort_pages)
    wrappers_df = _build_host_wrappers(
        parsed_df.join(large_hosts_df, "host", "left_semi"), scratch
    )
    members = expr("collect_list(struct(digest, outline, counted)) AS members")
    grouped_df = (
        assigned_df.groupBy("host", "cohort")
        .agg(members)
        .join(wrappers_df, "host", "left")
    )
    aligned_df = grouped_df.mapInArrow(
        _align_cohorts,
        "host string, large boolean, digests array<binary>, aligned binary",
    )
    cohorts = NumberedTable(
        scratch, aligned_df, "cohorts", COHORTS_PER_LOT, compression="zstd"
    )
    content_df = _with_host_totals(cohorts, scratch).mapInArrow(
        _select_content, "host string, digest binary, kept array<int>"
    )
    return parsed_df.join(
        scratch.materialize(content_df, "chosen"), ["host", "digest"]
    ).select("row_id", "kept")


def extract_main_text(pages_df: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Extract the main content from each page's ``html``.

    Returns ``page_id``, ``url`` and ``text``, which holds the content blocks separated by blank lines.
    """
    spark = pages_df.sparkSession
    parsed_pages = _parse_pages(pages_df)
    with ScratchFolder(spark, "wrappers") as scratch, temporary_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        blocks_df = materialize(
            _find_content_blocks(parsed_pages.rows, cohort_pages, scratch),
            "content-blocks",
        )
    text = array_join(expr("transform(kept, number -> texts[number])"), "\n\n")
    return parsed_pages.joined(blocks_df, "kept").select(
        "page_id", "url", text.alias("text")
    )
