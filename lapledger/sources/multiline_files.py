"""Parallel reader for files of any size whose quoted fields contain line breaks.

The first pass computes each split's end state for both possible start states: outside and inside a quoted field.
Chaining these states from the start of the file gives each split's actual start state. The second pass then joins
lines locally, so only the fragments of records that span splits are shuffled.

Usually no record spans splits, so an *optimistic* read skips the first pass and assumes every split starts outside a
quoted field. This holds if all preceding splits end outside one, so a task fails if its split doesn't.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from lapledger.functions import delimited
from lapledger.runtime import storage
from lapledger.runtime.session import map_concurrently, create_literal_df
from lapledger.sources import quoted_lines

cloudpickle.register_pickle_by_value(quoted_lines)

_SPLIT_END_STATE_SCHEMA = (
    "file bigint, start bigint, end bigint, ends_inside array<boolean>, closes boolean"
)

# The ``ends_inside`` and ``closes`` values that an optimistic read assumes for every split.
_ENDS_OUTSIDE_QUOTES = [False, False], True

# A quoted line break within this many bytes of a split boundary disables the optimistic read.
_BOUNDARY_SAMPLE_BYTES = 16 << 10


def _count_header_bytes(head: bytes, start: int) -> int:
    """Count the header bytes from a split's first line onward. A split at a nonzero offset skips its starting line."""
    if start == 0:
        return len(head.removeprefix(b"\xef\xbb\xbf"))
    return len(head) - head.index(b"\n", start) - 1 if b"\n" in head[start:] else 0


def _resolve_split_start_states(
    end_states: list[tuple], heads: Mapping[int, bytes]
) -> dict[quoted_lines.Split, quoted_lines.SplitStartState]:
    start_states, record_id = {}, None
    for split_id, (file_hash, start, end, ends_inside, closes) in enumerate(
        sorted(end_states)
    ):
        record_id = record_id if start else None
        header_bytes = _count_header_bytes(heads[file_hash], start)
        leaves_open = ends_inside[record_id is not None]
        start_states[file_hash, start, end] = quoted_lines.SplitStartState(
            split_id, header_bytes, None if header_bytes else record_id, leaves_open
        )
        if record_id is None or closes:
            record_id = split_id if leaves_open else None
    return start_states


def _split_boundaries_look_valid(
    spark: SparkSession, splits: list[storage.FileSplit]
) -> bool:
    """Check whether the lines around each split boundary look like complete records.

    This is only a heuristic to avoid optimistic reads that are likely to fail.
    """

    def boundary_looks_valid(split: storage.FileSplit) -> bool:
        sample = storage.read_byte_range(
            spark,
            split.uri,
            max(split.start - _BOUNDARY_SAMPLE_BYTES, 0),
            2 * _BOUNDARY_SAMPLE_BYTES,
        )
        complete_lines = sample.split(b"\n")[1:-1]
        return bool(complete_lines) and not quoted_lines.has_unclosed_quote(
            complete_lines
        )

    return all(
        map_concurrently(
            spark, boundary_looks_valid, (split for split in splits if split.start)
        ).values()
    )


def is_split_in_quotes_error(error: Exception) -> bool:
    """Return whether a job failed because a split ended inside quotes, meaning its files need the two-pass read."""
    return quoted_lines.SPLIT_IN_QUOTES_MESSAGE in str(error)


def read_records(
    spark: SparkSession, heads: Mapping[str, bytes], optimistic: bool = False
) -> DataFrame:
    """Read each record after the header into a ``text`` column.

    ``heads`` maps each file's URI to its leading bytes, up to the end of the header.
    """
    lines_df = spark.read.text(
        list(map(storage.exactly, heads)), lineSep="\n"
    ).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_start + _metadata.file_block_length AS end",
        "binary(value) AS line",
    )
    urls_df = create_literal_df(
        spark,
        [(storage.to_escaped_url(spark, uri), uri) for uri in heads],
        "url string, uri string",
    )
    files = urls_df.select(xxhash64("url"), "url", "uri").collect()
    if optimistic and _split_boundaries_look_valid(
        spark, splits := storage.get_planned_splits(lines_df)
    ):
        hash_by_url = {url: file_hash for file_hash, url, _ in files}
        file_sizes = {
            (hash_by_url[storage.to_escaped_url(spark, uri)], start, end): size
            for uri, start, end, size in splits
        }
        end_states = [(*split, *_ENDS_OUTSIDE_QUOTES) for split in file_sizes]
        must_close = {
            (file_hash, start, end)
            for (file_hash, start, end), size in file_sizes.items()
            if end < size
        }
    else:
        # Safe to collect: there is one row per split, and Spark already keeps a list of all splits.
        end_states = lines_df.mapInArrow(
            quoted_lines.endings, _SPLIT_END_STATE_SCHEMA
        ).collect()
        must_close = set()
    start_states = _resolve_split_start_states(
        end_states, {file_hash: heads[uri] for file_hash, _, uri in files}
    )

    join_lines = partial(
        quoted_lines.records, entries=start_states, must_close=must_close
    )
    records_df = lines_df.mapInArrow(
        join_lines, "record bigint, split bigint, text binary"
    )
    text_df = records_df.filter("record IS NULL").select("text")
    if any(state.leaves_open for state in start_states.values()):
        sorted_fragments = (
            "sort_array(collect_list(struct(split, string(text) AS text))).text"
        )
        joined_text = expr(f"binary(array_join({sorted_fragments}, chr(10)))")
        text_df = text_df.union(
            records_df.filter("record IS NOT NULL")
            .groupBy("record")
            .agg(joined_text)
            .drop("record")
        )
    return text_df.selectExpr(
        f"explode({delimited.split_line_records('string(text)')}) AS text"
    )
