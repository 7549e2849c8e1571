"""Corpus-wide passage deduplication using sliding windows of lines.

Only hashes and positions are shuffled to find duplicates. Each window's first occurrence is found with a min
aggregate that is combined map-side, so a passage can appear in any number of documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from nextshelf.llm.expressions import WORD_PATTERN, indices, let, map_windows
from nextshelf.llm.frames import unique_column_name, with_struct_fields
from nextshelf.sources.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, window_size: int = 3, count_as: str = "lines_removed"
) -> DataFrame:
    """Remove duplicate windows of `window_size` lines from `text` and add the number of lines removed.

    Lines are split on \\n and compared exactly. The first occurrence, by `doc_id` (nulls first) and then line
    number, is not a duplicate. Windows of only blank lines are ignored. Null, empty and short texts are unchanged,
    and a text with all lines removed becomes empty. Rows with the same ID and text are treated as one document
    and get the same result; different texts with the same ID are ordered by hash.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    hashes = let(
        split("text", "\n"), lambda lines: map_windows(lines, window_size, _window_hash)
    )
    windows = docs.select(
        doc_key.alias("document"), posexplode(hashes).alias("start", "hash")
    )
    windows = materialize(
        windows.filter("hash IS NOT NULL").select("document.*", "start", "hash.*")
    )

    position = struct("doc_id", "text_hash", "start")
    repeated_hashes = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), count("*").alias("times")
    )
    repeated_hashes = materialize(repeated_hashes.filter("times > 1").drop("times"))
    duplicates = windows.join(repeated_hashes, ["high", "low"]).filter(
        position > col("first")
    )

    join_key = unique_column_name(docs, "document")
    starts_col = unique_column_name(docs, "starts")
    removals = duplicates.groupBy(struct("doc_id", "text_hash").alias(join_key)).agg(
        collect_set("start").alias(starts_col)
    )
    # Avoid a broadcast join: `removals` grows with the corpus, and its arrays are far larger in memory than on disk.
    docs = docs.join(
        materialize(removals).hint("merge"), doc_key == col(join_key), "left"
    )
    return with_struct_fields(
        docs, _remove_windows(col("text"), col(starts_col), window_size, count_as)
    ).drop(join_key, starts_col)


def _window_hash(lines: Column) -> Column:
    """Return a window's 128-bit hash, or null if it is blank. A 64-bit hash would collide on a large corpus."""
    hash_parts = xxhash64(lines).alias("high"), xxhash64(lit(1), lines).alias("low")
    return when(
        exists(lines, lambda line: line.rlike(WORD_PATTERN)), struct(*hash_parts)
    )


def _remove_windows(
    text: Column, starts: Column, window_size: int, count_as: str
) -> Column:
    removed_indices = array_distinct(
        flatten(transform(starts, lambda i: sequence(i, i + window_size - 1)))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(size(lines)), removed_indices)
        return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

    return struct(
        when(starts.isNull(), text)
        .otherwise(let(split(text, "\n"), join_remaining_lines))
        .alias("text"),
        when(starts.isNull(), 0)
        .otherwise(size(removed_indices))
        .cast("long")
        .alias(count_as),
    )
