"""Split RFC 4180 files into numbered records and parse the records into feed fields.

Fields are decoded with Spark's CSV parser, but its file reader is insufficient: it can't split a file that has
quoted line breaks, it skips blank lines and it accepts malformed quoting. Files are therefore first split into
*records* (`file_id`, `record_no`, `text`), which can be validated before anything is loaded. The header is
record 0. An empty file yields no records, and a non-UTF-8 file yields a single record with null text.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    from_json,
    is_valid_utf8,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substr,
    timestamp_millis,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tillhouse.feed import FIELDS, TEXT_SCHEMA
from tillhouse.sources.files import FileSystemClient
from tillhouse.sources.workspace import checkpoint_to_parquet

# Maximum lines per block, even when a single task has to read an entire compressed file.
_BLOCK_LINES = 2**16
_INDEXED_LINES_SCHEMA = (
    "file_name string, block struct<split: bigint, piece: bigint>, quotes int, text binary, "
    "place bigint, odd bigint, odd_before bigint"
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FEED_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}+\z"
)
_FEED_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{field}|"{field}")' for field in FIELDS) + r"\z"
)
_NEXT_RECORD_PATTERN = (
    r'\G(?!\z)(?:\A\ufeff)?((?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?)*+)(?:\r?\n)?'
)

# Spark's parser drops a byte order mark, and treats U+FFFF as end of record and U+0000 as an escape character.
_PARSER_UNSAFE_CHARS = ("\ufeff", "\uffff", "\x00")


def has_valid_quoting(text: Column) -> Column:
    return text.rlike(_RECORD_PATTERN)


def has_expected_field_count(text: Column) -> Column:
    """Check that a record has valid quoting and exactly the feed's number of fields."""
    return text.rlike(_FEED_RECORD_PATTERN)


def is_feed_header(text: Column) -> Column:
    return text.rlike(_FEED_HEADER_PATTERN)


def parse_records(records: DataFrame) -> DataFrame:
    """Replace `text` with the parsed feed fields. An empty field is null if unquoted, or an empty string if quoted."""
    text = col("text")
    # The feed has no null literal, so use a random null marker that won't appear in any file.
    options = {"escape": '"', "emptyValue": "", "nullValue": uuid.uuid4().hex}
    csv_parsed = from_csv(text, TEXT_SCHEMA, options)

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    values = transform(
        regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD_PATTERN})")),
        unquote_field,
    )
    has_unsafe_chars = reduce(or_, map(text.contains, _PARSER_UNSAFE_CHARS))
    # Fall back to regex for the rare records the CSV parser would corrupt; the JSON round trip only builds the struct.
    field_names = split(lit(",".join(FIELDS)), ",")
    regex_parsed = from_json(to_json(map_from_arrays(field_names, values)), TEXT_SCHEMA)
    fields = when(has_unsafe_chars, regex_parsed).otherwise(csv_parsed)
    return records.withColumn("text", fields).selectExpr("* EXCEPT (text)", "text.*")


def split_contents_into_records(files: DataFrame) -> DataFrame:
    """Split the whole-file text in the `content` column into numbered records."""
    records = regexp_extract_all("content", lit(_NEXT_RECORD_PATTERN))
    records = when(is_valid_utf8("content"), records).otherwise(array(lit(None)))
    return files.select("file_id", posexplode(records).alias("record_no", "text"))


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List non-empty files at `paths` (files, directories or globs) as `file_name` (a URI), `size` and `modified`."""
    if not FileSystemClient(spark, paths[0]).sees_all_names():
        raise RuntimeError(
            "local files can only be listed in full in a UTF-8 locale; set LC_ALL=C.UTF-8"
        )
    files = spark.read.format("binaryFile").load(list(paths))
    metadata = files.selectExpr(
        "_metadata.file_path AS file_name",
        "length AS size",
        "modificationTime AS modified",
    )
    return metadata.distinct()


def read_records_from_paths(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Read records from the files at `paths` that appear in `files` (`list_files` output plus a `file_id`).

    Files of any size are read line by line, in blocks, and yield the same records as `split_contents_into_records`.
    Files older than every entry in `files` aren't opened, so past deliveries incur only the cost of listing them.
    """
    (min_modified_ms,) = files.selectExpr("unix_millis(min(modified))").first()
    file_lookup = files.select("file_id", "file_name")

    def read_lines(separator: str) -> DataFrame:
        raw_lines = files.sparkSession.read.text(list(paths), lineSep=separator)
        recent = raw_lines.filter(
            col("_metadata.file_modification_time")
            >= timestamp_millis(lit(min_modified_ms))
        )
        return recent.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS text",
        )

    lines = _assign_record_numbers(read_lines("\n"), file_lookup)
    return _assemble_records(
        _strip_line_endings(lines, read_lines("\r").join(file_lookup, "file_name"))
    )


def _strip_line_endings(lines: DataFrame, cr_segments: DataFrame) -> DataFrame:
    """Strip the CR from each CRLF that terminates a record.

    The text reader doesn't report whether the last line was followed by an LF. It was if the file, split on CR
    instead (`cr_segments`), has as many segments starting with LF as there are lines ending in CR.
    """
    ends_with_cr = col("text").endswith("\r")
    # An LF at the start of the file also starts a segment.
    expected_count = count_if(ends_with_cr) + count_if(
        col("is_first") & (col("text") == "")
    )
    is_ambiguous = bool_or(ends_with_cr & col("is_last")).alias("in_doubt")
    ambiguous = checkpoint_to_parquet(
        lines.groupBy("file_id")
        .agg(expected_count.alias("expected"), is_ambiguous)
        .filter("in_doubt")
    )
    lf_segments = cr_segments.filter(
        col("text").startswith("\n") & lit(not ambiguous.isEmpty())
    ).groupBy("file_id")
    bare_cr_files = ambiguous.join(lf_segments.count(), "file_id", "left").filter(
        "nvl(count, 0) < expected"
    )
    lines = lines.join(
        checkpoint_to_parquet(bare_cr_files.selectExpr("file_id", "true AS ends_bare")),
        "file_id",
        "left",
    )
    is_crlf = ends_with_cr & expr(
        "NOT ends_inside AND NOT (is_last AND ends_bare IS NOT NULL)"
    )
    return lines.withColumn(
        "text",
        when(is_crlf, expr("left(text, length(text) - 1)")).otherwise(col("text")),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into records. A file with malformed quoting yields one record containing only a quote."""
    quote_padding = {
        flag: when(col(flag), '"').otherwise("")
        for flag in ("begins_inside", "ends_inside")
    }
    balanced_text = concat(
        quote_padding["begins_inside"], "text", quote_padding["ends_inside"]
    )
    is_utf8 = is_valid_utf8("text")
    invalid_lines = lines.filter(
        ~is_utf8 | ~has_valid_quoting(balanced_text) | col("never_closed")
    )
    invalid_files = checkpoint_to_parquet(
        invalid_lines.groupBy("file_id").agg(
            when(bool_and(is_utf8), '"').alias("stand_in")
        )
    )

    valid_lines = lines.join(invalid_files, "file_id", "left_anti")
    is_multiline = col("begins_inside") | col("ends_inside")
    sorted_lines = sort_array(collect_list(struct("block", "place", "text")))
    multiline = (
        valid_lines.filter(is_multiline)
        .groupBy("file_id", "record_no")
        .agg(array_join(sorted_lines["text"], "\n"))
    )
    single_line = valid_lines.filter(~is_multiline).select(
        "file_id", "record_no", "text"
    )
    return single_line.union(multiline).union(
        invalid_files.select("file_id", lit(0), "stand_in")
    )


def _assign_record_numbers(raw_lines: DataFrame, file_lookup: DataFrame) -> DataFrame:
    """Assign record numbers to the lines of files in `file_lookup`, flagging lines that begin or end inside quotes.

    A line ends a record if the quote count from the start of the file through that line is even. Each block
    therefore needs only two values from preceding blocks: whether it begins inside quotes, and the record count.
    """
    lines = checkpoint_to_parquet(
        _index_lines_in_blocks(raw_lines)
        .join(file_lookup, "file_name")
        .drop("file_name")
    )

    # `inside` is 1 for a block that begins inside quotes. Its records then end on lines with odd quote parity.
    file_window = Window.partitionBy("file_id")
    preceding_blocks = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    record_count = expr("if(inside = 1, odd_lines, lines - odd_lines)")
    block_stats = checkpoint_to_parquet(
        lines.groupBy("file_id", "block")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.sum("odd").alias("odd_lines"),
            count("*").alias("lines"),
        )
        .withColumn("inside", zeroifnull(F.sum("quotes").over(preceding_blocks)) % 2)
        .select(
            "file_id",
            "block",
            "inside",
            "lines",
            F.min("block").over(file_window).alias("first_block"),
            F.max("block").over(file_window).alias("last_block"),
            zeroifnull(F.sum(record_count).over(preceding_blocks)).alias(
                "records_before"
            ),
            (F.sum("quotes").over(file_window) % 2 == 1).alias("never_closed"),
        )
    )
    return lines.join(block_stats, ["file_id", "block"]).selectExpr(
        "file_id",
        "block",
        "place",
        "never_closed",
        "text",
        "records_before + if(inside = 1, odd_before, place - 1 - odd_before) AS record_no",
        "(inside + odd + quotes) % 2 = 1 AS begins_inside",
        "inside != odd AS ends_inside",
        "block = first_block AND place = 1 AS is_first",
        "block = last_block AND place = lines AS is_last",
    )


def _index_lines_in_blocks(raw_lines: DataFrame) -> DataFrame:
    """Annotate each scanned line with its `block`, 1-based position in the block (`place`) and quote count (`quotes`).

    `odd` is the parity of the block's running quote count through the line; `odd_before` counts preceding odd lines.
    One task reads all lines of a block in order, so a single pass suffices. A window would shuffle and sort all text.
    """

    def add_running_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_state = {}
        for batch in filter(len, batches):
            keys = [batch["file_name"], *batch["block"].flatten()]
            key_changed = reduce(
                pc.or_, (pc.not_equal(key[1:], key[:-1]) for key in keys)
            )
            block_starts = (
                np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
            )
            for start, end in pairwise([0, *block_starts, len(batch)]):
                block_key = tuple(key[start].as_py() for key in keys)
                chunk = batch[start:end]
                last_position, last_parity, odd_counts = block_state.get(
                    block_key, (0, 0, 0)
                )
                positions = last_position + 1 + np.arange(len(chunk))
                parity = (
                    last_parity + np.cumsum(chunk["quotes"].to_numpy(), dtype=np.int64)
                ) % 2
                odd_counts = odd_counts + np.cumsum(parity)
                block_state[block_key] = positions[-1], parity[-1], odd_counts[-1]
                column_names = [*chunk.schema.names, "place", "odd", "odd_before"]
                yield pa.record_batch(
                    [*chunk.columns, positions, parity, odd_counts - parity],
                    column_names,
                )

    # Pass the text to Arrow as binary, since it may not be valid UTF-8.
    lines = raw_lines.selectExpr(
        "file_name",
        f"struct(split, place DIV {_BLOCK_LINES} AS piece) AS block",
        "octet_length(text) - octet_length(replace(text, '\"')) AS quotes",
        "binary(text) AS text",
    )
    return lines.mapInArrow(add_running_counts, _INDEXED_LINES_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )
