"""Read directories of CSV files as rows of CSV text, splitting large files for parallel parsing.

Quoted fields can contain line breaks, so a task that starts mid-file cannot tell whether it is
inside one. Each chunk of lines is therefore scanned for both initial quote states, and a
lightweight pass over the results resolves the actual state.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.functions import csv_text
from wattledger.operators.csv_structure import TEXT, inspect_files
from wattledger.operators.csv_types import typed_table
from wattledger.operators.joins import Lookup
from wattledger.sources.scratch import materialize
from wattledger.sources.splits import CSV_SPLIT_LIMITS, read_with_split_limits
from wattledger.sources.storage import Folder

WHOLE_FILE_BYTES = 16 * 1024**2
LINES_PER_CHUNK = 10_000

# File extensions that Spark's text reader decompresses automatically.
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_CHUNK_KEY = ("path", "chunk")


class MalformedCsvError(ValueError):
    """A CSV file has invalid UTF-8, an unclosed quote, no usable header, or more fields in a record than its header."""


class CsvFiles:
    """Reader for the non-hidden files under the given paths. Files are listed once, so every pass sees the same set."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        lines_per_piece: int = LINES_PER_CHUNK,
    ):
        self._spark = spark
        self._paths = list(paths)
        self._whole_file_bytes = whole_file_bytes
        self._lines_per_piece = lines_per_piece
        self._files = read_with_split_limits(spark, CSV_SPLIT_LIMITS, self._open_whole)

    def texts(self, file_filter: Column | bool = True) -> DataFrame:
        """Return ``path`` and ``csv_text``: one row per small uncompressed file, and one per split of other files.

        Each split is a standalone CSV text with the header and complete records. Together, the splits contain
        all of the file's records, and :func:`inspect_files` reports the same status as for the whole file.
        Files whose ``_metadata`` fails ``file_filter`` are skipped, as are small files excluded by a path filter.
        """
        path = F.col("_metadata.file_path").alias("path")
        file_filter = F.lit(file_filter)
        is_split = file_filter & (
            (F.col("_metadata.file_size") > self._whole_file_bytes)
            | path.rlike(_COMPRESSED_SUFFIX_PATTERN)
        )
        texts = self._files.filter(file_filter & ~is_split).select(
            path, F.col("content").cast("string").alias(TEXT)
        )
        n_read, n_split = self._files.agg(
            F.count_if(~is_split), F.count_if(is_split)
        ).first()
        read_paths = self._files.filter(~is_split).select(path)
        if n_split:
            lines = self._spark.read.text(
                self._paths, lineSep="\n", recursiveFileLookup=True
            ).filter(is_split)
            splits, headers = _prepend_headers(
                _reassemble_records(
                    materialize(_chunk_lines(lines, self._lines_per_piece))
                )
            )
            texts = texts.union(splits)
            read_paths = read_paths.union(headers.select("path"))
            n_read = n_read + headers.count()
        input_files = self._files._jdf.inputFiles()
        if len(input_files) > n_read:
            # Spark lists empty files but returns no rows for them.
            empty_files = materialize(
                _normalize_paths(_paths_to_df(self._spark, input_files)).subtract(
                    _normalize_paths(read_paths)
                )
            )
            texts = texts.union(empty_files.withColumn(TEXT, F.lit("")))
        return texts

    def described(self) -> DataFrame:
        """Return the ``_metadata`` of every non-empty file without opening any files."""
        return self._files.select("_metadata")

    def _open_whole(self, reader: DataFrameReader) -> DataFrame:
        return reader.load(self._paths, "binaryFile", recursiveFileLookup=True).select(
            "_metadata", "content"
        )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, normalizing column names, inferring types and converting null markers to null."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no CSV file or folder at {path}.")
    texts = CsvFiles(spark, [path]).texts()
    first_error = (
        inspect_files(texts)
        .agg(F.min(F.when(F.col("status") != "ok", F.struct("path", "status"))))
        .first()[0]
    )
    if first_error:
        raise MalformedCsvError(f"{first_error.path}: {first_error.status}")
    return typed_table(texts)


def _normalize_paths(paths: DataFrame) -> DataFrame:
    """Normalize ``file:///a`` to ``file:/a``, since Spark uses both forms."""
    return paths.select(F.replace("path", F.lit(":///"), F.lit(":/")).alias("path"))


def _paths_to_df(spark: SparkSession, java_paths) -> DataFrame:
    """Convert a JVM array of paths to a ``path`` DataFrame without copying them into Python or the query plan."""
    scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        java_paths
    )
    rdd = spark._jsc.parallelize(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)
    ).rdd()
    dataset = spark._jsparkSession.createDataset(
        rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def _chunk_lines(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Group consecutive lines into chunks and compute each chunk's final quote state for both initial states.

    Lines are concatenated in the task that reads them, because an aggregation would shuffle every line.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_lines = 0
        for batch in batches:
            is_new_block = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("path", "block")
                )
            )
            block_starts = pc.add(pc.indices_nonzero(is_new_block), 1).to_pylist()
            chunk_starts = sorted(
                {*block_starts, *range(0, len(batch), lines_per_chunk)}
            )
            line_groups = pa.ListArray.from_arrays(
                [*chunk_starts, len(batch)], batch["text"].cast(pa.binary())
            )
            chunks = (
                batch.drop_columns("text")
                .take(chunk_starts)
                .append_column("text", pc.binary_join(line_groups, b"\n"))
            )
            yield chunks.append_column("line", pc.add(chunk_starts, n_lines))
            n_lines += len(batch)

    text = F.col("text")
    lines_with_metadata = lines.select(
        F.col("_metadata.file_path").alias("path"),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("text"),
    )
    return (
        lines_with_metadata.mapInArrow(
            concat_lines,
            "path string, file_size long, block long, text binary, line long",
        )
        .withColumn("text", F.concat(text.cast("string"), F.lit("\n")))
        .select("path", "file_size", F.struct("block", "line").alias("chunk"), text)
        .withColumns(
            {
                "n_bytes": F.octet_length(text),
                "is_utf8": F.is_valid_utf8(text),
                "opens_quote": csv_text.ends_inside_quote(text),
                "keeps_quote": csv_text.ends_inside_quote(F.concat(F.lit('"'), text)),
                "outlasts_record": F.octet_length(_extract_record_remainder(text))
                < F.octet_length(text),
            }
        )
    )


def _resolve_chunk_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside a quoted field, and in which chunk that record started.

    Only the flags are read, one small row per chunk. A chunk whose final quote state is independent
    of its initial state resets the state; any other chunk either preserves or toggles it.
    """
    file_window = Window.partitionBy("path").orderBy("chunk")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens_quote = F.col("opens_quote")
    keeps_quote = F.col("keeps_quote")
    reset_offset = F.last(
        F.when(opens_quote == keeps_quote, opens_quote.cast("int") - F.col("flips")),
        ignorenulls=True,
    ).over(running_window)
    record_start = F.when(
        ~F.col("begins_inside") | F.col("outlasts_record"), F.col("chunk")
    )
    # The lines total one byte more than the file if it has no trailing LF, minus three if the reader stripped a BOM.
    has_added_line_feed = (
        F.sum("n_bytes").over(full_window) - F.col("file_size")
    ).isin(1, -2)
    has_added_line_feed &= ~F.col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    return (
        chunks.withColumn(
            "flips", F.count_if(opens_quote & ~keeps_quote).over(running_window)
        )
        .withColumn(
            "ends_inside", (F.zeroifnull(reset_offset) + F.col("flips")) % 2 == 1
        )
        .withColumn(
            "begins_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .select(
            "path",
            "chunk",
            "begins_inside",
            "ends_inside",
            F.last(record_start, ignorenulls=True)
            .over(preceding_window)
            .alias("continues"),
            F.when(
                F.last("ends_inside").over(full_window),
                F.max(record_start).over(full_window),
            ).alias("never_closed"),
            (has_added_line_feed & F.lead("chunk").over(file_window).isNull()).alias(
                "has_surplus"
            ),
        )
    )


def _reassemble_records(chunks: DataFrame) -> DataFrame:
    """Align chunks to record boundaries. Only records that span chunks are moved, each into its own split.

    Chunks with invalid UTF-8 are left intact so that the encoding error is always detected.
    """
    text = F.col("text")
    head_length = F.col("head_length")
    body_length = F.col("body_length")
    states = _resolve_chunk_states(chunks).filter(
        "begins_inside OR ends_inside OR has_surplus"
    )
    after_head = F.substr(text, head_length + 1)
    chunk_parts = materialize(
        Lookup.compute(states, _CHUNK_KEY)
        .join_rare(chunks.filter("is_utf8"))
        .withColumn(
            "text", F.left(text, F.length(text) - F.col("has_surplus").cast("int"))
        )
        .withColumn(
            "head",
            F.when(
                F.col("begins_inside"),
                F.coalesce(_extract_record_remainder(text), text),
            ).otherwise(""),
        )
        .withColumn("head_length", F.length("head"))
        .withColumn(
            "body_length",
            F.when(F.col("ends_inside"), csv_text.complete_records_length(after_head)),
        )
        .withColumn("body_length", F.coalesce(body_length, F.length(after_head)))
        .withColumn("tail", F.substr(after_head, body_length + 1))
        .drop("text")
    )
    # An unclosed quote would pull the rest of the file into one split. Its first fragment yields the same status.
    fragments = F.array(
        F.struct(
            F.nullif("continues", "never_closed").alias("owner"),
            F.col("head").alias("fragment"),
        ),
        F.struct(F.col("chunk").alias("owner"), F.col("tail").alias("fragment")),
    )
    spanning_records = (
        chunk_parts.select("path", "chunk", F.inline(fragments))
        .filter(F.col("owner").isNotNull() & (F.col("fragment") != ""))
        .groupBy(
            "path",
            F.struct(F.col("owner").alias("chunk"), F.lit(True).alias("is_tail")).alias(
                "piece"
            ),
        )
        .agg(
            F.concat_ws(
                "",
                F.sort_array(F.collect_list(F.struct("chunk", "fragment")))["fragment"],
            ).alias("body")
        )
    )
    body_bounds = Lookup.of_stored(
        chunk_parts.select(*_CHUNK_KEY, head_length, body_length), _CHUNK_KEY
    )
    return spanning_records.union(
        body_bounds.join_rare(chunks, "left").select(
            "path",
            F.struct("chunk", F.lit(False).alias("is_tail")),
            F.coalesce(F.substr(text, head_length + 1, body_length), text),
        )
    )


def _prepend_headers(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepend the file's header to every split after the first. Return the splits and one header row per file."""
    body = F.col("body")
    candidate = F.when(
        ~body.rlike(r"\A(?:\r?\n)*+\z"),
        F.struct("piece", csv_text.leading_record(body).alias("text")),
    )
    headers = Lookup.compute(
        bodies.select("path", candidate.alias("header"))
        .groupBy("path")
        .agg(F.min("header").alias("header")),
        ["path"],
    )
    header_prefix = F.when(
        F.col("piece") != F.col("header.piece"), F.col("header.text")
    )
    # The reader already stripped the file's BOM. Add a new one so the parser cannot strip a second from the data.
    text = F.concat_ws("", F.lit(csv_text.BYTE_ORDER_MARK), header_prefix, body)
    # Drop blank splits before the header, unless the whole file is blank.
    splits = headers.join(bodies).filter(
        F.col("header").isNull() | (F.col("piece") >= F.col("header.piece"))
    )
    return splits.select("path", text.alias(TEXT)), headers.table


def _extract_record_remainder(text: Column) -> Column:
    """Return the rest of the record for text that starts inside a quoted field, or null if it is unterminated."""
    return F.substr(csv_text.leading_record(F.concat(F.lit('"'), text)), F.lit(2))
