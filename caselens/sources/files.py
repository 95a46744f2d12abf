"""File sources and sinks: page folders, listing JSON, case CSV files, JSON
lines, the append-only page store and the failure log.

Sinks write directories of part files so that every executor writes its own
share in parallel; the CSV sinks put a UTF-8 byte-order mark in front of each
header so spreadsheet tools read the Chinese text correctly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.session import hadoop_fs, stored

BOM = "\ufeff"  # UTF-8 byte-order mark

# Names that saved listings use for their fields.
LISTING_NAMES = {"case_no": "案号", "court": "受理法院", "judgment_date": "裁判日期", "list_title": "列表标题", "link": "链接"}

# Column names of the published case table.
CASE_NAMES = {
    "case_no": "案号", "cause": "案由", "claim_amount": "诉请标的额", "judgment_amount": "判决标的额",
    "support_rate": "标的支持率", "outcome": "是否胜诉", "court": "受理法院", "province": "所在省份",
    "trial_days": "审理天数", "defendant_absent": "被告是否缺席", "esign_validity": "是否明确论述腾讯电子签效力",
    "plaintiff_counsel": "原告有无代理", "public_notice": "法院有无公告送达", "title": "文书标题",
    "claim_snippet": "raw_标的片段", "exported_at": "导出时间",
}

LISTING_SCHEMA = ", ".join(f"{c} string" for c in LISTING_NAMES)
SAVED_SCHEMA = ", ".join(f"`{c}` string" for c in (*LISTING_NAMES, *LISTING_NAMES.values()))


def with_published_names(cases: DataFrame) -> DataFrame:
    """A case table under its published Chinese column names."""
    return cases.withColumnsRenamed(CASE_NAMES)


def _listing_fields(entry: str) -> list[Column]:
    """The fields of a saved entry, under either kind of name."""
    return [F.coalesce(F.col(f"{entry}.{c}"), F.col(f"{entry}.{saved}")).alias(c) for c, saved in LISTING_NAMES.items()]


# -- sources -----------------------------------------------------------------
def read_pages(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """One row per HTML file of a folder (not recursive), keyed by base name.

    Invalid UTF-8 is replaced rather than failing the read, and CR LF and
    lone CR become LF as a text reader would give them."""
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "\r\n?", "\n")
    return raw.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("source_file"),
        F.col("path").alias("url"),
        text.alias("html"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("stored_at"),
    )


def _split_offsets(lines: DataFrame, value: Column) -> DataFrame:
    """For each split of each file, the sum of ``value`` over the splits before
    it.  One row for each split, so a file's window is short."""
    sums = lines.groupBy("file", "split").agg(F.sum(value).alias("sum"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("file", "split", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the lines of each split into pieces that end between two entries
    of the array, numbered from 0; the last piece of a split may go on in the
    next one."""
    split, held, number, depth, begun = None, [], 0, 0, False
    out: list[tuple] = []

    def end() -> None:
        if split is not None:
            out.append((*split, number, "\n".join(held), depth, False))

    for batch in batches:
        for file, at, before, change, value in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "before", "change", "value"))):
            if (file, at) != split:
                end()
                split, held, number, depth, begun = (file, at), [], 0, before, at > 0
            if value.strip():
                # What follows the end of the array spoils the count of brackets for good.
                depth -= 1 << 40 if begun and depth == 0 else 0
                begun = True
            held.append(value)
            depth += change
            if depth == 1:
                out.append((*split, number, "\n".join(held), depth, True))
                held, number = [], number + 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["file", "split", "number", "value", "depth", "whole"])
            out.clear()
    end()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["file", "split", "number", "value", "depth", "whole"])


def _array_entries(lines: DataFrame, *keep: str) -> DataFrame:
    """The entries of listing files, each a JSON array, from their lines.

    A JSON string never holds a line break, so every line can be read by
    itself: brackets outside strings give the depth at each line, summed first
    over the splits and then inside them.  Entries get their ordinals by the
    same two steps, so many tasks share one large file.  A file without line
    breaks is one line and one task."""
    outside = F.regexp_replace("value", r'"(?:[^"\\]|\\.)*+"', "")
    closed = F.regexp_replace(outside, r"[^\[{]", "")
    change = F.length(closed) - F.length(F.regexp_replace(outside, r"[^\]}]", ""))
    lines = lines.select(*keep, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value", change.cast("long").alias("change"))
    files = lines.select("file", *keep).distinct()
    # One row for each split of the files, about one in 100 MB.
    placed = lines.join(F.broadcast(_split_offsets(lines, F.col("change"))), ["file", "split"])
    kind = "file string, split long, number long, value string, depth long, whole boolean"
    pieces = stored(placed.select("file", "split", "before", "change", "value").mapInArrow(_pieces, kind), "listing-pieces")
    offsets = _split_offsets(pieces, F.col("whole").cast("long"))
    parts = F.sort_array(F.collect_list(F.struct("split", "value", "depth")))
    # A piece that was cut by a split is put together again.
    whole = pieces.join(F.broadcast(offsets), ["file", "split"]).groupBy("file", (F.col("before") + F.col("number")).alias("piece")).agg(parts.alias("parts"))
    text = F.trim(F.regexp_replace(F.array_join(F.transform("parts", lambda x: x["value"]), "\n"), r"^\s+|\s+$", ""))
    whole = whole.select("file", "piece", F.col("parts")[0]["split"].alias("split"), F.element_at("parts", -1)["depth"].alias("depth"), text.alias("text"))
    # The first piece opens the array and the last one closes it.
    first, last = F.col("piece") == 0, F.col("depth") == 0
    inner = F.when(first & ~F.col("text").startswith("["), F.lit(None)).when(last & ~F.col("text").endswith("]"), F.lit(None)).otherwise(F.col("text"))
    inner = F.when(first, F.regexp_replace(inner, r"^\[\s*", "")).otherwise(inner)
    inner = F.when(last, F.regexp_replace(inner, r"\s*\]$", "")).otherwise(inner)
    bare = F.regexp_replace(inner, r"^,|,$", "")
    commas = F.length(inner) - F.length(bare)
    entries = F.from_json(F.concat(F.lit("["), bare, F.lit("]")), "array<string>")
    parsed = stored(whole.select("file", "piece", "split", "depth", entries.alias("a"), commas.alias("commas")), "listing-entries")
    filled = F.count_if(F.size("a") > 0)
    sound = parsed.groupBy("file").agg((F.count_if(F.col("a").isNull()) == 0).alias("read"), (F.count_if(F.col("depth") == 0) == 1).alias("closed"),
                                       (F.sum("commas") == F.greatest(filled - 1, F.lit(0))).alias("parted"))
    bad = files.join(sound.filter("read and closed and parted"), "file", "left_anti").select("file").first()
    if bad:
        raise ValueError(f"{bad.file} is not a JSON array")
    counted = parsed.join(F.broadcast(_split_offsets(parsed, F.size("a"))), ["file", "split"])
    upto = F.coalesce(F.sum(F.size("a")).over(Window.partitionBy("file", "split").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    elems = counted.withColumn("before", F.col("before") + upto).join(F.broadcast(files), "file").select(*keep, "before", F.posexplode("a").alias("i", "e"))
    obj = F.when(F.trim(F.col("e")).startswith("{"), F.from_json(F.col("e"), SAVED_SCHEMA))
    return elems.select(*keep, (F.col("before") + F.col("i") + 1).cast("bigint").alias("ordinal"), obj.alias("o")).select(*keep, "ordinal", *_listing_fields("o"))


def read_listing_json(spark: SparkSession, path: str) -> DataFrame:
    """A listing saved as one JSON array.  Every element uses up a 1-based
    ordinal; an element that is not an object gives a row of NULLs.  Fields may
    have English names or those of ``LISTING_NAMES``.  Anything but an array
    fails the read."""
    return _array_entries(spark.read.text(path))


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listings of all crawl runs below ``folder``, as ``write_listing_files``
    saves them, with their ``run_id``; read like ``read_listing_json``."""
    return _array_entries(spark.read.schema("value string, run_id bigint").text(folder), "run_id")


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """A large listing saved as JSON lines, one entry per line with its
    ordinal stored, so it splits across executors instead of being one
    document.  Lines that do not parse give NULL fields and keep no ordinal
    and are dropped."""
    schema = f"ordinal bigint, {LISTING_SCHEMA}"
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    return df.filter(F.col("ordinal").isNotNull())


def read_cases_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported case table: all strings, header row, multi-line quoted
    cells, blanks kept as empty strings.  Published Chinese column names become
    the English ones that the reports read."""
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )
    english = {published: c for c, published in CASE_NAMES.items()}
    names = [english.get(c.lstrip(BOM), c.lstrip(BOM)) for c in df.columns]
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in zip(df.columns, names)])


# -- sinks -------------------------------------------------------------------
def write_csv(df: DataFrame, path: str, order_by=None, single_file: bool = False, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a byte-order mark, header and minimal quoting; values
    keep their spaces and blanks are written as empty fields.

    ``single_file`` is for report tables, whose size is bounded by their
    group count; a case table is written as sorted part files."""
    out = df.toDF(*[(BOM + c) if i == 0 else c for i, c in enumerate(df.columns)])
    if order_by:
        out = out.orderBy(*[(BOM + c) if c == df.columns[0] else c for c in ([order_by] if isinstance(order_by, str) else order_by)])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def write_json(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """UTF-8 JSON lines with non-ASCII characters written as they are."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.option("encoding", "UTF-8").option("ignoreNullFields", "false").json(path)


def write_listing_files(listings: DataFrame, folder: str) -> None:
    """Save each run's listing (``run_id``, ``ordinal`` from 1 without gaps,
    and the fields) as one UTF-8 file with one JSON array, below
    ``run_id=<id>``.  Entries are written one by one in their order, so a long
    listing needs no more memory than a short one."""
    # Read from a table, the entries have no partitioning of their own that could stand in for the one below.
    listings = stored(listings, "listings")
    last = F.broadcast(listings.groupBy("run_id").agg(F.max("ordinal").alias("last")))  # one row for each run
    entry = F.to_json(F.struct(*[F.col(c).alias(saved) for c, saved in LISTING_NAMES.items()]))
    line = F.concat(F.when(F.col("ordinal") == 1, "[").otherwise(","), entry, F.when(F.col("ordinal") == F.col("last"), "]").otherwise(""))
    rows = listings.join(last, "run_id").select("run_id", "ordinal", line.alias("value"))
    rows.repartition("run_id").sortWithinPartitions("run_id", "ordinal").select("value", "run_id").write.partitionBy("run_id").text(folder)


def append_pages(pages: DataFrame, store: str) -> None:
    """Add accepted pages to the page store.  The store only grows: nothing
    is rewritten, and a re-acquired stub leaves two rows whose larger copy
    readers use."""
    pages.select("source_file", "url", "html", "size_bytes", "stored_at").write.mode("append").parquet(store)


def append_failures(failures: DataFrame, log: str) -> None:
    """Append ``url<TAB>list_title`` lines for failed entries."""
    line = F.concat_ws("\t", F.col("url"), F.coalesce(F.col("list_title"), F.lit("")))
    failures.select(line.alias("value")).write.mode("append").text(log)


# -- versioned tables ----------------------------------------------------------
CURRENT = "_CURRENT"


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder a versioned table's readers use, or None before the first
    publish."""
    fs, pointer = hadoop_fs(spark, f"{root.rstrip('/')}/{CURRENT}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        name = reader.readLine()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name.strip()}"


def publish_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and switch
    readers to it in one step.

    The data goes to a fresh folder first; then a pointer file is written
    beside it under a temporary name and renamed over ``_CURRENT``.  A rename
    within one folder is atomic, so readers see the old or the new version,
    never a mix.  Old versions stay until the owner removes them."""
    root = root.rstrip("/")
    name = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{name}")
    fs, tmp = hadoop_fs(spark, f"{root}/.{CURRENT}.{name}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(name.encode("utf-8")))
    finally:
        out.close()
    _, pointer = hadoop_fs(spark, f"{root}/{CURRENT}")
    jvm = spark.sparkContext._jvm
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(tmp, pointer, opts)
    return f"{root}/{name}"


def read_version(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)
