"""Turning landed download attempts into parsed tables.

A landed attempt is ``(attempt_id, dataset, attempt_no, http_status, content_type, content,
parent_attempt_id, url, ...)``: a JSON envelope pointing at a file, a ZIP archive, a plain
CSV, a sectioned CSV with a preamble, or a two-column daily CSV.

Classification and the choice of attempt are built-in column expressions and aggregations.
Reading JSON envelopes, opening archives and splitting CSV text run in Python, inside tasks
that stream Arrow batches: each task handles the payloads of its own partition, and
everything after that (typing, pivoting, counting, choosing) is Spark.
"""

from __future__ import annotations

import csv
import io
import itertools
import json
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.functions import parse_day, parse_number

# The archive and CSV splitting below runs in Python tasks. Shipping this module's functions
# by value lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Feeds whose downloads are sectioned central-bank group files.
SECTIONED_FEEDS = ("ATABLE_POLICY_INSTRUMENT", "bond_yields_benchmark")
# Feeds whose downloads are two-column daily files renamed by position.
POSITIONAL_FEEDS = ("VIXCLS",)
# Positional names of the two-column daily files.
POSITIONAL_NAMES = ("date", "close")
# Marker line that ends the preamble of a sectioned file.
SECTION_MARKER = "OBSERVATIONS"

# Logical columns per feed: name -> (header names in preference order, required).
LOGICAL_COLUMNS = {
    "18100004": {
        "products": (("Products and product groups",), True),
        "uom": (("UOM",), True),
        "terminated": (("TERMINATED",), True),
    },
    "14100287": {"sex": (("Sex", "Gender"), True)},
    "MEI_CLI": {
        "time": (("TIME_PERIOD", "TIME", "Time period"), True),
        "value": (("OBS_VALUE", "Value", "Observation value"), True),
    },
    "ATABLE_POLICY_INSTRUMENT": {"policy": (("STATIC_ATABLE_V39079", "V39079"), True)},
    "bond_yields_benchmark": {
        "yield_2y": (("BD.CDN.2YR.DQ.YLD",), True),
        "yield_10y": (("BD.CDN.10YR.DQ.YLD",), True),
    },
    "36100434": {
        "naics": (("North American Industry Classification System (NAICS)",), True),
        "seasonal_adjustment": (("Seasonal adjustment",), True),
        "prices": (("Prices",), True),
        "estimates": (("Estimates",), False),
    },
}

RECORD_SCHEMA = "attempt_id bigint, member string, row_no bigint, header array<string>, fields array<string>"
MEMBER_SCHEMA = "attempt_id bigint, position int, name string, size bigint, is_csv boolean, chosen boolean"


def feed_of(dataset: str = "dataset"):
    """The feed id: the dataset text before its first '/'."""
    return F.substring_index(F.col(dataset), "/", 1)


def _ok_status():
    return F.col("http_status").between(200, 299)


# --------------------------------------------------------------------------- classification


def with_kind(payloads: DataFrame) -> DataFrame:
    """``payloads`` with ``kind``: 'json', 'zip' or 'csv' for successful downloads, else NULL."""
    ctype = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    # Bytes that start an archive can't start a JSON object, so archives are told apart first and only other
    # contents are decoded. ISO-8859-1 maps bytes one to one.
    head = F.substring(F.ltrim(F.decode(F.col("content"), "ISO-8859-1"), F.lit(" \t\r\n")), 1, 1)
    kind = (
        F.when(~F.coalesce(_ok_status(), F.lit(False)) | F.col("content").isNull(), F.lit(None).cast("string"))
        .when(ctype.contains("application/json"), F.lit("json"))
        .when(F.hex(F.substring("content", 1, 2)) == "504B", F.lit("zip"))
        .when(head == "{", F.lit("json"))
        .when(ctype.contains("application/zip"), F.lit("zip"))
        .otherwise(F.lit("csv"))
    )
    return payloads.withColumn("kind", kind)


def payload_kinds(payloads: DataFrame) -> DataFrame:
    """``(attempt_id, kind)`` of every landed row."""
    return with_kind(payloads).select("attempt_id", "kind")


def _resolve_envelope(content: bytes | None) -> dict[str, str | None] | None:
    """The link of a JSON envelope, or the reason it has none."""
    if content is None:
        return None
    try:
        envelope = json.loads(content.decode("utf-8"))
    except (ValueError, RecursionError):
        envelope = None
    if not isinstance(envelope, dict):
        return {"link": None, "error": "bad_json"}
    if envelope.get("status") != "SUCCESS":
        return {"link": None, "error": "not_success"}
    links = [envelope[k] for k in ("object", "file") if isinstance(envelope.get(k), str) and envelope[k]]
    return {"link": links[0], "error": None} if links else {"link": None, "error": "no_link"}


def _with_envelope(payloads: DataFrame) -> DataFrame:
    """Rows with ``kind`` get ``link`` and ``error``; both are NULL unless the row is an envelope."""
    kind_type = pa.struct([("link", pa.string()), ("error", pa.string())])
    resolve = F.arrow_udf(
        lambda contents: pa.array([_resolve_envelope(c) for c in contents.to_pylist()], kind_type),
        "link string, error string",
    )
    found = payloads.withColumn("_envelope", resolve(F.when(F.col("kind") == "json", F.col("content"))))
    return found.withColumns({"link": F.col("_envelope.link"), "error": F.col("_envelope.error")}).drop("_envelope")


def envelope_links(payloads: DataFrame) -> DataFrame:
    """``(attempt_id, link, error)`` for JSON envelopes; exactly one of link and error is set."""
    return _with_envelope(with_kind(payloads).where("kind = 'json'")).select("attempt_id", "link", "error")


# --------------------------------------------------------------------------- archive and CSV splitting (Python in tasks)


# What a damaged, truncated, encrypted or unsupported archive, or text that is no CSV, raises.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, csv.Error, OSError, EOFError, NotImplementedError, RuntimeError, ValueError,
)


def _csv_members(content: bytes) -> list[str]:
    """Names of an archive's CSV files in archive order; none for an unreadable archive."""
    try:
        return [name for name in zipfile.ZipFile(io.BytesIO(content)).namelist() if name.lower().endswith(".csv")]
    except UNREADABLE:
        return []


class _CsvSource:
    """The CSV text of one payload, read as a stream as often as needed."""

    def __init__(self, mode: str, content: bytes):
        self.content = content
        self.member = next(iter(_csv_members(content)), None) if mode == "zip" else None
        self.exists = mode != "zip" or self.member is not None
        self.skipped = self._preamble() if mode == "sectioned" else 0

    def lines(self) -> Iterator[str]:
        raw = io.BytesIO(self.content)
        stream = zipfile.ZipFile(raw).open(self.member) if self.member is not None else raw
        text = io.TextIOWrapper(stream, "utf-8", "replace", newline="\n")
        return itertools.islice(text, self.skipped, None)

    def _preamble(self) -> int:
        """How many lines go before the observations: none without a marker, or when nothing follows it."""
        self.skipped = 0
        numbered = enumerate(self.lines(), start=1)
        through_marker = next((n for n, line in numbered if line.strip().strip('"').upper() == SECTION_MARKER), 0)
        return through_marker if next(numbered, None) else 0

    def records(self) -> Iterator[list[str]]:
        csv.field_size_limit(sys.maxsize)
        return (r for r in csv.reader(self.lines()) if r)


def _readable_source(mode: str | None, content: bytes) -> _CsvSource | None:
    """The payload's CSV if all its records parse and none is longer than the header."""
    if mode is None:
        return None
    try:
        source = _CsvSource(mode, content)
        if not source.exists:
            return None
        records = source.records()
        width = len(next(records, []))
        return source if width and all(len(r) <= width for r in records) else None
    except UNREADABLE:
        return None


def _split_records(batches: Iterator[pa.RecordBatch], mode_of) -> Iterator[pa.RecordBatch]:
    out = {k: [] for k in ("attempt_id", "member", "row_no", "header", "fields")}

    def flush():
        batch = pa.RecordBatch.from_pydict(
            dict(out),
            schema=pa.schema(
                [
                    ("attempt_id", pa.int64()),
                    ("member", pa.string()),
                    ("row_no", pa.int64()),
                    ("header", pa.list_(pa.string())),
                    ("fields", pa.list_(pa.string())),
                ]
            ),
        )
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        cols = batch.to_pydict()
        for attempt_id, kind, dataset, content in zip(cols["attempt_id"], cols["kind"], cols["dataset"], cols["content"]):
            source = _readable_source(mode_of(kind, dataset), content)
            if source is None:
                continue
            rows = source.records()
            header = next(rows)
            for n, fields in enumerate(rows, start=1):
                out["attempt_id"].append(attempt_id)
                out["member"].append(source.member)
                out["row_no"].append(n)
                out["header"].append(header)
                out["fields"].append(fields)
                if len(out["row_no"]) >= 4096:
                    yield flush()
    if out["row_no"]:
        yield flush()


def _mode_for_kind(kind, dataset):
    return "zip" if kind == "zip" else ("plain" if kind == "csv" else None)


def _mode_for_feed(kind, dataset):
    feed = dataset.split("/", 1)[0]
    if feed in SECTIONED_FEEDS:
        return "sectioned" if kind == "csv" else None
    return _mode_for_kind(kind, dataset)


def csv_records(payloads: DataFrame, by_feed: bool = False) -> DataFrame:
    """Data records of readable payloads: ``(attempt_id, member, row_no, header, fields)``.

    ZIP payloads read their first CSV member, plain ones their text; with ``by_feed`` the
    central-bank group feeds skip their preamble. Fields are raw text.
    """
    src = with_kind(payloads).where(F.col("kind").isin("zip", "csv")).select("attempt_id", "kind", "dataset", "content")
    mode_of = _mode_for_feed if by_feed else _mode_for_kind
    return src.mapInArrow(lambda it: _split_records(it, mode_of), RECORD_SCHEMA)


def records_to_cells(records: DataFrame) -> DataFrame:
    """One row per data row and header column; empty and missing trailing fields are NULL."""
    cells = records.select("attempt_id", "member", "row_no", "fields", F.posexplode("header").alias("_pos", "column_name"))
    return cells.select(
        "attempt_id",
        "member",
        "row_no",
        (F.col("_pos") + 1).cast("int").alias("column_no"),
        "column_name",
        F.nullif(F.try_element_at("fields", F.col("_pos") + 1), F.lit("")).alias("value"),
    )


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        rows = {k: [] for k in ("attempt_id", "position", "name", "size", "is_csv", "chosen")}
        for attempt_id, content in zip(cols["attempt_id"], cols["content"]):
            try:
                infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
            except UNREADABLE:
                continue
            seen = False
            for pos, info in enumerate(infos, start=1):
                is_csv = info.filename.lower().endswith(".csv")
                rows["attempt_id"].append(attempt_id)
                rows["position"].append(pos)
                rows["name"].append(info.filename)
                rows["size"].append(info.file_size)
                rows["is_csv"].append(is_csv)
                rows["chosen"].append(is_csv and not seen)
                seen = seen or is_csv
        yield pa.RecordBatch.from_pydict(
            rows,
            schema=pa.schema(
                [
                    ("attempt_id", pa.int64()),
                    ("position", pa.int32()),
                    ("name", pa.string()),
                    ("size", pa.int64()),
                    ("is_csv", pa.bool_()),
                    ("chosen", pa.bool_()),
                ]
            ),
        )


def zip_members(payloads: DataFrame) -> DataFrame:
    """Members of every successful ZIP payload in archive order, marking the one parsed."""
    zips = with_kind(payloads).where("kind = 'zip'")
    return zips.select("attempt_id", "content").mapInArrow(_list_members, MEMBER_SCHEMA)


def zip_csv_cells(payloads: DataFrame) -> DataFrame:
    """Cells of the first CSV member of every successful ZIP payload."""
    return records_to_cells(csv_records(with_kind(payloads).where("kind = 'zip'")))


def sectioned_csv_cells(payloads: DataFrame) -> DataFrame:
    """Cells of the observation section of central-bank group downloads with a 'date' column."""
    feeds = payloads.where(feed_of().isin(*SECTIONED_FEEDS))
    recs = csv_records(feeds, by_feed=True).where(F.array_contains("header", "date"))
    return records_to_cells(recs).drop("member")


def positional_csv_rows(payloads: DataFrame) -> DataFrame:
    """Daily closes of two-column CSV downloads, renamed by position: ``(attempt_id, row_no, date, close)``."""
    feeds = payloads.where(feed_of().isin(*POSITIONAL_FEEDS))
    recs = csv_records(feeds, by_feed=True).where(F.size("header") == 2)
    return recs.select(
        "attempt_id",
        "row_no",
        parse_day(F.try_element_at("fields", F.lit(1))).alias("date"),
        parse_number(F.try_element_at("fields", F.lit(2))).alias("close"),
    )


# --------------------------------------------------------------------------- choosing attempts


def _readable(payloads: DataFrame) -> DataFrame:
    """Per landed row: kind, whether a CSV can be read from it, and its failure reason."""
    has_csv = F.arrow_udf(lambda contents: pa.array([bool(c and _csv_members(c)) for c in contents.to_pylist()]), "boolean")
    rows = _with_envelope(with_kind(payloads)).withColumn("_has_csv", has_csv(F.when(F.col("kind") == "zip", F.col("content"))))
    readable = (F.col("kind") == "csv") | ((F.col("kind") == "zip") & F.col("_has_csv"))
    return rows.withColumn("readable", F.coalesce(readable, F.lit(False))).drop("content", "_has_csv")


def chosen_attempts(payloads: DataFrame) -> DataFrame:
    """Per dataset, the first usable attempt in priority order and its source, or the last failure."""
    rows = _readable(payloads)
    linked = (
        rows.where(F.col("parent_attempt_id").isNotNull())
        .groupBy(F.col("parent_attempt_id").alias("attempt_id"), F.col("url").alias("link"))
        .agg(F.min(F.when(F.col("readable"), F.col("attempt_id"))).alias("_linked_id"))
    )
    attempts = rows.where(F.col("attempt_no").isNotNull()).join(linked, ["attempt_id", "link"], "left")
    source = F.when(F.col("readable"), F.col("attempt_id")).when(F.col("link").isNotNull(), F.col("_linked_id"))
    error = (
        F.when(~_ok_status() | F.col("kind").isNull(), F.lit("http_error"))
        .when(F.col("kind") == "json", F.coalesce(F.col("error"), F.lit("link_failed")))
        .when(F.col("kind") == "zip", F.lit("no_csv_member"))
    )
    scored = attempts.select("dataset", "attempt_id", "attempt_no", source.alias("source"), error.alias("_error"))
    per = scored.groupBy("dataset").agg(
        F.min_by(F.struct("attempt_id", "source"), F.when(F.col("source").isNotNull(), F.col("attempt_no"))).alias("_best"),
        F.max_by("_error", "attempt_no").alias("_last_error"),
    )
    return per.select(
        "dataset",
        F.col("_best.attempt_id").alias("attempt_id"),
        F.col("_best.source").alias("source_attempt_id"),
        F.when(F.col("_best").isNull(), F.col("_last_error")).alias("error"),
    )


# --------------------------------------------------------------------------- headers and ingestion


def payload_headers(payloads: DataFrame) -> DataFrame:
    """``(attempt_id, dataset, header)`` of each readable payload, parsed as its feed dictates."""
    heads = with_kind(payloads).where(F.col("kind").isin("zip", "csv")).select("attempt_id", "kind", "dataset", "content")
    return heads.mapInArrow(_split_headers, "attempt_id bigint, dataset string, header array<string>")


def _split_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        found = []
        for attempt_id, kind, dataset, content in zip(cols["attempt_id"], cols["kind"], cols["dataset"], cols["content"]):
            try:
                mode = _mode_for_feed(kind, dataset)
                source = _CsvSource(mode, content) if mode else None
                header = next(source.records(), None) if source and source.exists else None
            except UNREADABLE:
                continue
            if header is not None:
                found.append({"attempt_id": attempt_id, "dataset": dataset, "header": header})
        schema = pa.schema([("attempt_id", pa.int64()), ("dataset", pa.string()), ("header", pa.list_(pa.string()))])
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def _logical_rows(feeds: Mapping[str, Mapping[str, tuple]]):
    """Spark array literal of (feed, logical_column, candidates, required) rows."""
    return F.array(
        *[
            F.struct(
                F.lit(feed).alias("feed"),
                F.lit(name).alias("logical_column"),
                F.array(*[F.lit(c) for c in names]).alias("candidates"),
                F.lit(required).alias("required"),
            )
            for feed, cols in feeds.items()
            for name, (names, required) in cols.items()
        ]
    )


def _conform(heads: DataFrame) -> DataFrame:
    """Logical-column resolution for ``(attempt_id, dataset, header)`` rows."""
    spec = heads.withColumn("_feed", feed_of()).select(
        "attempt_id", "header", "_feed", F.inline(_logical_rows(LOGICAL_COLUMNS))
    ).where(F.col("_feed") == F.col("feed"))
    present = F.filter("candidates", lambda c: F.array_contains(F.col("header"), c))
    return spec.select(
        "attempt_id",
        "logical_column",
        F.try_element_at(present, F.lit(1)).alias("source_column"),
        (F.col("required") & F.try_element_at(present, F.lit(1)).isNull()).alias("missing"),
    )


def csv_column_conform(payloads: DataFrame) -> DataFrame:
    """Which header column serves each logical column of a payload's feed, and which are missing."""
    return _conform(payload_headers(payloads))


def ingest_landed_payloads(payloads: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Parse each dataset's chosen source by its feed.

    Returns ``(report, records)``: the per-dataset report ``(dataset, attempt_id,
    source_attempt_id, kind, data_rows, error)`` and the parsed records of error-free
    datasets, tagged with ``dataset``, ``source_attempt_id`` and ``fetched_at``.

    With ``materialize`` the attempt choice and the parsed records are checkpointed (under the
    session's checkpoint folder), so archives are listed and split once even though the
    report, the header check and the records all read them.
    """
    chosen = chosen_attempts(payloads)
    if materialize:
        chosen = chosen.checkpoint()
    # A linked download belongs to the dataset of its envelope; parse it under that dataset's feed.
    src_rows = payloads.drop("dataset").join(
        chosen.where(F.col("source_attempt_id").isNotNull()).select(
            F.col("source_attempt_id").alias("attempt_id"), "dataset"
        ),
        "attempt_id",
    )
    records = csv_records(src_rows, by_feed=True)
    feed = F.substring_index(F.col("dataset"), "/", 1)
    recs = records.join(src_rows.select("attempt_id", "dataset", "fetched_at"), "attempt_id")
    recs = recs.where(
        ~feed.isin(*SECTIONED_FEEDS) | F.array_contains("header", "date")
    ).where(~feed.isin(*POSITIONAL_FEEDS) | (F.size("header") == 2))
    if materialize:
        recs = recs.checkpoint()
    counts = recs.groupBy("attempt_id").agg(F.count(F.lit(1)).alias("_rows"))
    # A source without data rows is a parse error whatever its header, so the header check
    # only needs the headers carried by the parsed records.
    heads = recs.groupBy("attempt_id", "dataset").agg(F.first("header").alias("header"))
    missing = _conform(heads).where("missing").select("attempt_id").distinct().withColumn("_missing", F.lit(True))
    kinds = payload_kinds(payloads).withColumnRenamed("attempt_id", "source_attempt_id")
    report = (
        chosen.join(kinds, "source_attempt_id", "left")
        .join(counts.withColumnRenamed("attempt_id", "source_attempt_id"), "source_attempt_id", "left")
        .join(missing.withColumnRenamed("attempt_id", "source_attempt_id"), "source_attempt_id", "left")
    )
    err = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("parse_error"))
        .when(F.coalesce(F.col("_missing"), F.lit(False)), F.lit("missing_column"))
    )
    report = report.select(
        "dataset",
        "attempt_id",
        "source_attempt_id",
        "kind",
        F.when(err.isNull(), F.col("_rows")).otherwise(F.lit(0)).cast("long").alias("data_rows"),
        err.alias("error"),
    )
    good = report.where(F.col("error").isNull()).select("dataset")
    parsed = recs.join(good, "dataset", "left_semi").select(
        "dataset", F.col("attempt_id").alias("source_attempt_id"), "fetched_at", "row_no", "header", "fields"
    )
    return report, parsed


def write_parsed_tables(parsed: DataFrame, report: DataFrame, out_dir: str) -> None:
    """Writes one text table per feed under ``out_dir/parsed/<feed>`` and the failure report
    under ``out_dir/failures``; both are overwritten on rerun. A feed all of whose datasets failed gets an
    empty table, so that no rows of an earlier run stay.

    A feed table's columns are the union of its payloads' header names, in header order; a
    row lacking a column gets NULL, and a name repeated in one header takes its first field.
    The records are checkpointed once before the per-feed writes, so each write reads stored
    rows instead of re-deriving them. The list of header names per feed is small and read on
    the driver.
    """
    import os

    feeds = parsed.withColumn("feed", F.substring_index("dataset", "/", 1)).checkpoint()
    names = (
        feeds.select("feed", F.posexplode("header").alias("pos", "h"))
        .groupBy("feed", "h")
        .agg(F.min("pos").alias("pos"))
        .orderBy("feed", "pos", "h")
        .collect()
    )
    known = report.select(feed_of().alias("feed")).distinct().collect()
    by_feed: dict[str, list[str]] = {r["feed"]: [] for r in known}
    for r in names:
        by_feed.setdefault(r["feed"], []).append(r["h"])
    for feed, cols in by_feed.items():
        fields = []
        for c in cols:
            pos = F.array_position("header", F.lit(c))
            fields.append(F.nullif(F.when(pos > 0, F.try_element_at("fields", pos.cast("int"))), F.lit("")).alias(c))
        table = feeds.where(F.col("feed") == feed).select("dataset", "source_attempt_id", "fetched_at", "row_no", *fields)
        table.write.mode("overwrite").parquet(os.path.join(out_dir, "parsed", feed))
    report.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "failures"))
