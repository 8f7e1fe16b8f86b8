"""Payload classification, envelopes, archives and CSV splitting on small made-up downloads.

Every payload below is invented for the test: envelopes, archives and CSV texts that mimic
the shapes providers return, including broken ones.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stressline.sources import payloads as P

SCHEMA = (
    "attempt_id bigint, dataset string, attempt_no int, method string, url string, http_status int, "
    "content_type string, content binary, fetched_at timestamp, parent_attempt_id bigint"
)
T0 = datetime(2026, 7, 1, 12, 0, 0)


def _zip(*members: tuple[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def _row(attempt_id, dataset, attempt_no, status, ctype, content, parent=None, url=None):
    return (attempt_id, dataset, attempt_no, "GET", url or f"https://example.invalid/{attempt_id}", status, ctype, content, T0, parent)


@pytest.fixture(scope="module")
def landed(spark):
    stat_csv = "REF_DATE,GEO,Sex,VALUE\n2020-01,Alpha,Both sexes,5.5\n2020-02,Alpha,Both sexes,\n"
    rows = [
        # dataset 14100287/A: envelope typed text/plain with leading blanks, linked zip (readme first)
        _row(1, "14100287/A", 1, 200, "text/plain", b'  \n{"status": "SUCCESS", "object": "", "file": "https://example.invalid/dl/a.zip"}'),
        _row(2, "14100287/A", None, 200, "application/zip", _zip(("README.txt", "hi"), ("data.CSV", stat_csv), ("meta.csv", "x,y\n1,2\n")), parent=1, url="https://example.invalid/dl/a.zip"),
        _row(3, "14100287/A", 2, 200, "text/csv", stat_csv.encode()),
        # dataset 18100004/B: 404, then a FAILED envelope, then an archive without CSV
        _row(4, "18100004/B", 1, 404, "text/html", b"<html>Not Found</html>"),
        _row(5, "18100004/B", 2, 200, "application/json", b'{"status": "FAILED", "object": "table locked"}'),
        _row(6, "18100004/B", 3, 200, "application/octet-stream", _zip(("README.txt", "no data"))),
        # dataset 36100434/C: envelope with empty links, then one whose link download is missing
        _row(7, "36100434/C", 1, 200, "application/json", b'{"status": "SUCCESS", "object": ""}'),
        _row(8, "36100434/C", 2, 200, "application/json", b'{"status": "SUCCESS", "object": "https://example.invalid/dl/gone.zip"}'),
        # sectioned group file with a preamble and a marker; and one whose marker is the last line
        _row(9, "bond_yields_benchmark/D", 1, 200, "text/csv", b'"TERMS"\n"x"\n\n"OBSERVATIONS"\n"date","BD.CDN.2YR.DQ.YLD"\n"2024-01-02","3.1"\n"2024-01-03",""\r\n'),
        _row(10, "ATABLE_POLICY_INSTRUMENT/E", 1, 200, "text/csv", b'"date","V39079"\n"2024-01-02","5.0"\n"OBSERVATIONS"'),
        # two-column daily file with a holiday mark, and one with three columns
        _row(11, "VIXCLS/F", 1, 200, "text/csv", b"observation_date,VIXCLS\n2024-01-02,13.2\n2024-01-03,.\nbad,1\n"),
        _row(12, "VIXCLS/G", 1, 200, "text/csv", b"DATE,VIXCLS,EXTRA\n2024-01-02,13.2,1\n"),
        # a record longer than its header makes the archive unreadable
        _row(13, "14100287/H", 1, 200, "application/zip", _zip(("t.csv", "a,b\n1,2\n1,2,3\n"))),
        # not JSON at all although typed as JSON
        _row(14, "18100004/I", 1, 200, "application/json", b"<html>oops</html>"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _d(df, key="attempt_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_kinds(landed):
    k = {i: r["kind"] for i, r in _d(P.payload_kinds(landed)).items()}
    assert k[1] == "json" and k[2] == "zip" and k[3] == "csv" and k[4] is None
    assert k[6] == "zip" and k[14] == "json" and k[9] == "csv"


def test_envelopes(landed):
    e = _d(P.envelope_links(landed))
    assert e[1]["link"] == "https://example.invalid/dl/a.zip" and e[1]["error"] is None
    assert e[5]["error"] == "not_success" and e[7]["error"] == "no_link" and e[14]["error"] == "bad_json"
    assert all((r["link"] is None) != (r["error"] is None) for r in e.values())


def test_zip_members_mark_first_csv_in_archive_order(landed):
    m = sorted((r["attempt_id"], r["position"], r["name"], r["is_csv"], r["chosen"]) for r in P.zip_members(landed).collect())
    assert (2, 1, "README.txt", False, False) in m
    assert (2, 2, "data.CSV", True, True) in m
    assert (2, 3, "meta.csv", True, False) in m
    assert [x for x in m if x[0] == 6] == [(6, 1, "README.txt", False, False)]


def test_zip_cells(landed):
    cells = P.zip_csv_cells(landed).collect()
    ids = {r["attempt_id"] for r in cells}
    assert ids == {2}  # 6 has no CSV member, 13 has an over-long record
    got = {(r["row_no"], r["column_name"]): r["value"] for r in cells}
    assert got[(1, "VALUE")] == "5.5" and got[(2, "VALUE")] is None and got[(1, "Sex")] == "Both sexes"
    assert {r["member"] for r in cells} == {"data.CSV"}


def test_sectioned_cells(landed):
    cells = P.sectioned_csv_cells(landed).collect()
    d9 = {(r["row_no"], r["column_name"]): r["value"] for r in cells if r["attempt_id"] == 9}
    assert d9 == {(1, "date"): "2024-01-02", (1, "BD.CDN.2YR.DQ.YLD"): "3.1", (2, "date"): "2024-01-03", (2, "BD.CDN.2YR.DQ.YLD"): None}
    # The marker is the last line, so the whole text is the CSV; the marker line is a data row.
    d10 = [(r["row_no"], r["column_name"], r["value"]) for r in cells if r["attempt_id"] == 10]
    assert (1, "V39079", "5.0") in d10 and (2, "date", "OBSERVATIONS") in d10 and (2, "V39079", None) in d10


def test_positional_rows(landed):
    rows = sorted((r["attempt_id"], r["row_no"], str(r["date"]), r["close"]) for r in P.positional_csv_rows(landed).collect())
    assert rows == [(11, 1, "2024-01-02", 13.2), (11, 2, "2024-01-03", None), (11, 3, "None", 1.0)]


def test_chosen_attempts(landed):
    c = _d(P.chosen_attempts(landed), "dataset")
    assert c["14100287/A"]["attempt_id"] == 1 and c["14100287/A"]["source_attempt_id"] == 2 and c["14100287/A"]["error"] is None
    assert c["18100004/B"]["attempt_id"] is None and c["18100004/B"]["error"] == "no_csv_member"
    assert c["36100434/C"]["error"] == "link_failed"
    assert c["18100004/I"]["error"] == "bad_json"
    # Readable at the CSV level; the over-long record only shows when parsing.
    assert c["14100287/H"]["source_attempt_id"] == 13


def test_column_conform(landed):
    rows = {(r["attempt_id"], r["logical_column"]): (r["source_column"], r["missing"]) for r in P.csv_column_conform(landed).collect()}
    assert rows[(2, "sex")] == ("Sex", False)
    assert rows[(3, "sex")] == ("Sex", False)
    assert (10, "policy") in rows and rows[(10, "policy")] == ("V39079", False)


def test_ingest_report(landed):
    report, parsed = P.ingest_landed_payloads(landed)
    r = _d(report, "dataset")
    assert r["14100287/A"]["data_rows"] == 2 and r["14100287/A"]["kind"] == "zip" and r["14100287/A"]["error"] is None
    assert r["14100287/H"]["error"] == "parse_error" and r["14100287/H"]["data_rows"] == 0
    assert r["VIXCLS/G"]["error"] == "parse_error"
    assert r["VIXCLS/F"]["data_rows"] == 3
    assert r["18100004/B"]["error"] == "no_csv_member"
    assert {x["dataset"] for x in parsed.select("dataset").distinct().collect()} == {
        "14100287/A", "VIXCLS/F", "ATABLE_POLICY_INSTRUMENT/E"}
    assert r["bond_yields_benchmark/D"]["error"] == "missing_column"  # a group file without its 10-year yield


def test_parsed_tables_are_written_per_feed(spark, landed):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report, parsed = P.ingest_landed_payloads(landed)
    P.write_parsed_tables(parsed, report, out)
    stat = spark.read.parquet(os.path.join(out, "parsed", "14100287"))
    assert stat.columns == ["dataset", "source_attempt_id", "fetched_at", "row_no", "REF_DATE", "GEO", "Sex", "VALUE"]
    rows = sorted((r["row_no"], r["VALUE"]) for r in stat.collect())
    assert rows == [(1, "5.5"), (2, None)]
    vix = spark.read.parquet(os.path.join(out, "parsed", "VIXCLS"))
    assert vix.count() == 3 and set(vix.select("dataset").distinct().collect()[0]) == {"VIXCLS/F"}
    failures = {r["dataset"] for r in spark.read.parquet(os.path.join(out, "failures")).collect()}
    assert {"18100004/B", "36100434/C", "14100287/H", "VIXCLS/G"} <= failures
    assert "14100287/A" not in failures


def _cells(spark, content, ctype="text/csv", dataset="bond_yields_benchmark/Z", build=P.sectioned_csv_cells):
    rows = [_row(1, dataset, 1, 200, ctype, content), _row(2, dataset, 1, 200, "text/csv", b"date,a\n2024-01-02,7\n")]
    return {r.attempt_id: r.value for r in build(spark.createDataFrame(rows, SCHEMA)).where("column_no = 2 and row_no = 1").collect()}


def test_marker_before_a_final_newline_is_the_last_line(spark):
    assert _cells(spark, b"date,a\n2024-01-02,5\nOBSERVATIONS\n") == {1: "5", 2: "7"}


def test_long_fields_are_read_whole(spark):
    assert _cells(spark, b"date,a\n2024-01-02," + b"x" * 200_000 + b"\n")[1] == "x" * 200_000


def test_a_damaged_archive_spoils_nothing_else(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("t.csv", "date,a\n" + "2024-01-02,5\n" * 500)
    damaged = bytearray(buf.getvalue())
    damaged[45:60] = b"\xff" * 15
    good = _row(2, "18100004/A", 1, 200, "application/zip", _zip(("t.csv", "date,a\n2024-01-02,7\n")))
    landed = spark.createDataFrame([_row(1, "18100004/A", 1, 200, "application/zip", bytes(damaged)), good], SCHEMA)
    assert {r.attempt_id for r in P.zip_csv_cells(landed).collect()} == {2}


def test_envelopes_are_read_strictly(spark):
    envelopes = [
        (b'{"status": "SUCCESS", "object": 5, "file": "f"}', ("f", None)),
        (b'{"status": "SUCCESS", "object": {"a": 1}}', (None, "no_link")),
        (b'{"status": "SUCCESS", "object": "o"} more', (None, "bad_json")),
        (b'{"status": "SUCCESS", "object": "\xff"}', (None, "bad_json")),
        (b"[1]", (None, "bad_json")),
    ]
    rows = [_row(i, "d/A", 1, 200, "application/json", content) for i, (content, _) in enumerate(envelopes)]
    found = P.envelope_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.attempt_id: (r.link, r.error) for r in found} == {i: expected for i, (_, expected) in enumerate(envelopes)}


def test_a_feed_without_good_rows_loses_its_old_table(spark, landed, tmp_path):
    for keep in (True, False):
        now = landed if keep else landed.withColumn("http_status", F.when(F.col("dataset").startswith("VIXCLS"), 500).otherwise(F.col("http_status")))
        report, parsed = P.ingest_landed_payloads(now)
        P.write_parsed_tables(parsed, report, str(tmp_path))
        assert spark.read.parquet(str(tmp_path / "parsed" / "VIXCLS")).count() == (3 if keep else 0)
