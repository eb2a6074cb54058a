"""CSV lines are split and placed as Python's own csv module does it."""

from __future__ import annotations

import csv

import pytest

from subsight.sources.csv_lines import parse_install_exports, parse_payment_reports


def fields(line, sep):
    try:
        return next(csv.reader([line], delimiter=sep, strict=True))
    except csv.Error:
        return None


def expected(lines, prefix, sep, wanted, required):
    """(file, line_no) -> texts of the wanted headers, and the keys of quarantined lines."""
    files = {}
    for name, no, line in {tuple(r) for r in lines}:
        if name.startswith(prefix) and line:
            files.setdefault(name, {})[no] = fields(line, sep)
    rows, bad = {}, set()
    for name, body in files.items():
        header = [h.strip().lower().replace(" ", "_") for h in body.get(1) or []]
        for no, values in body.items():
            if not all(r in header for r in required):
                bad.add((name, no))
            elif no > 1 and (values is None or len(values) != len(header)):
                bad.add((name, no))
            elif no > 1:
                rows[name, no] = tuple(values[header.index(w)] or None if w in header else None for w in wanted)
    return rows, bad


def check(parsed, columns, want):
    rows, bad = parsed
    assert {(r.file_name, r.line_no): tuple(r[c] for c in columns) for r in rows.collect()} == want[0]
    assert {(r.file_name, r.line_no) for r in bad.collect()} == want[1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landed_files(spark, request, folder):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/csv_lines.parquet").select("file_name", "line_no", "line")
    lines = table.collect()
    check(parse_payment_reports(table), ["payment_id", "status", "package", "email", "app"],
          expected(lines, "ReportPayments.", ";", ["id_платежа", "статус", "пакет", "e-mail_оплаты", "приложение"], ["id_платежа"]))
    rows, bad = expected(lines, "installations.", ",", ["tracker_name", "profile_id"], ["tracker_name", "profile_id"])
    rows = {k: tuple(None if x in ("null", "None", "N/A") else x for x in v) for k, v in rows.items()}
    check(parse_install_exports(table), ["tracker_name", "profile_id"], (rows, bad))


def test_quotes_headers_and_bad_lines(spark):
    # Lines made up for this test.
    texts = {
        "installations.a": [" Profile_ID ,x,TRACKER_NAME", '"p,1",,"say ""hi"""', "p2,,N/A", "", "p3,", '"open,,t', '"a"b,,t', 'c"d,"",t'],
        "installations.b": ["profile_id,other", "p,t"],
        "other.c": ["profile_id,tracker_name", "p,t"],
    }
    lines = spark.createDataFrame([(f, i + 1, x) for f, xs in texts.items() for i, x in enumerate(xs)],
                                  "file_name string, line_no int, line string")
    rows, bad = parse_install_exports(lines.union(lines))
    assert sorted((r.line_no, r.profile_id, r.tracker_name) for r in rows.collect()) == [
        (2, "p,1", 'say "hi"'), (3, "p2", None), (8, 'c"d', "t")]
    assert sorted((r.file_name, r.line_no, r.reason) for r in bad.collect()) == [
        ("installations.a", 5, "field count"), ("installations.a", 6, "misplaced quote"), ("installations.a", 7, "misplaced quote"),
        ("installations.b", 1, "no usable header"), ("installations.b", 2, "no usable header")]
    assert parse_payment_reports(lines.limit(0))[0].count() == 0
