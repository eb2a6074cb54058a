"""CSV readers, the strict cell write, the sheet matrix and display order, on hand-made files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from subsight.operators.attribution import install_map
from subsight.operators.merge import metric_matrix, upsert_known_cells
from subsight.sources.csv_files import read_installs_csv, read_payments_csv
from subsight.sources.sinks import for_display

HEADER = ("№;ID платежа;Сумма;Статус;Дата;ID пакета;Пакет;ID пользователя;E-mail оплаты;Девайс оплаты;"
          "Причина отказа;Возврат;Сумма возврата;ID подписки;Платформа;Приложение;Тип платежа;Промо")


def test_plain_payment_csv(spark):
    # Made-up payments for the test.
    body = ["1;p-1;1,00;Успешно;2025-03-01 10:00:00;7;Basic [7];;a@example.com;00000000000000a1;;;;11;android;"
            "ANDROID | Store;Первичный;1",
            "2;p-2;250.00;Отказ;n/a;7;Basic [7];5;a@example.com;;Нет денег;;;11;android;WEB;Автоплатеж;0"]
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "ReportPayments.2025-03-01.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER] + body) + "\n")
    rows = {r["payment_id"]: r for r in read_payments_csv(spark, folder).collect()}
    assert rows["p-1"]["amount"] == Decimal("1.00") and rows["p-1"]["promo"] == 1
    assert rows["p-1"]["paid_at"] == dt.datetime(2025, 3, 1, 10) and rows["p-1"]["user_id"] is None
    assert rows["p-2"]["paid_at"] is None and rows["p-2"]["decline_reason"] == "Нет денег"
    assert rows["p-2"]["device_id"] is None and rows["p-2"]["export_file"] == "ReportPayments.2025-03-01.csv"


def test_install_csv_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="inst-")
    with open(os.path.join(folder, "installs.csv"), "w", encoding="utf-8") as f:
        f.write("tracker_name,profile_id\nA,d1\nnull,d2\nB,d1\nN/A,d3\nC,d2\n")
    df = read_installs_csv(spark, folder)
    m = {r["profile_id"]: (r["tracker_name"], r["install_rows"]) for r in install_map(df).collect()}
    assert m == {"d1": ("A", 2), "d2": (None, 2), "d3": (None, 1)}


def test_strict_cells_and_matrix(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    ddl = "account_id long, date date, metric string, value string"
    sheet = spark.createDataFrame([(1, d1, "a", "1"), (1, d1, "b", "2"), (1, d2, "a", "3")], ddl)
    ok = upsert_known_cells(sheet, spark.createDataFrame([(1, d2, "b", "9")], ddl))
    assert {(r["date"], r["metric"]): r["action"] for r in ok.collect()}[(d2, "b")] == "written"
    with pytest.raises(ValueError):
        upsert_known_cells(sheet, spark.createDataFrame([(1, dt.date(2025, 1, 3), "a", "1")], ddl))
    wide = metric_matrix(sheet, [d1, d2]).orderBy("metric").collect()
    assert [tuple(r) for r in wide] == [(1, "a", "1", "3"), (1, "b", "2", None)]


def test_display_order(spark):
    df = spark.createDataFrame([("x", Decimal("1.00"), 1), ("y", Decimal("5.00"), 2), ("z", Decimal("5.00"), 3)],
                               "tracker_name string, revenue decimal(28,2), payments long")
    assert [r[0] for r in for_display(df, "tracker_revenue").collect()] == ["y", "z", "x"]


def test_exclusion_notes_from_text_files(spark, sf01):
    from subsight.sources.notes import exclusion_pairs, read_exclusion_text
    from tests.compare import spark_rows
    notes = spark.read.parquet(f"{sf01}/exclusion_notes.parquet")
    folder = tempfile.mkdtemp(prefix="notes-")
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(r["line"] for r in notes.orderBy("note_id").collect()) + "\n")
    assert spark_rows(exclusion_pairs(read_exclusion_text(spark, folder))) == spark_rows(exclusion_pairs(notes))
