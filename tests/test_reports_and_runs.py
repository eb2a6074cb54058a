"""The report book, the run over landed files, subscriptions, payers, KPI history and the marketing sheet on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from subsight.operators.components import components
from subsight.operators.positions import with_position
from subsight.plans import landed_run, marketing, payers, report_book, sheet, subscribers
from subsight.sources.exports import HEADER_START
from tests.compare import spark_rows

PAYMENTS = ("payment_id string, amount decimal(18,2), status string, paid_at timestamp_ntz, package_id long, package string, "
            "email string, device_id string, payment_type string, promo int, export_file string")


def payment(number, day, email="a@x", device="d1", package=1, amount=10, kind="Автоплатеж", promo=0):
    at = dt.datetime.fromisoformat(f"{day}T12:00:00")
    return (f"p{number}", Decimal(amount), "Успешно", at, package, f"P [{package}]", email, device, kind, promo, "ReportPayments.2025")


def test_positions_have_no_gaps_and_follow_the_order(spark):
    values = list(range(5000))
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame([(v // 7, v) for v in values], "a int, b int").repartition(9)
    placed = with_position(rows, [F.desc("a"), F.col("b")]).orderBy("position").collect()
    assert [r.position for r in placed] == list(range(1, 5001))
    assert [(r.a, r.b) for r in placed] == sorted(((v // 7, v) for v in values), key=lambda x: (-x[0], x[1]))
    assert with_position(rows.where("false"), [F.col("a")]).count() == 0


def test_book_breaks_ties_by_tracker_and_is_written_in_order(spark, tmp_path):
    revenue = spark.createDataFrame([("b", 1, 5), ("ä", 1, 5), ("a", 2, 5), ("c", 1, 9)], "tracker_name string, payments long, revenue int")
    monthly = spark.createDataFrame([(2024, 12, "a", 7, 1), (2025, 1, "b", 7, 1), (2025, 1, "a", 7, 1), (2025, 1, "z", 8, 1)],
                                    "year int, month int, tracker string, revenue int, n long")
    book = report_book.tracker_report_book(revenue, monthly.withColumnRenamed("n", "payers"), monthly.withColumnRenamed("n", "payments").limit(0),
                                           monthly.withColumnRenamed("n", "users"))
    want = [(1, "c"), (1, "a"), (1, "b"), (1, "ä"), (2, "z"), (2, "a"), (2, "b"), (2, "a"), (4, "a"), (4, "a"), (4, "b"), (4, "z")]
    assert [(r.section, r.tracker) for r in book.orderBy("position").collect()] == want
    report_book.write_book(book, str(tmp_path / "book.csv"))
    file, = (tmp_path / "book.csv").glob("part-*")
    assert [line.split(",")[0] for line in file.read_text().splitlines()] == ["position", *map(str, range(1, 13))]


def test_landed_files_in_any_order_give_one_report(spark, tmp_path):
    names = ("ID платежа;Сумма;Статус;Дата;ID пакета;Пакет;ID пользователя;E-mail оплаты;Девайс оплаты;Причина отказа;Возврат;Сумма возврата;"
             "ID подписки;Платформа;Приложение;Тип платежа;Промо")
    assert names.startswith(HEADER_START)
    row = "{};{};Успешно;{} 10:00:00;1;P [1];;a@x;d1;;;;1;IOS;IOS | App;{};{}".format
    promo = row("p1", 1, "2025-01-06", "Первичный", 1)
    first, renewal = row("p2", 300, "2025-02-03", "Автоплатеж", 0), row("p3", 300, "2025-03-03", "Автоплатеж", 0)
    exports = {"B.csv": ["total;2", names, promo, first, "cut;line"], "C.csv": [names, row("p2", 999, "2025-02-03", "Автоплатеж", 0)]}
    reports = {"ReportPayments.1": [names, renewal, first], "installations.2": ["tracker_name,profile_id", "late,d1"],
               "installations.1": ["profile_id,tracker_name", "d1,early", "d1,second", "broken"]}

    def lines(files, backwards):
        rows = [(name, i + 1, line) for name, body in files.items() for i, line in enumerate(body)]
        return spark.createDataFrame(rows[::-1] if backwards else rows, "file_name string, line_no int, line string").coalesce(1)

    want = [(2025, 6, "early", 1, Decimal(300), 0, Decimal(0)), (2025, 10, "early", 0, Decimal(0), 1, Decimal(300))]
    for backwards in (False, True):
        out = str(tmp_path / str(backwards))
        report = landed_run.landed_conversion_run(lines(exports, backwards), lines(reports, backwards), out)
        assert sorted(map(tuple, report.collect())) == want
        bad = {(r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/quarantine").collect()}
        assert bad == {("B.csv", 5), ("installations.1", 4)}
        assert spark.read.parquet(f"{out}/payments").count() == 3 and spark.read.parquet(f"{out}/installs").count() == 1


def test_breaks_at_the_limit_and_the_balance_that_follows(spark):
    days = ["2025-01-01", "2025-02-15", "2025-04-02", "2025-04-02", "2025-05-17"]  # gaps of 45, 46, 0 and 45 days
    rows = [payment(i, day) for i, day in enumerate(days)] + [payment(9, "2025-01-31", email="b@x"), payment(10, "2025-07-01", email="b@x")]
    spells = subscribers.subscription_breaks(spark.createDataFrame(rows, PAYMENTS)).orderBy("email", "spell_no").collect()
    assert [(r.email, r.spell_no, r.payments, r.away_days, r.state) for r in spells] == [
        ("a@x", 1, 2, None, "returned"), ("a@x", 2, 3, 46, "active"), ("b@x", 1, 1, None, "lapsed")]
    movement = subscribers.subscriber_movement(spark.createDataFrame(spells)).orderBy("year", "month").collect()
    assert [tuple(r)[3:] for r in movement] == [(0, 2, 0, 0, 2), (2, 0, 0, 0, 2), (2, 0, 0, 1, 1), (1, 0, 1, 1, 1), (1, 0, 0, 0, 1), (1, 0, 0, 0, 1)]


def test_subtotals_equal_plain_aggregations(spark, sf001):
    paid = payers._attributed(spark, sf001)
    levels = payers.revenue_subtotals(paid).cache()
    keys = ["package_id", "tracker", "year", "month"]
    for own in ([], ["tracker"], ["package_id", "year", "month"], keys):
        plain = paid.groupBy(*own).agg(F.count("*").alias("payments"), F.sum("amount").alias("revenue"), F.count_distinct("email").alias("payers"))
        at = [F.col(k).isNotNull() if k in own else F.col(k).isNull() for k in keys]
        level = levels.where(at[0] & at[1] & at[2] & at[3])
        assert spark_rows(level, plain.columns) == spark_rows(plain)


def test_payer_overlap_beyond_the_size_of_a_summary(spark):
    paid = spark.range(60_000).select(F.concat(F.lit("u"), "id").alias("email"), (F.col("id") % 3 == 0).alias("third"), F.col("id"))
    rows = paid.select("email", F.lit("t").alias("tracker"), F.lit(2025).alias("year"), F.lit(1).alias("month")).unionByName(
        paid.where("id >= 20000").select("email", F.when(F.col("third"), "u").otherwise("t").alias("tracker"), F.lit(2025).alias("year"), F.lit(2).alias("month")))
    row, = payers.monthly_payer_overlap(payers.payer_summaries(rows)).where("tracker IS NULL").collect()
    assert abs(row.payers_a - 60_000) < 3_000 and abs(row.payers_b - 40_000) < 2_000 and abs(row.payers_shared - 40_000) < 1_800


def test_identities_through_a_chain_and_a_crowded_device(spark):
    rows = [(f"c{i:02}", f"chain{i // 2}") for i in range(30)] + [(f"c{i:02}", f"chain{(i + 1) // 2}") for i in range(30)]
    rows += [(f"m{i}", "shared") for i in range(3000)] + [("alone", None), (None, "shared"), ("test", "chain3"), ("Alone", "x")]
    found = payers.payer_identities(spark.createDataFrame(rows * 2, "email string, device_id string"),
                                    spark.createDataFrame([("test", "chain3")], "email string, device_id string"))
    by_payer = {r.payer: (r.emails, r.devices) for r in found.collect()}
    assert by_payer == {"c00": (30, 16), "m0": (3000, 1), "alone": (1, 0), "Alone": (1, 1)}
    assert found.count() == 3032


def test_components_equal_union_find(spark):
    draw = random.Random(4)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(300)]
    root = list(range(400))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: find(x) for pair in links for x in pair if find(x) != x}


def test_kpi_figures_before_and_after_a_revision(spark, sf001):
    responses = marketing._responses(spark, sf001)
    history = marketing.kpi_history(responses).cache()
    now = history.where("known_to IS NULL").drop("known_from", "known_to")
    assert spark_rows(now) == spark_rows(marketing.daily_kpi(responses))
    revised = history.where("known_to IS NOT NULL").orderBy(F.hash("date", "known_from")).first()
    for moment in (revised.known_from, revised.known_to):
        then = responses.where((F.col("date_from") == revised.date) & (F.col("fetched_at") <= F.lit(moment)))
        stood = history.where((F.col("date") == revised.date) & (F.col("known_from") <= F.lit(moment))
                              & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(moment))))
        assert spark_rows(stood.drop("known_from", "known_to")) == spark_rows(marketing.daily_kpi(then))


def test_second_sheet_run_changes_nothing(spark, odd, tmp_path):
    tables = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("api_responses", "store_pages", "metric_cells")]
    first = sheet.marketing_sheet_run(*tables, str(tmp_path / "1")).cache()
    assert {r.action for r in first.select("action").distinct().collect()} == {"added", "changed", "unchanged"}
    second = sheet.marketing_sheet_run(*tables[:2], first.drop("action"), str(tmp_path / "2"))
    assert second.where("action <> 'unchanged'").count() == 0 and second.count() == first.count()


def test_sheet_view_has_a_column_for_each_day(spark):
    day = dt.date(2025, 5, 2)
    cells = [(1, day, "m", "5"), (1, day - dt.timedelta(1), "m", "4"), (1, day, "n", "=A1"), (1, day - dt.timedelta(9), "old", "1")]
    view = sheet.metric_sheet_view(spark.createDataFrame(cells, "account_id long, date date, metric string, value string"), day, 3)
    assert view.columns == ["account_id", "metric", "2025-04-30", "2025-05-01", "2025-05-02"]
    assert sorted(map(tuple, view.collect())) == [(1, "m", None, "4", "5"), (1, "n", None, None, "=A1")]
