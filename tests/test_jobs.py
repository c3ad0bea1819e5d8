"""Jobs that write tables or keep state, and the approximate dashboard queries."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.plans import dispatch, national, outages, report
from gridlens.sources import load
from gridlens.sources.pages import national_monthly
from gridlens.streaming import feeds, merge
from tests.conftest import data_root, duck


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_station_counts_within_bounds(spark, folder):
    d = str(data_root() / folder)
    got = {(r.state_name, r.month): r for r in outages.approx_station_counts_job(spark, d).collect()}
    exact = duck(d).execute(f"""
        SELECT array_to_string(list_transform(string_split(trim(state_name), ' '),
               lambda w: upper(w[1:1]) || lower(w[2:])), ' ') AS s, CAST(date_trunc('month', date) AS DATE) AS m,
               count(DISTINCT report_id), count(DISTINCT power_station)
        FROM outage_reports WHERE date IS NOT NULL AND power_station IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for s, m, reports, stations in exact:
        r = got[(s, m)]
        assert r.reports == reports
        if stations <= 10:
            assert r.stations == stations
        else:
            assert abs(r.stations - stations) <= 0.05 * stations


def _rank_ok(values, q, got):
    v = np.sort(np.asarray(values))
    n = len(v)
    ranks = np.nonzero(v == got)[0] + 1
    return len(ranks) > 0 and np.any(np.abs(ranks - q * n) <= 0.01 * n + 1e-9) or (
        len(ranks) > 0 and (ranks.min() - 0.01 * n <= q * n <= ranks.max() + 0.01 * n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_outage_quantiles_rank_error(spark, folder):
    d = str(data_root() / folder)
    out = outages.approx_outage_quantiles_job(spark, d).collect()
    cur = duck(d).execute(f"""SELECT station_type, year(date) AS y, cap_under_outage
        FROM {outages.CURRENT_REPORTS_SQL}
        WHERE date IS NOT NULL AND station_type IS NOT NULL AND cap_under_outage IS NOT NULL""").df()
    groups = {k: g.cap_under_outage.to_numpy() for k, g in cur.groupby(["station_type", "y"])}
    assert len(groups) == len(out)
    for r in out:
        vals = groups[(r.station_type, r.year)]
        assert r.reports == len(vals)
        for q, v in ((0.5, r.p50_mw), (0.9, r.p90_mw), (0.99, r.p99_mw)):
            assert _rank_ok(vals, q, v), (r, q)


def test_curated_outages_and_quarantine(spark, odd):
    out = _scratch()
    curated = outages.load_outage_reports_job(spark, odd, out)
    bad_path = [p for p in spark.sparkContext._jvm.java.io.File(out + "/outage_reports_quarantine").list()][0]
    bad = spark.read.parquet(f"{out}/outage_reports_quarantine/{bad_path}")
    total = duck(odd).execute(f"SELECT count(*) FROM {outages.CURRENT_REPORTS_SQL}").fetchone()[0]
    assert curated.count() + bad.count() == total
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert curated.filter(F.col("date").isNull() | (F.col("cap_under_outage") < 0)).count() == 0
    again = outages.load_outage_reports_job(spark, odd, out)
    assert _rows(again) == _rows(curated)


def test_pages_must_be_valid_json(spark):
    # Made-up pages for the test: the second body is cut off mid-record.
    good = '{"success": true, "result": {"records": [{"yyyymm": "202401", "solar": "100.5", "wind": 20}]}}'
    pages = spark.createDataFrame([(1, "r", 0, dt.datetime(2024, 2, 1), good)],
                                  "page_id long, resource string, page_offset int, fetched_at timestamp_ntz, body string")
    row = national_monthly(pages).collect()[0]
    assert (row.month, row.solar, row.wind, row.hydro) == (dt.date(2024, 1, 1), 100.5, 20.0, None)
    broken = pages.union(spark.createDataFrame([(2, "r", 24, dt.datetime(2024, 2, 1), '{"result": {"records": [{"yy')],
                                               pages.schema))
    with pytest.raises(Exception):
        national_monthly(broken).collect()


def test_merge_is_independent_of_batching_and_restarts(spark, odd):
    feed = load(spark, odd, "outage_reports")
    days = sorted(r[0] for r in feed.select(F.to_date("reported_at")).distinct().collect())
    cuts = [days[len(days) // 3], days[2 * len(days) // 3]]
    store = _scratch()
    for cut in cuts:
        merge.merge_outage_submissions(spark, feed.filter(F.to_date("reported_at") < F.lit(cut)), store)
    # The same early batch offered again changes nothing.
    merge.merge_outage_submissions(spark, feed.filter(F.to_date("reported_at") < F.lit(cuts[0])), store)
    split = merge.merge_outage_submissions(spark, feed, store)
    whole = merge.merge_outage_submissions(spark, feed, _scratch())
    expected = duck(odd).execute(outages.MERGE_OUTAGE_SUBMISSIONS_SQL).fetchall()
    a, b = _rows(split), _rows(whole)
    assert a == b and len(a) == len(expected)
    history = spark.read.parquet(f"{store}/history/*")
    assert history.count() > 0


def test_json_numbers_may_have_exponents_but_texts_may_not(spark):
    # A made-up page.
    body = '{"success": true, "result": {"records": [{"yyyymm": "202401", "solar": 12345678.9, "wind": 0.0005, "hydro": "1e3"}]}}'
    pages = spark.createDataFrame([(1, "r", 0, dt.datetime(2024, 2, 1), body)],
                                  "page_id long, resource string, page_offset int, fetched_at timestamp_ntz, body string")
    row = national_monthly(pages).collect()[0]
    assert (row.solar, row.wind, row.hydro, row.gas) == (12345678.9, 0.0005, None, None)


def test_capacity_growth_over_an_empty_period_is_null(spark, odd):
    monthly = national_monthly(load(spark, odd, "capacity_pages"))
    rows = national.capacity_growth(monthly, start=dt.date(2100, 1, 1)).collect()
    assert rows and all(r.first_month is None and r.growth_multiple is None for r in rows)


def test_scenarios_without_offers_are_reported(spark, odd):
    offers, demand = load(spark, odd, "dispatch_offers"), load(spark, odd, "dispatch_demand").where("demand_gw > 0")
    lost = demand.first()["scenario_id"]
    rest = offers.where(F.col("scenario_id") != lost)
    row = dispatch.carbon_capped_dispatch(rest, demand).where(F.col("scenario_id") == lost).collect()
    assert [(r.status, r.min_cost) for r in row] == [("insufficient_capacity", None)] and row[0].unserved_gw > 0
    assert dispatch.carbon_tradeoff(rest, demand).where(F.col("scenario_id") == lost).count() == len(dispatch.CAP_LADDER_T_H)


def test_headline_metrics_are_written_with_a_summary(spark, odd):
    out = _scratch()
    rows = report.headline_metrics_job(spark, odd, out).count()
    assert spark.read.option("header", "true").csv(f"{out}/headline_metrics/*").count() == rows
    assert spark.read.text(f"{out}/summary/*").count() == rows + 2


def test_merge_keeps_every_replaced_version_once(spark):
    # Made-up submissions: resent rows, a late older version, an update without figures and a report that comes once.
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, at(1), 10.0), (1, at(1), 10.0), (2, at(1), 20.0), (1, at(5), None), (1, at(3), 12.0), (2, at(4), 21.0), (3, at(4), 30.0), (2, at(6), 22.0)]
    feed = spark.createDataFrame([(i, None if i == 3 else t.date(), "P", mw, 50.0, t) for i, t, mw in rows],
                                 "report_id long, date date, power_station string, cap_under_outage double, monitored_capacity double, reported_at timestamp_ntz")
    for parts in ([8], [3, 1, 1, 3], [4, 4]):
        store, begin = _scratch(), 0
        for size in parts:
            part = spark.createDataFrame(feed.collect()[begin:begin + size], feed.schema)
            table, begin = merge.merge_outage_submissions(spark, part, store), begin + size
        assert sorted((r.report_id, r.reported_at, r.cap_under_outage, r.versions) for r in table.collect()) == [
            (1, at(5), None, 3), (2, at(6), 22.0, 3), (3, at(4), 30.0, 1)]
        history = spark.read.parquet(f"{store}/history/*")
        assert history.columns == list(merge.COLUMNS)
        assert sorted((r.report_id, r.reported_at, r.cap_under_outage) for r in history.collect()) == [
            (1, at(1), 10.0), (1, at(3), 12.0), (2, at(1), 20.0), (2, at(4), 21.0)]


def test_merge_replaces_nothing_without_a_report_id(spark):
    # Made-up submissions whose ids are missing: they may belong to different reports.
    rows = [(None, None, "P", 1.0, 2.0, dt.datetime(2024, 1, day)) for day in (1, 2)]
    store = _scratch()
    table = merge.merge_outage_submissions(spark, spark.createDataFrame(
        rows, "report_id long, date date, power_station string, cap_under_outage double, monitored_capacity double, reported_at timestamp_ntz"), store)
    assert [(r.report_id, r.reported_at, r.versions) for r in table.collect()] == [(None, dt.datetime(2024, 1, 2), 2)]
    assert spark.read.schema(table.schema).parquet(f"{store}/history/*").isEmpty()


def test_merge_groups_new_submissions_by_report_once(spark, odd, monkeypatch):
    plans, latest = [], merge.latest_version

    def planned(*args, **options):
        result = latest(*args, **options)
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(merge, "latest_version", planned)
    merge.merge_outage_submissions(spark, load(spark, odd, "outage_reports"), _scratch())
    after_storing = [plan.split("InMemoryTableScan")[0] for plan in plans]
    assert len(plans) == 1 and "Aggregate" in after_storing[0] and "Exchange" not in after_storing[0]


def test_merge_takes_a_day_in_parts(spark, odd):
    feed = load(spark, odd, "outage_reports")
    part = F.pmod(F.xxhash64("report_id", "reported_at"), F.lit(3))
    store = _scratch()
    for k in (2, 0, 2):
        merge.merge_outage_submissions(spark, feed.where(part == k), store)
    assert _rows(merge.merge_outage_submissions(spark, feed, store)) == _rows(
        merge.merge_outage_submissions(spark, feed, _scratch()))


def test_merge_of_an_empty_feed_has_all_columns(spark, odd):
    table = merge.merge_outage_submissions(spark, load(spark, odd, "outage_reports").limit(0), _scratch())
    assert table.columns == [*merge.COLUMNS, "versions"] and table.isEmpty()


def test_streams_restart_without_double_counting(spark, odd):
    out = _scratch()
    first = _rows(feeds.stream_outage_daily(spark, odd, out))
    second = _rows(feeds.stream_outage_daily(spark, odd, out))
    assert first == second
    alerts_dir = _scratch()
    a1 = feeds.stream_coal_alerts(spark, odd, alerts_dir).count()
    a2 = feeds.stream_coal_alerts(spark, odd, alerts_dir).count()
    assert a1 == a2 > 0


def test_report_fails_before_writing_on_missing_column(spark, sf001):
    bad = _scratch()
    for t in report.REPORT_INPUTS:
        df = spark.read.parquet(f"{sf001}/{t}.parquet")
        if t == "coal_stocks":
            df = df.drop("stock_days")
        df.write.parquet(f"{bad}/{t}.parquet")
    out = _scratch() + "/report"
    with pytest.raises(ValueError, match="stock_days"):
        report.analysis_report(spark, bad, out)
    assert not spark.sparkContext._jvm.java.io.File(out).exists()


def _readings_batch(spark, rows):
    from gridlens.sources.schemas import GRID_READINGS
    return spark.createDataFrame(rows, GRID_READINGS)


def test_meter_stream_retracts_corrections_across_batches(spark):
    # Made-up readings: two meters of one state; the second file resends hours
    # with corrections (later received_at), an older late copy that must lose,
    # a null reading and a new day.
    t = dt.datetime
    first = [
        (1, "Alpha", t(2024, 5, 1, 20), 100.0, 5.0, 1.0, t(2024, 5, 1, 21)),
        (1, "Alpha", t(2024, 5, 1, 21), 110.0, 0.0, 1.0, t(2024, 5, 1, 22)),
        (2, "Alpha", t(2024, 5, 1, 20), 50.0, None, 1.0, t(2024, 5, 1, 21)),
        (2, "Alpha", t(2024, 5, 1, 20), 50.0, None, 1.0, t(2024, 5, 1, 21)),
    ]
    second = [
        (1, "Alpha", t(2024, 5, 1, 20), 130.0, 6.0, 1.0, t(2024, 5, 2, 9)),
        (2, "Alpha", t(2024, 5, 1, 20), 10.0, 1.0, 1.0, t(2024, 5, 1, 20, 30)),
        (2, "Alpha", t(2024, 5, 1, 21), None, None, 1.0, t(2024, 5, 2, 9)),
        (1, "Alpha", t(2024, 5, 2, 0), 90.0, 0.0, 1.0, t(2024, 5, 2, 1)),
    ]
    data = _scratch()
    out = _scratch()
    _readings_batch(spark, first).coalesce(1).write.parquet(f"{data}/grid_readings.parquet")
    after_first = _rows(feeds.stream_meter_hourly(spark, data, out))
    assert after_first == [("Alpha", t(2024, 5, 1, 20), 150.0, 5.0, 2), ("Alpha", t(2024, 5, 1, 21), 110.0, 0.0, 1)]
    _readings_batch(spark, second).coalesce(1).write.mode("append").parquet(f"{data}/grid_readings.parquet")
    streamed = _rows(feeds.stream_meter_hourly(spark, data, out))
    # Brute force: the latest received reading of each meter and hour, summed per state and hour.
    latest = {}
    for r in first + second:
        if (r[0], r[2]) not in latest or r[6] > latest[(r[0], r[2])][6]:
            latest[(r[0], r[2])] = r
    totals = {}
    for r in latest.values():
        d, s, n = totals.get((r[1], r[2]), (0.0, 0.0, 0))
        totals[(r[1], r[2])] = (d + (r[3] or 0.0), s + (r[4] or 0.0), n + 1)
    expected = sorted((k[0], k[1], *v) for k, v in totals.items())
    assert streamed == expected
    assert _rows(feeds.stream_meter_hourly(spark, data, out)) == expected


def test_streams_keep_many_records_in_a_state_entry(spark):
    # Made-up readings of one meter on 60 days, and 3000 reports.
    from gridlens.sources.schemas import OUTAGE_REPORTS
    t, data = dt.datetime(2024, 5, 1, 20), _scratch()
    days = [t + dt.timedelta(days=d) for d in range(60)]
    _readings_batch(spark, [(1, "Alpha", day, 1.0, 1.0, 1.0, day) for day in days]).write.parquet(f"{data}/grid_readings.parquet")
    reports = spark.range(3000).select("id", F.lit(t).alias("at"))
    reports.select(*[{"report_id": F.col("id"), "reported_at": F.col("at"), "date": F.col("at"), "cap_under_outage": F.lit(1)}.get(
        f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in OUTAGE_REPORTS]).write.parquet(f"{data}/outage_reports.parquet")
    for stream, rows, entries in ((feeds.stream_meter_hourly, 60, 2), (feeds.stream_outage_daily, 1, 1)):
        out = _scratch()
        assert stream(spark, data, out).count() == rows
        state = spark.read.format("statestore").load(f"{out}/packed/_checkpoint")
        assert state.count() == entries


@pytest.mark.parametrize("current", [lambda t: outages.current_reports(t["outage_reports"], "remarks"),
                                     ])
def test_versions_are_dealt_by_record_before_they_are_sorted(spark, odd, current):
    plan = current({t: load(spark, odd, t) for t in ("outage_reports", "grid_readings")})._jdf.queryExecution().executedPlan().toString()
    below = plan.rsplit("Exchange", 1)
    assert len(below) == 2 and "Aggregate" not in below[1] and "Sort" not in below[1]


def test_outage_stream_split_into_batches_matches_whole_table(spark, odd):
    feed = spark.read.parquet(f"{odd}/outage_reports.parquet")
    cut = feed.select(F.percentile_approx("reported_at", 0.6)).first()[0]
    data = _scratch()
    out = _scratch()
    feed.filter(F.col("reported_at") < F.lit(cut)).coalesce(1).write.parquet(f"{data}/outage_reports.parquet")
    feeds.stream_outage_daily(spark, data, out)
    rest = feed.filter((F.col("reported_at") >= F.lit(cut)) | F.col("reported_at").isNull())
    rest.coalesce(1).write.mode("append").parquet(f"{data}/outage_reports.parquet")
    streamed = _rows(feeds.stream_outage_daily(spark, data, out))
    expected = duck(odd).execute(outages.STREAM_OUTAGE_DAILY_SQL).fetchall()
    assert len(streamed) == len(expected)
    norm = lambda rows: sorted(((r[0], r[1], round(float(r[2]), 6), int(r[3])) for r in rows),
                               key=lambda r: tuple((x is None, str(x)) for x in r))
    assert norm(streamed) == norm(expected)
