"""Outage spells, spike repair and evening coverage on small made-up tables with expected rows written out."""

from __future__ import annotations

import datetime as dt

from gridlens.plans import meters, outages

REPORT = "report_id bigint, date date, power_station string, unit_no int, cap_under_outage double, reported_at timestamp_ntz"
READING = ("meter_id bigint, state_name string, ts timestamp_ntz, demand_mw double, solar_mw double, wind_mw double, "
           "received_at timestamp_ntz")


def day(n: int) -> dt.date:
    return dt.date(2024, 2, 27) + dt.timedelta(days=n)


def spells(spark, rows) -> list[tuple]:
    at = dt.datetime(2024, 3, 1)
    df = spark.createDataFrame([(i, day(d) if d is not None else None, station, unit, mw, at + dt.timedelta(hours=version))
                                for i, d, station, unit, mw, version in rows], REPORT)
    out = outages.outage_spells(df).select("power_station", "unit_no", "start_date", "end_date", "days", "reports", "peak_mw", "ongoing")
    return sorted(tuple(r) for r in out.collect())


def test_spells_join_and_split(spark):
    rows = [(1, 0, "A", 1, 5.0, 0), (2, 1, "A", 1, 9.0, 0), (2, 1, "A", 1, 9.0, 0), (3, 3, "A", 1, 4.0, 0),
            (4, 3, "A", 2, 1.0, 0), (5, None, "A", 1, 3.0, 0), (6, 2, None, 1, 3.0, 0), (7, 2, "A", None, 3.0, 0)]
    assert spells(spark, rows) == [("A", 1, day(0), day(1), 2, 2, 9.0, False), ("A", 1, day(3), day(3), 1, 1, 4.0, True),
                                   ("A", 2, day(3), day(3), 1, 1, 1.0, True)]
    # A late report closes the gap; a correction to nothing opens another.
    assert spells(spark, rows + [(8, 2, "A", 1, 2.0, 0)])[0] == ("A", 1, day(0), day(3), 4, 4, 9.0, True)
    assert spells(spark, rows + [(1, 0, "A", 1, 0.0, 1)])[0] == ("A", 1, day(1), day(1), 1, 1, 9.0, False)
    assert spells(spark, []) == []


def readings(spark, rows):
    start = dt.datetime(2024, 1, 31, 20)
    return spark.createDataFrame([(m, "X", start + dt.timedelta(hours=h), mw, 1.0, None, start + dt.timedelta(days=3 + version))
                                  for m, h, mw, version in rows], READING)


def test_spikes_are_repaired_from_good_neighbours(spark):
    rows = [(1, 0, 10.0, 0), (1, 1, 10.0, 0), (1, 2, 10.0, 0), (1, 3, 900.0, 0), (1, 4, 10.0, 0), (1, 5, 800.0, 0),
            (1, 6, 13.0, 0), (1, 7, 12.0, 0), (1, 8, None, 0), (1, 9, 700.0, 0), (1, 9, 11.0, 1), (2, 0, 1e6, 0)]
    out = {(r.meter_id, r.ts.hour): r for r in meters.repaired_readings(readings(spark, rows)).collect()}
    assert len(out) == 11
    assert {k: (r.spike_mw, r.demand_mw) for k, r in out.items() if r.spike_mw is not None} == {
        (1, 23): (900.0, 10.0), (1, 1): (800.0, 11.5)}
    assert out[1, 4].demand_mw is None and out[1, 5].demand_mw == 11.0 and out[2, 20].demand_mw == 1e6


def test_evening_multiple_leaves_one_evening_in_twenty(spark):
    rows = []
    for d in range(20):
        noon = dt.datetime(2024, 5, 1 + d, 12)
        # Storable energy is 44 each day; evenings need 44, 88, 132, ...
        rows += [(1, "X", noon, 0.0, 100.0, 0.0, noon), (1, "X", noon + dt.timedelta(hours=7), 44.0 * (d + 1), None, None, noon)]
    row = meters.evening_solar_multiple(spark.createDataFrame(rows, READING)).first()
    assert (row.evenings, round(row.covered_mwh, 6), round(row.solar_multiple, 6)) == (20, 880.0, 19.0)
    dark = [r[:4] + (0.0,) + r[5:] for r in rows]
    assert meters.evening_solar_multiple(spark.createDataFrame(dark, READING)).first().solar_multiple is None
