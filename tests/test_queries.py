"""Each query against a plain-SQL statement of its result (run by DuckDB) on the odd-row tables and the smallest scale."""

import os

import pytest

from compare import duck_rows
from pitlane import jobs
from pitlane.operators import analysis


def test_distinct_counts_within_two_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.year: r for r in jobs.distinct_drivers_approx(spark, data_dir).collect()}
    _, exact = duck_rows(data_dir, analysis.DISTINCT_DRIVERS_EXACT_SQL)
    assert set(got) == {r[0] for r in exact}
    for year, n_rows, n_cars, n_drivers in exact:
        assert got[year].n_rows == n_rows
        assert abs(got[year].n_cars - n_cars) <= 0.02 * n_cars
        assert abs(got[year].n_drivers - n_drivers) <= 0.02 * n_drivers


def test_quantiles_are_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.circuit: r for r in jobs.pit_duration_quantiles(spark, data_dir).collect()}
    durations = {}
    for r in jobs.pit_duration_seconds(spark, data_dir).collect():
        if r.duration_s is not None:
            durations.setdefault(r.circuit, []).append(r.duration_s)
    assert set(got) == set(durations)
    for circuit, values in durations.items():
        values.sort()
        n = len(values)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[circuit].p50), (0.9, got[circuit].p90)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= tol + 1
        assert (got[circuit].n, got[circuit].min_s, got[circuit].max_s) == (n, values[0], values[-1])
