"""Plan checks: no Python UDFs, pruned and filtered scans, one pass over the ticket feed."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from turnstile.plans import forecasting, governance, kpis, reports, timeseries

READ_ONLY = (kpis, timeseries, reports, forecasting, governance)
WRITES = {"forecast_job", "constraint_violations", "refresh_partitioned_copy", "append_forecast_rows", "replace_forecast_table", "run_forecasts", "to_stored_rows"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _jobs():
    out = []
    for mod in READ_ONLY:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in WRITES:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_python_udf_and_at_most_one_ticket_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = re.findall(r"Location: [^\n]*tickets\.parquet", plan)
    assert len(scans) <= 1 or job.__name__ == "game_drillthrough"


def test_ticket_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(kpis.ticket_kpis_by_sale_month(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<ticket_id[^\n]*)", plan).group(1)
    assert "source_file" not in schema and "seat_id" not in schema and "order_id" not in schema


def test_game_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.game_drillthrough(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(game_id", plan)


def test_date_range_filter_is_on_the_bare_column(spark, sf001):
    plan = _plan(kpis.sale_date_range_filter(spark, sf001))
    assert "sale_date" in plan and "cast(sale_date" not in plan


@pytest.mark.parametrize("job", _jobs())
def test_every_job_documents_itself_and_names_columns_once(spark, sf001, job):
    assert (job.__doc__ or "").strip(), f"{job.__name__} has no docstring"
    cols = job(spark, sf001).columns
    assert len(cols) == len(set(cols))
    assert not any(c.startswith("_") for c in cols)


def test_sell_through_has_every_zone_of_every_game(spark, tmp_path, sf001):
    for name in ("tickets", "seats", "games"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.filter("false") if name == "tickets" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    games, seats = (spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("games", "seats"))
    rows = reports.zone_sell_through_by_game(spark, str(tmp_path)).collect()
    assert len(rows) == games.select("game_id", "game_date").distinct().count() * seats.select("zone").distinct().count() > 0
    assert {(r.tickets, r.revenue, r.sell_through) for r in rows} == {(0, 0, 0.0)}
