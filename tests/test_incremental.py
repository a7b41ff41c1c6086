"""Restartable jobs: raw merge, incremental daily KPIs and the landed-line stream."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from tillroll import jobs
from tillroll.sources.landed import LANDED_COLUMNS, current_raw_lines
from tillroll.streaming import landed_stream
from tillroll.streaming.incremental import IncrementalDailyKpis, RawSalesMerge, write_month_partitions


@pytest.fixture(scope="module")
def landed(spark):
    return jobs.landed_lines(spark, data_dir("sf0.001"))


def _cutoffs(landed):
    return jobs.load_cutoffs(landed, (0.2, 0.5, 0.8))


def test_raw_merge_runs_end_at_current_raw(spark, landed, scratch):
    merge = RawSalesMerge(spark, scratch)
    for cutoff in _cutoffs(landed):
        merge.run(landed, until=cutoff)
        partial = landed.where(F.col("loaded_at") <= F.lit(cutoff))
        assert_same_rows(merge.current().collect(), current_raw_lines(partial).collect())
    assert merge.run(landed) > 0
    assert merge.run(landed) == 0
    assert_same_rows(merge.current().collect(), current_raw_lines(landed).collect())


def test_older_load_of_a_file_is_ignored(spark, landed, scratch):
    merge = RawSalesMerge(spark, scratch)
    merge.run(landed)
    before = merge.current().collect()
    latest = landed.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    # A replay of every load shifted one second earlier than each file's latest one: all stale.
    stale = landed.join(latest, ["source_file", "loaded_at"], "left_semi").withColumn(
        "loaded_at", F.col("loaded_at") - F.expr("INTERVAL 1 SECOND")
    )
    assert merge.run(stale.select(*LANDED_COLUMNS)) == 0
    assert_same_rows(merge.current().collect(), before)


class _StopBeforeCommit(IncrementalDailyKpis):
    def __init__(self, *args, fail_runs=1, **kwargs):
        super().__init__(*args, **kwargs)
        self.fail_runs = fail_runs

    def before_commit(self, run_id):
        if self.fail_runs > 0:
            self.fail_runs -= 1
            raise RuntimeError("stopped before commit")


def test_incremental_daily_kpis_survive_a_stop_before_commit(spark, landed, scratch):
    cutoffs = _cutoffs(landed)
    job = IncrementalDailyKpis(spark, scratch)
    job.run(landed, until=cutoffs[0])
    stopping = _StopBeforeCommit(spark, scratch)
    with pytest.raises(RuntimeError):
        stopping.run(landed, until=cutoffs[1])
    resumed = IncrementalDailyKpis(spark, scratch)
    resumed.run(landed, until=cutoffs[1])
    partial = landed.where(F.col("loaded_at") <= F.lit(cutoffs[1]))
    from tillroll.plans.models import SalesModels

    assert_same_rows(resumed.table().collect(), SalesModels.from_landed(partial).kpi_daily.collect())
    resumed.run(landed)
    assert resumed.run(landed) == 0
    assert_same_rows(resumed.table().collect(), jobs.kpi_daily(spark, data_dir("sf0.001")).collect())


def test_month_partitions_replace_only_present_months(spark, scratch):
    star = jobs.fact_sales_star(spark, data_dir("sf0.001"))
    path = os.path.join(scratch, "fact")
    write_month_partitions(star, path)
    first_month = star.agg(F.min(F.date_format("sales_date", "yyyy-MM"))).first()[0]
    one_month = star.where(F.date_format("sales_date", "yyyy-MM") == first_month).limit(3)
    report = write_month_partitions(one_month, path).collect()
    assert [(r["year_month"], r["lines"]) for r in report] == [(first_month, 3)]
    stored = spark.read.parquet(path)
    others = stored.where(F.col("year_month") != first_month).count()
    assert others == star.where(F.date_format("sales_date", "yyyy-MM") != first_month).count()


def _land_loads(spark, landed, folder, loads, start):
    """Copy each load into the landing folder as one Parquet file, in load order."""
    for i, when in enumerate(loads, start=start):
        tmp = os.path.join(folder, "_tmp", str(i))
        landed.where(F.col("loaded_at") == F.lit(when)).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(folder, "landing", f"load_{i:04d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        shutil.copy(os.path.join(tmp, part), target)
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def _assert_equals_replay(stream, landed):
    classified = landed_stream.replay(landed)
    accepted = landed_stream.accepted_lines(classified)
    assert_same_rows(stream.accepted().collect(), accepted.collect())
    assert_same_rows(stream.quarantined().collect(), landed_stream.late_lines(classified).collect())
    assert_same_rows(stream.daily_table().collect(), landed_stream.daily_kpis(accepted).collect())
    assert_same_rows(stream.invoice_table().collect(), landed_stream.invoice_totals(accepted).collect())
    assert_same_rows(stream.hourly_table().collect(), landed_stream.hourly_country_revenue(accepted).collect())
    assert_same_rows(stream.first_purchase_table().collect(), landed_stream.first_purchases(accepted).collect())


def test_stream_matches_replay_across_a_restart(spark, landed, scratch):
    loads = [r[0] for r in landed.select("loaded_at").distinct().orderBy("loaded_at").limit(8).collect()]
    subset = landed.where(F.col("loaded_at").isin(loads))
    _land_loads(spark, subset, scratch, loads[:4], 0)
    root = os.path.join(scratch, "stream")
    first = landed_stream.LandedStream(spark, os.path.join(scratch, "landing"), root)
    first.start(max_files_per_trigger=2).awaitTermination()
    _land_loads(spark, subset, scratch, loads[4:], 4)
    second = landed_stream.LandedStream(spark, os.path.join(scratch, "landing"), root)
    second.start(max_files_per_trigger=3).awaitTermination()
    _assert_equals_replay(second, subset)


class _StopAfterWrites(landed_stream.LandedStream):
    """A stream that stops after a given number of writes."""

    writes_left = 0

    def _store(self, *args, **kwargs):
        super()._store(*args, **kwargs)
        self.writes_left -= 1
        if self.writes_left == 0:
            raise RuntimeError("stopped after a write")


def test_stream_loses_nothing_when_stopped_after_any_write(spark, landed, scratch):
    middle = _cutoffs(landed)[1]
    early, late = landed.where(F.col("loaded_at") <= F.lit(middle)), landed.where(F.col("loaded_at") > F.lit(middle))
    stream = landed_stream.LandedStream(spark, "", scratch)
    stream.process(early, 0)
    for writes in range(1, 9):
        stopping = _StopAfterWrites(spark, "", scratch)
        stopping.writes_left = writes
        with pytest.raises(RuntimeError):
            stopping.process(late, 1)
        assert stream.last_committed() == (1 if writes == 8 else 0)
    stream.process(late, 1)
    _assert_equals_replay(stream, landed)


def test_load_split_over_two_micro_batches(spark, landed, scratch):
    middle = landed.where(F.col("loaded_at") <= F.lit(_cutoffs(landed)[1])).agg(F.max("loaded_at")).first()[0]
    first_half = (F.col("loaded_at") < F.lit(middle)) | (
        (F.col("loaded_at") == F.lit(middle)) & (F.col("row_no") % 2 == 0)
    )
    stream = landed_stream.LandedStream(spark, "", scratch)
    stream.process(landed.where(first_half), 0)
    stream.process(landed.where(~first_half), 1)
    _assert_equals_replay(stream, landed)


def test_country_history_merge_equals_rebuild(spark, landed):
    from tillroll.plans.analytics import customer_country_history, merge_country_history
    from tillroll.plans.models import stage_lines

    cutoff = _cutoffs(landed)[1]
    early_raw = current_raw_lines(landed.where(F.col("loaded_at") <= F.lit(cutoff)))
    later_raw = current_raw_lines(landed)
    reloaded = later_raw.where(F.col("loaded_at") > F.lit(cutoff)).select("source_file").distinct()
    changed = stage_lines(later_raw.join(reloaded, "source_file", "left_semi")).unionByName(
        stage_lines(early_raw.join(reloaded, "source_file", "left_semi"))
    )
    stored = customer_country_history(stage_lines(early_raw))
    full = stage_lines(later_raw)
    merged = merge_country_history(stored, full, changed)
    assert_same_rows(merged.collect(), customer_country_history(full).collect())


def test_merging_a_load_again_keeps_the_country_history(spark, landed, scratch):
    from tillroll.plans.models import stage_lines
    from tillroll.streaming.country_history import StoredCountryHistory

    stored, early = StoredCountryHistory(spark, scratch), _cutoffs(landed)[1]
    loads = [stage_lines(current_raw_lines(landed.where(c))) for c in (F.col("loaded_at") <= F.lit(early), F.col("loaded_at") > F.lit(early))]
    assert stored.current().count() == 0
    for load in loads:
        stored.merge(load)
        before = stored.current().collect()
        stored.merge(load)
        assert before and set(stored.current().collect()) == set(before)
