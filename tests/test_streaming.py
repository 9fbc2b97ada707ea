"""The merge and the streaming jobs give the batch-curated table, however rows arrive or restart."""

import datetime as dt
import os

from popflow.sources import registry as curation
from popflow.streaming import upsert

D = dt.date
TS = dt.datetime
SNAP_SCHEMA = (
    "attribute_period date, person_id bigint, area string, practice_code string, birth_date date, "
    "age int, state_name string, extracted_at timestamp"
)

# Made-up extracts: person 1 is re-extracted much later with a new practice, person 2 repeats
# exactly, person 3 arrives only in the late batch, and one row is invalid.
EARLY = [
    (D(2023, 1, 1), 1, "X", "P1", D(1980, 1, 1), 43, "CS1", TS(2023, 1, 5)),
    (D(2023, 1, 1), 2, "X", "P2", D(1990, 1, 1), 33, "CS2", TS(2023, 1, 5)),
    (D(2023, 2, 1), 1, "X", "P1", D(1980, 1, 1), 43, "CS1", TS(2023, 2, 5)),
]
LATE = [
    (D(2023, 1, 1), 1, "X", "P9", D(1980, 1, 1), 43, "CS1", TS(2023, 9, 1)),
    (D(2023, 1, 1), 2, "X", "P2", D(1990, 1, 1), 33, "CS2", TS(2023, 1, 5)),
    (D(2023, 3, 1), 3, "Y", "P3", D(2001, 1, 1), 22, "CS3", TS(2023, 3, 5)),
    (D(2023, 3, 2), 4, "Y", "P3", D(2001, 1, 1), 22, "CS3", TS(2023, 3, 5)),
]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_equals_batch_curation_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "curated")
    upsert.merge_snapshots(spark, spark.createDataFrame(EARLY, SNAP_SCHEMA), target)
    late = spark.createDataFrame(LATE, SNAP_SCHEMA)
    upsert.merge_snapshots(spark, late, target, str(tmp_path / "quarantine"), label="late")
    once = rows_of(upsert.read_curated(spark, target))
    upsert.merge_snapshots(spark, late, target, str(tmp_path / "quarantine"), label="late")
    assert rows_of(upsert.read_curated(spark, target)) == once
    expected = rows_of(curation.curate_snapshots(spark.createDataFrame(EARLY + LATE, SNAP_SCHEMA)))
    assert once == expected
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [r["person_id"] for r in quarantined] == [4]


def test_merge_in_either_order_gives_the_same_table(spark, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    upsert.merge_snapshots(spark, spark.createDataFrame(EARLY, SNAP_SCHEMA), a)
    upsert.merge_snapshots(spark, spark.createDataFrame(LATE, SNAP_SCHEMA), a)
    upsert.merge_snapshots(spark, spark.createDataFrame(LATE, SNAP_SCHEMA), b)
    upsert.merge_snapshots(spark, spark.createDataFrame(EARLY, SNAP_SCHEMA), b)
    assert rows_of(upsert.read_curated(spark, a)) == rows_of(upsert.read_curated(spark, b))


def test_stream_restart_from_checkpoint_accepts_late_files(spark, tmp_path):
    landing = tmp_path / "landing"
    spark.createDataFrame(EARLY, SNAP_SCHEMA).write.parquet(str(landing / "arrival-000"))
    target, ckpt = str(tmp_path / "curated"), str(tmp_path / "ckpt")
    glob = os.path.join(str(landing), "arrival-*")
    upsert.stream_snapshots(spark, glob, target, ckpt)
    # The job stops; a late file lands; the job restarts from its checkpoint.
    spark.createDataFrame(LATE, SNAP_SCHEMA).write.parquet(str(landing / "arrival-001"))
    upsert.stream_snapshots(spark, glob, target, ckpt)
    expected = rows_of(curation.curate_snapshots(spark.createDataFrame(EARLY + LATE, SNAP_SCHEMA)))
    assert rows_of(upsert.read_curated(spark, target)) == expected


def test_small_files_that_arrived_together_are_merged_at_once(spark, tmp_path, monkeypatch):
    landing, merged, merge = str(tmp_path / "landing"), [], upsert.merge_snapshots
    spark.createDataFrame(EARLY + LATE, SNAP_SCHEMA).repartition(7).write.parquet(landing)
    monkeypatch.setattr(upsert, "merge_snapshots", lambda *a, **k: merged.append(merge(*a, **k)))
    target = str(tmp_path / "curated")
    upsert.stream_snapshots(spark, landing, target, str(tmp_path / "ckpt"))
    assert len(merged) == 1
    expected = rows_of(curation.curate_snapshots(spark.createDataFrame(EARLY + LATE, SNAP_SCHEMA)))
    assert rows_of(upsert.read_curated(spark, target)) == expected


def test_stream_series_revises_months_when_late_rows_land(spark, tmp_path):
    from popflow.operators.registry import monthly_migration_series

    t0 = [(D(2022, 1, 1), p, "X", "P1", D(1980, 1, 1), 42, "CS1", TS(2022, 1, 5)) for p in (1, 2, 3)]
    t1 = [(D(2023, 1, 1), p, "X", "P1", D(1980, 1, 1), 43, "CS1", TS(2023, 1, 5)) for p in (1,)]
    late = [(D(2023, 1, 1), p, "Y", "P1", D(1980, 1, 1), 43, "CS1", TS(2023, 8, 5)) for p in (1, 2)]
    landing = tmp_path / "landing"
    deaths_path = str(tmp_path / "deaths")
    spark.createDataFrame([], "person_id bigint, death_date date, registered_at timestamp").write.parquet(deaths_path)
    for i, batch in enumerate((t0, t1, late)):
        spark.createDataFrame(batch, SNAP_SCHEMA).write.parquet(str(landing / f"arrival-{i:03d}"))
    curated, series = str(tmp_path / "curated"), str(tmp_path / "series")
    upsert.stream_monthly_series(
        spark, os.path.join(str(landing), "arrival-*"), deaths_path, curated, series, str(tmp_path / "ckpt")
    )
    got = rows_of(upsert.read_series(spark, series))
    deaths = curation.curate_deaths(spark.read.parquet(deaths_path))
    allrows = spark.createDataFrame(t0 + t1 + late, SNAP_SCHEMA)
    want = sorted(tuple(r) for r in monthly_migration_series(allrows, deaths, 12).collect())
    assert got == want


def test_series_of_curated_months_is_counted_without_sorting_snapshots_again(spark):
    from popflow.operators.registry import curated_migration_series, monthly_migration_series

    def seen(period, person, area, born=D(1980, 1, 1)):
        return (period, person, area, "P1", born, 40, "CS1", TS(2023, 6, 5))

    before, after, other = D(2022, 1, 1), D(2023, 1, 1), D(2023, 2, 1)
    # Made-up people: one stays, moves, leaves, dies, arrives and is born; one has no area and one no id.
    rows = [seen(before, p, "X") for p in (1, 2, 3, 4, None)] + [seen(before, 7, None), seen(other, 8, "X")]
    rows += [seen(after, 1, "X"), seen(after, 2, "Y"), seen(after, 5, "X"), seen(after, 6, "X", D(2022, 5, 1)), seen(after, 7, None), seen(after, None, "X")]
    curated = spark.createDataFrame(rows, SNAP_SCHEMA)
    deaths = spark.createDataFrame([(4, D(2022, 7, 1))], "person_id bigint, death_date date")
    series = curated_migration_series(curated, deaths, [before, after, other])
    assert sorted(map(str, series.collect())) == sorted(map(str, monthly_migration_series(curated, deaths).collect()))
    assert {r["event"] for r in series.collect()} == {"immigrations", "emigrations", "births", "deaths"}
    assert "SortAggregate" not in series._jdf.queryExecution().toString()


def test_series_is_refreshed_once_for_small_files_that_arrived_together(spark, tmp_path, monkeypatch):
    landing, deaths, refreshed, refresh = str(tmp_path / "landing"), str(tmp_path / "deaths"), [], upsert.refresh_series
    spark.createDataFrame([], "person_id bigint, death_date date, registered_at timestamp").write.parquet(deaths)
    spark.createDataFrame(EARLY + LATE, SNAP_SCHEMA).repartition(7).write.parquet(landing)
    monkeypatch.setattr(upsert, "refresh_series", lambda *a: refreshed.append(refresh(*a)))
    upsert.stream_monthly_series(spark, landing, deaths, str(tmp_path / "curated"), str(tmp_path / "series"), str(tmp_path / "ckpt"))
    assert len(refreshed) == 1
