"""Each stream must converge to its reference SQL despite out-of-order data, restarts and replays."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from fieldatlas.operators.drift import Baseline
from fieldatlas.queries import streams
from fieldatlas.queries.defaults import RUN_TIME
from fieldatlas.queries.sql_parts import DOCUMENTS_CTE
from fieldatlas.session import ROCKSDB_STATE_SETTINGS
from fieldatlas.sources.tables import (
    API_SPECS,
    EXPLORE_DOCS,
    SPEC_BASELINE,
    STORED_FIELDS,
    USAGE_EVENTS,
)
from fieldatlas.streaming.drift import DriftAlertStream
from fieldatlas.streaming.inventory import SeenInStream, UpsertStream
from fieldatlas.streaming.responses import (
    ExtractStream,
    FetchHealthStream,
    VerifyStream,
)
from fieldatlas.streaming.usage import DailyUsageStream
from tests.builders import (
    make_document,
    field,
    make_df,
    read_rows,
    make_response,
    stored,
    write_file,
)
from tests.comparing import assert_matches_sql, collect_tuples
from tests.measuring import stages_run

FAILURES_SQL = (
    f"WITH {DOCUMENTS_CTE} SELECT fetch_id, status FROM checked WHERE NOT is_valid"
)


class StreamHarness:
    """Writes a table's rows as source files and runs a job over them, one file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.job_folder = str(folder / "job")
        self.landed = folder / f"{table.name}.parquet"
        self.landed.mkdir()

    def deliver(self, job, *batches, days_old=0):
        for rows in batches:
            file_name = f"{len(list(self.landed.iterdir()))}.parquet"
            write_file(self.landed / file_name, self.table.name, rows)
            os.utime(self.landed / file_name, (time.time() - days_old * 86_400,) * 2)
        job.catch_up(self.table.stream(self.spark, str(self.folder), files_per_batch=1))

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path):
    """Stream a table in random order in three batches, with a crash and restart after the second.

    The last file's modification time is backdated by a month to simulate a restore from backup.
    """

    def run(table, job_type, *job_args):
        rows = read_rows(awkward_dir, table.name)
        random.Random(1).shuffle(rows)
        harness = StreamHarness(spark, tmp_path, table)
        harness.deliver(
            job_type(spark, harness.job_folder, *job_args), rows[0::3], rows[1::3]
        )
        harness.forget_last_batch()
        restarted_job = job_type(spark, harness.job_folder, *job_args)
        harness.deliver(restarted_job, rows[2::3] + rows[::7], days_old=30)
        return restarted_job

    return run


def test_extract(run_roughly, awkward_dir):
    job = run_roughly(EXPLORE_DOCS, ExtractStream, RUN_TIME)
    assert_matches_sql(job.records(), streams.STREAM_EXTRACT_SQL, awkward_dir)
    assert_matches_sql(
        job.failures().select("fetch_id", "status"), FAILURES_SQL, awkward_dir
    )


def test_upsert(run_roughly, awkward_dir):
    job = run_roughly(EXPLORE_DOCS, UpsertStream, RUN_TIME)
    assert_matches_sql(job.records(), streams.STREAM_INVENTORY_UPSERT_SQL, awkward_dir)
    assert_matches_sql(
        job.failures().select("fetch_id", "status"), FAILURES_SQL, awkward_dir
    )


def test_seen_in(run_roughly, awkward_dir):
    job = run_roughly(EXPLORE_DOCS, SeenInStream)
    assert_matches_sql(job.summary(), streams.STREAM_SEEN_IN_SQL, awkward_dir)


def test_fetch_health(run_roughly, awkward_dir):
    job = run_roughly(EXPLORE_DOCS, FetchHealthStream)
    assert_matches_sql(job.counts(), streams.STREAM_FETCH_HEALTH_SQL, awkward_dir)


def test_verify(spark, run_roughly, awkward_dir):
    job = run_roughly(
        EXPLORE_DOCS, VerifyStream, STORED_FIELDS.read(spark, awkward_dir)
    )
    assert_matches_sql(job.verdicts(), streams.STREAM_VERIFY_SQL, awkward_dir)


def test_drift_alerts(spark, run_roughly, awkward_dir):
    baseline = Baseline.from_table(SPEC_BASELINE.read(spark, awkward_dir))
    job = run_roughly(API_SPECS, DriftAlertStream, baseline)
    assert_matches_sql(job.alerts(), streams.STREAM_SCHEMA_DRIFT_SQL, awkward_dir)


@pytest.mark.parametrize(
    "state", [{}, ROCKSDB_STATE_SETTINGS], ids=["in_memory", "on_disk"]
)
def test_daily_usage(run_roughly, awkward_dir, settings, state):
    settings(state)
    job = run_roughly(USAGE_EVENTS, DailyUsageStream)
    assert_matches_sql(job.counts(), streams.STREAM_DAILY_FIELD_USAGE_SQL, awkward_dir)


def test_seen_in_summary_updates_incrementally(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, EXPLORE_DOCS)
    job = SeenInStream(spark, harness.job_folder)
    first_response = make_response(
        1, "m", "a", make_document("a", field("v.x", times_used=2), field("v.y"))
    )
    harness.deliver(
        job,
        [
            first_response,
            make_response(2, "m", "b", make_document("b", field("v.x", times_used=3))),
        ],
    )
    assert collect_tuples(job.summary(), "field_name", "total_times_used") == [
        ("v.x", 5),
        ("v.y", 0),
    ]

    harness.deliver(job, [make_response(3, "m", "a", None, hour=1)], [first_response])
    assert collect_tuples(job.summary()) == [("v.x", 1, 1, 3, ["m"], ["m::b"])]


def test_state_partition_count_falls_back_to_default_parallelism(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    job = DailyUsageStream(session, str(tmp_path))
    query = job.start(USAGE_EVENTS.stream(session, awkward_dir))
    query.awaitTermination()
    partition_counts = {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    }
    assert partition_counts == {spark.sparkContext.defaultParallelism}
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


@pytest.mark.parametrize("job_type", [UpsertStream, SeenInStream, VerifyStream])
def test_small_batch_avoids_full_table_scan_and_shuffle(spark, tmp_path, job_type):
    n_explores, n_fields = 1000, 100

    def make_explore_response(index, hour):
        fields = ({"name": f"v{index}.f{n}"} for n in range(n_fields if index else 1))
        return make_response(
            index - hour, "m", str(index), make_document(str(index), *fields), hour
        )

    def create_job():
        if job_type is not VerifyStream:
            return job_type(spark, harness.job_folder)
        template_df = make_df(spark, "stored_fields", [stored("m", "", "")])
        stored_df = template_df.withColumn(
            "n", F.explode(F.sequence(F.lit(1), F.lit(n_rows)))
        )
        key_columns = {
            "explore_name": F.col("n") % n_explores,
            "field_name": F.col("n"),
        }
        stored_df = stored_df.withColumns(
            {name: expr.cast("string") for name, expr in key_columns.items()}
        )
        return VerifyStream(spark, harness.job_folder, stored_df)

    harness = StreamHarness(spark, tmp_path, EXPLORE_DOCS)
    n_rows = n_explores * n_fields
    harness.deliver(
        create_job(), [make_explore_response(index, 0) for index in range(n_explores)]
    )
    with stages_run(spark) as stages:
        harness.deliver(create_job(), [make_explore_response(0, 1)])
    assert 0 < sum(stage.n_read for stage in stages) < n_rows / 8
    assert sum(stage.n_shuffled for stage in stages) < n_rows / 100
