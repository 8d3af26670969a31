"""Helpers for collecting Spark stage and task metrics in tests."""

from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    n_read: int
    n_shuffled: int
    written_by_task: list[int]


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each stage in the block."""
    sc = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield stages
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        tasks = sc.statusStore().taskList(stage_id, 0, 10_000)
        metric_options = [
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ]
        metrics = [option.get() for option in metric_options if option.isDefined()]
        shuffle_counts = [
            task.shuffleWriteMetrics().recordsWritten() for task in metrics
        ]
        output_counts = [task.outputMetrics().recordsWritten() for task in metrics]
        n_read = sum(task.inputMetrics().recordsRead() for task in metrics)
        stages.append(
            StageMetrics(
                n_read,
                sum(shuffle_counts),
                list(map(max, shuffle_counts, output_counts)),
            )
        )


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    executors = sc.statusStore().executorList(True)
    return sum(
        executors.apply(index).totalShuffleWrite() for index in range(executors.size())
    )
