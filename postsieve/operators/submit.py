"""Submit addresses to the suppression service from Spark executors."""

import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from postsieve.functions.times import HOUR_US, floor_time
from postsieve.scratch import new_path
from postsieve.service.calls import CallPolicy, ClientFactory, submit_address
from postsieve.service.journal import JournalWriter, read_journal
from postsieve.shipping import register_module_by_value
from postsieve.sources.files import Folder
from postsieve.sources.task_files import resolve_filesystem

register_module_by_value(__name__)

PACED_WORKERS = 8


class SubmissionAborted(RuntimeError):
    """Raised when a non-service error aborts a run. ``results`` holds the submissions completed so far."""

    def __init__(self, cause: str, results: DataFrame):
        super().__init__(cause)
        self.results = results


def submit_suppressions(
    plan: DataFrame,
    client_factory: ClientFactory,
    policy: CallPolicy = CallPolicy(),
    journal_path: str | None = None,
) -> DataFrame:
    """Submit a plan's distinct addresses in ``position`` order, distributed round-robin across workers.

    Adds the ``result`` ('success' or 'error'), the ``error`` code, the service's ``message`` and the number of
    ``calls``. Calls are made eagerly. Each response is written to the ``journal_path`` folder (under the shared folder
    by default) and results are read back from it; a retried task resumes from the end of its journal.

    On a non-service error, a worker signals the others to stop and exits without failing its task, so that Spark task
    retries do not call the service again. ``SubmissionAborted`` is then raised.
    """
    spark = plan.sparkSession
    folder = Folder(spark, journal_path or new_path(spark, "journal"))
    if folder.names():
        raise FileExistsError(f"{folder.path} is the journal of another run")
    if not folder.exists():
        folder.create()

    num_workers = policy.workers or (
        PACED_WORKERS if policy.pause else spark.sparkContext.defaultParallelism
    )
    signal_path = Folder(spark, new_path(spark, "stop-signal")).path
    context = _WorkerContext(
        client_factory,
        policy,
        num_workers,
        f"{folder.path}/{uuid.uuid4().hex}",
        signal_path,
    )
    partitioned = plan.repartitionById(
        num_workers, ((col("position") - 1) % num_workers).cast("int")
    )
    failures = (
        partitioned.sortWithinPartitions("position")
        .mapInArrow(context.run, "cause string")
        .collect()
    )

    final_calls = read_journal(
        spark, folder.path, plan.schema.toNullable().toDDL()
    ).where("outcome != 'retry'")
    result_exprs = (
        "outcome AS result",
        "error_code AS error",
        "call_no AS calls",
        "message",
    )
    results = final_calls.selectExpr(*plan.columns, *result_exprs)
    if failures:
        raise SubmissionAborted(
            max(row.cause for row in failures) or "A worker failed and was then lost",
            results,
        )
    return results


@dataclass(frozen=True)
class _WorkerContext:
    """Configuration shared by all tasks in a run. ``signal`` is the path of a marker folder created on failure."""

    new_client: ClientFactory
    policy: CallPolicy
    count: int
    journal: str
    signal: str

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Submit the addresses in one partition. Yields a row only if the worker stops early."""
        partition_id = TaskContext.get().partitionId()
        with closing(JournalWriter(f"{self.journal}-{partition_id}")) as journal:
            last_position = journal.last_finished()
            rows = (
                row
                for batch in batches
                for row in batch.to_pylist()
                if row["position"] > last_position
            )
            cause = self._submit_in_turn(
                rows, journal, rest=self.policy.pause * partition_id
            )
        if cause is not None:
            yield pa.record_batch({"cause": [cause]})

    def _submit_in_turn(
        self, rows: Iterator[dict], journal: JournalWriter, rest: float
    ) -> str | None:
        """Submit rows sequentially after an initial delay of ``rest``.

        For rate limiting, workers start one pause apart and wait ``pause * count`` after each success.
        """
        client, (filesystem, signal_path) = None, resolve_filesystem(self.signal)
        for row in rows:
            if rest:
                self.policy.sleep(rest)
            if filesystem.get_file_info(signal_path).type != FileType.NotFound:
                return ""
            try:
                client = client or self.new_client()
                submission = submit_address(
                    client,
                    row["email_address"],
                    self.policy,
                    partial(journal.write, row),
                )
            except Exception as exc:
                filesystem.create_dir(signal_path)
                return repr(exc)
            rest = (
                self.policy.pause * self.count if submission.result == "success" else 0
            )
        return None


def sync_run_stats(results: DataFrame) -> DataFrame:
    """Summarize a run's ``result`` column as one row of ``eligible``, ``added``, ``dry_run`` and ``errors`` counts."""
    return results.selectExpr(
        "count(*) AS eligible",
        "count_if(result = 'success') AS added",
        "count_if(result = 'dry_run') AS dry_run",
        "count_if(result = 'error') AS errors",
    )


def throttling_by_hour(calls: DataFrame) -> DataFrame:
    """Aggregate a call log into throttling counts and total backoff time per UTC hour."""
    return calls.groupBy(floor_time("answered_at", HOUR_US).alias("hour_start")).agg(
        expr("count(*) AS calls"),
        expr("count_if(call_no = 1) AS submissions"),
        expr("count_if(call_no = 1 AND outcome = 'retry') AS throttled"),
        expr("count_if(call_no > 1 AND outcome = 'success') AS recovered"),
        expr("count_if(outcome = 'retry') AS retries"),
        expr("zeroifnull(sum(wait_seconds)) AS waited_seconds"),
    )
