"""Write-ahead journal for a suppression run: one JSON line per response, written before the next call is made.

Each line includes its plan row, so the ledger can be recovered from the journal alone after a crash.
Workers write directly through PyArrow, since Spark would only commit their output after they had finished.
"""

import json
import time
import uuid
from collections.abc import Iterator
from io import BufferedReader

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from postsieve.service.calls import Call
from postsieve.shipping import register_module_by_value
from postsieve.sources.task_files import resolve_filesystem

register_module_by_value(__name__)

_CALL_FIELDS = """
    call_no int, outcome string, error_code string, message string, base_wait_seconds double, wait_seconds double,
    first_answer_us bigint, answer_us bigint"""
_LATEST_SUBMISSION_EXPR = "max(struct(outcome != 'retry' AS finished, first_answer_us)) OVER (PARTITION BY email_address)"


class JournalWriter:
    """Writer for one worker's journal entries. Every attempt of its task adds files to the same directory."""

    def __init__(self, folder: str):
        self._files, self._folder = resolve_filesystem(folder)
        self._stream, self._first_answer_us = None, 0

    def last_finished(self) -> int:
        """Return the highest ``position`` whose submission finished in an earlier task attempt, or 0."""
        return max(
            (
                entry["position"]
                for entry in self._lines()
                if entry["outcome"] != "retry"
            ),
            default=0,
        )

    def write(self, plan_row: dict, call: Call) -> None:
        now_us = time.time_ns() // 1000
        if call.call_no == 1:
            self._first_answer_us = now_us
        if not self._stream:
            self._files.create_dir(self._folder)
            self._stream = self._files.open_output_stream(
                f"{self._folder}/{uuid.uuid4().hex}.json"
            )
        timestamps = {"first_answer_us": self._first_answer_us, "answer_us": now_us}
        self._stream.write(
            f"{json.dumps(plan_row | call._asdict() | timestamps)}\n".encode()
        )
        # Only locally mounted file systems make writes visible to readers before the file is closed.
        if not isinstance(self._files, fs.LocalFileSystem):
            self.close()

    def close(self) -> None:
        if self._stream:
            self._stream.close()
        self._stream = None

    def _lines(self) -> Iterator[dict]:
        for file in self._files.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        ):
            with self._files.open_input_stream(file.path) as stream:
                yield from (
                    json.loads(line)
                    for line in BufferedReader(stream)
                    if line.endswith(b"\n")
                )


def read_journal(spark: SparkSession, folder: str, plan_schema: str) -> DataFrame:
    """Return the calls from each address's latest submission, with response timestamps and a ``finished`` flag.

    An interrupted submission is superseded by its rerun. Lines truncated by a crash are dropped.
    """
    schema = f"{plan_schema}, {_CALL_FIELDS}"
    calls = spark.read.json(
        folder, schema, mode="DROPMALFORMED", recursiveFileLookup=True
    )
    latest = calls.selectExpr("*", f"{_LATEST_SUBMISSION_EXPR} AS last").where(
        "first_answer_us = last.first_answer_us"
    )
    return latest.selectExpr(
        "* EXCEPT (last, first_answer_us, answer_us)",
        "timestamp_micros(answer_us) AS answered_at",
        "last.finished",
    )
