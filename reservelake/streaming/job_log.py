"""The log of task executions and table refreshes."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reservelake.functions.times import utc_now
from reservelake.schemas import JOB_HISTORY_SCHEMA
from reservelake.sources.filesystem import FileSystem, escape_glob

# Database name, job kinds and job names as they appear in the log.
DATABASE = "ACTUARIAL_LAB_DB"
TASK = "TASK"
REFRESH = "REFRESH"
ENRICH_TASK = "TASK_ENRICH_RESULTS"
AGGREGATE_TASK = "TASK_AGGREGATE_COHORTS"
ENRICHED_REFRESH = "RESULTS_ENRICHED_DT"
SUMMARY_REFRESH = "COHORT_SUMMARY_DT"

# Maximum allowed lag between each derived table and its inputs.
TARGET_LAG_SEC = {ENRICHED_REFRESH: 60, SUMMARY_REFRESH: 300}


class EntryLog:
    """A log stored as one small JSON file per entry, so writes need no Spark job or lock."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._file_system = FileSystem(spark, path)
        self._file_system.make_folder(path)

    def add(self, entry: dict, writer_name: str) -> None:
        """Append an entry. Distinct writer names prevent collisions between concurrent writes."""
        file_name = f"{time.time_ns()}-{writer_name}.json"
        content = json.dumps(entry, default=datetime.isoformat).encode()
        self._file_system.write_file(f"{self.path}/_{file_name}", content)
        self._file_system.rename(
            f"{self.path}/_{file_name}", f"{self.path}/{file_name}"
        )

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self.spark.read.schema(self.schema).json(escape_glob(self.path))


class JobLog(EntryLog):
    """A log with one entry per job execution, in the schema that ``reports.jobs`` expects."""

    def __init__(self, spark: SparkSession, path: str, database: str = DATABASE):
        super().__init__(spark, path, JOB_HISTORY_SCHEMA)
        self.database = database

    @contextmanager
    def execution(
        self, job_kind: str, job_name: str, layer: str, parent: int | None = None
    ) -> Iterator[int]:
        """Log the enclosed block as one execution, regardless of outcome. Yields the job ID."""
        entry = {
            "job_id": time.time_ns(),
            "parent_job_id": parent,
            "job_kind": job_kind,
            "job_name": job_name,
            "database_name": self.database,
            "schema_name": layer,
            "job_state": "CANCELLED",
            "scheduled_time": utc_now(),
        }
        try:
            yield entry["job_id"]
            entry["job_state"] = "SUCCEEDED"
        except Exception as error:
            entry.update(
                job_state="FAILED",
                error_code=type(error).__name__,
                error_message=str(error),
            )
            raise
        finally:
            self.add(entry | {"completed_time": utc_now()}, job_name)
