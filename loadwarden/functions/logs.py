"""Status codes, event names and column expressions for the run log and the message log."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, struct, when

from loadwarden.functions.names import fold


class Status(IntEnum):
    """Run status codes."""

    CREATED = 1
    RUNNING = 2
    CANCELLED = 3
    FAILED = 4
    PENDING = 5
    ENDED_UNEXPECTEDLY = 6
    SUCCEEDED = 7
    STOPPING = 8
    COMPLETED = 9


# Display labels for the status codes, used in reports.
STATUS_LABELS = {
    Status.CREATED: "Created",
    Status.RUNNING: "Running",
    Status.CANCELLED: "Cancelled",
    Status.FAILED: "Failed",
    Status.PENDING: "Pending",
    Status.ENDED_UNEXPECTEDLY: "Ended Unexpectedly",
    Status.SUCCEEDED: "Succeeded",
    Status.STOPPING: "Stopping",
    Status.COMPLETED: "Completed",
}
UNFINISHED_STATUSES = (Status.CREATED, Status.RUNNING, Status.PENDING, Status.STOPPING)
FINISHED_STATUSES = tuple(
    status for status in Status if status not in UNFINISHED_STATUSES
)

# Event names in the message log.
ERROR = "OnError"
WARNING = "OnWarning"
INFORMATION = "OnInformation"
TASK_BEGIN = "OnPreExecute"
TASK_END = "OnPostExecute"
TASK_FAILED = "OnTaskFailed"

PACKAGE_COLUMNS = ("folder_name", "project_name", "package_name")


def package() -> Column:
    """Return a ``package`` struct of the run's normalized folder, project and package names."""
    return struct(*(fold(name).alias(name) for name in PACKAGE_COLUMNS)).alias(
        "package"
    )


def has_status(*statuses: Status) -> Column:
    """Check whether ``status`` is one of the given codes. A null status yields null."""
    return col("status").isin([int(status) for status in statuses])


def succeeded() -> Column:
    """Check whether the run succeeded. A null status yields null."""
    return has_status(Status.SUCCEEDED)


def successful_run_id() -> Column:
    """Return the run ID if it succeeded, else null, so the maximum per package is its latest successful run."""
    return when(succeeded(), col("execution_id"))


def status_label() -> Column:
    """Return the display label for the run's status, or null for an unknown code."""
    return coalesce(
        *(when(has_status(status), label) for status, label in STATUS_LABELS.items())
    )


def is_event(*event_names: str) -> Column:
    """Check whether the message's ``event_name`` is one of the given names."""
    return col("event_name").isin(*event_names)
