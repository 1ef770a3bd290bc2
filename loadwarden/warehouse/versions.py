"""Clean up table versions that a long-running writer, such as a streaming query, has itself written and superseded."""

from collections import Counter, defaultdict, deque
from collections.abc import Sequence

from loadwarden.folders import NewFolder


class VersionRetentionPolicy:
    """Retains the current version of each table or partition and the previous ``keep_replaced`` versions."""

    def __init__(self, keep_replaced: int):
        if keep_replaced < 0:
            raise ValueError("keep_replaced cannot be negative")
        self._kept = keep_replaced + 1
        self._history: defaultdict[tuple[str, str], deque[NewFolder]] = defaultdict(
            deque
        )
        self._parts_left: Counter[NewFolder] = Counter()

    def published(
        self, table: str, folder: NewFolder, partition_paths: Sequence[str] = ("",)
    ) -> None:
        """Record a commit of the given partitions (by default, the whole folder) and delete expired versions."""
        if not partition_paths:
            folder.remove()
        for partition_path in partition_paths:
            self._parts_left[folder] += 1
            history = self._history[table, partition_path]
            history.append(folder)
            if len(history) > self._kept:
                self._free(history.popleft(), partition_path)

    def _free(self, folder: NewFolder, partition_path: str) -> None:
        self._parts_left[folder] -= 1
        if self._parts_left[folder]:
            folder.remove_part(partition_path.strip("/"))
        else:
            del self._parts_left[folder]
            folder.remove()
