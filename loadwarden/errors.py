"""Errors that abort a load. In every case the table's existing rows are left unchanged."""


class LoadError(Exception):
    """Base class for all errors raised while setting up or running a load."""


class DefinitionError(LoadError):
    """Column, type or key definitions are incompatible, regardless of the data."""


class SourceNotFound(LoadError):
    """The named source table does not exist or cannot be opened."""


class SourceChanged(LoadError):
    """The source rows changed between validation and write."""


class TableOwnershipConflict(LoadError):
    """A mirror's staging or target table is already loaded from another source."""


class RowsRejected(LoadError):
    """Rows violate the table's key, nullability or type constraints. ``inspection`` holds the counts."""

    def __init__(self, table, inspection):
        super().__init__(f"{table} keeps its rows: {'; '.join(inspection.problems)}")
        self.table = table
        self.inspection = inspection
