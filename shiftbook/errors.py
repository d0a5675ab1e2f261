"""Exceptions raised by shiftbook jobs."""


class ShiftbookError(Exception):
    """Base class for all errors raised by this package."""


class MissingTableError(ShiftbookError):
    """A required table is missing from the data directory."""


class SchemaMismatchError(ShiftbookError):
    """A column declared in the schema is missing from the input or has a different type."""


class DuplicateKeyError(ShiftbookError):
    """A lookup table has a duplicate join key, which would fan out attendance rows."""


class RowCountMismatchError(ShiftbookError):
    """A table's row count does not match its source."""


class TooManyRowsError(ShiftbookError):
    """A list of dates or files collected for planning exceeds the row limit."""


class IncompleteLoadError(ShiftbookError):
    """An interrupted load must be rerun before the store's historical data can be modified."""
