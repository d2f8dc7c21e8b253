"""Exception types raised by cellmill."""


class CellmillError(Exception):
    """Base class for all cellmill exceptions."""


class OptionsError(CellmillError, ValueError):
    """Raised when an import fails validation before reading any input.

    ``verdict`` is a short, stable error code, such as ``"row key count"``.
    """

    def __init__(self, verdict: str, detail: str):
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


class BadRecordError(CellmillError):
    """Raised on a bad record in strict mode. The message includes the reason and location."""


class TableError(CellmillError):
    """Raised when a table or output folder is in an invalid state for an operation."""


class IntegrityError(CellmillError):
    """Raised when written data has the wrong sort order, the wrong region or mismatched counts."""
