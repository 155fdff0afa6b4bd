"""Custom exceptions raised by jobs."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def reconcile(check_name: str, expected: int, actual: int) -> None:
    """Raise ``ReconciliationError`` if an output count differs from the input count."""
    if expected != actual:
        raise ReconciliationError(f"{check_name}: expected {expected}, found {actual}")
