"""Exceptions that prevent a job from publishing invalid data."""


class IntegrityError(ValueError):
    """Raised when a primary or foreign key constraint is violated."""


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between pipeline stages."""
