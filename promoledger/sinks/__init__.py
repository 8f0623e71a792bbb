"""Key-based updates of date-keyed report tables."""

__all__ = [
]
