"""Operators that prepare large text collections for language-model training."""

from promoledger.session import ship_library_by_value

ship_library_by_value()
