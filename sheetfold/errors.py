"""Exceptions that abort a whole run. Errors in a single sheet are reported as data instead."""


class InputError(Exception):
    """A required input is missing or invalid."""


class MissingTableError(InputError):
    """A table does not exist."""


class MissingDictionaryError(MissingTableError):
    """The id dictionary does not exist."""


class MissingColumnError(InputError):
    """A table lacks a required column."""


class CategoryListError(InputError):
    """The category list is missing, empty or not UTF-8 text."""


class StoreError(Exception):
    """Output could not be stored in a consistent state; nothing was committed."""
