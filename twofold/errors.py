"""Exceptions raised when a job receives invalid input or cannot complete."""


class InputError(ValueError):
    """The input data or configuration is invalid."""


class TooLargeError(RuntimeError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""


class ConvergenceError(RuntimeError):
    """An iterative fit reached its iteration limit without converging."""
