"""Failure isolation helpers, so that one failing feed or folder does not block the others."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession

from skyledger.session import run_concurrently

Item = TypeVar("Item")
Result = TypeVar("Result")


def try_in_parallel(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> tuple[dict[Item, Result], dict[Item, Exception]]:
    """Run a lightweight `action` on each item concurrently. Return results and errors by item."""
    results, errors = {}, {}

    def process_item(item: Item) -> None:
        try:
            results[item] = action(item)
        except Exception as error:
            errors[item] = error

    run_concurrently(spark, *(partial(process_item, item) for item in items))
    return results, errors


def try_with_bisection(
    items: Sequence[Item], action: Callable[[Sequence[Item]], object]
) -> dict[Item, Exception]:
    """Run `action` on all items as one batch, recursively retrying each half on failure.

    Return the errors of the items that fail individually. One bad item in n costs 2 log n attempts.
    """
    try:
        if items:
            action(items)
    except Exception as error:
        if len(items) == 1:
            return {items[0]: error}
    else:
        return {}
    mid = len(items) // 2
    return try_with_bisection(items[:mid], action) | try_with_bisection(
        items[mid:], action
    )


def capture_error(action: Callable[[], object]) -> str:
    """Run `action` and return its formatted error, or an empty string on success."""
    try:
        action()
    except Exception as error:
        return format_error(error)
    return ""


def format_error(error: Exception) -> str:
    """Format an exception for the log as `Type: message`."""
    return f"{type(error).__name__}: {error}"
