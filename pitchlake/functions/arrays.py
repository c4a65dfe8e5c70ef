"""Array helpers for parsed XML, where a missing list of child elements is null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each item and concatenate the resulting arrays in order. Null arrays are treated as empty."""
    arrays = F.transform(items, lambda item: F.coalesce(func(item), F.array()))
    return F.coalesce(F.flatten(arrays), F.array())


def flatten_path(items: Column, *path: str) -> Column:
    """Flatten the nested arrays along `path` into a single array, in document order."""
    if not path:
        return items
    return flatten_path(flat_map(items, lambda item: item[path[0]]), *path[1:])


def pad_empty_with_null(items: Column) -> Column:
    """Replace a null or empty array with a single null element, giving outer join semantics."""
    return F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(None)))


def offsets(sizes: Column) -> Column:
    """Compute the exclusive prefix sum of positive sizes in linear time: [2, 1, 3] gives [0, 2, 3]."""
    local_positions = F.flatten(
        F.transform(sizes, lambda size: F.sequence(F.lit(1), size))
    )
    return F.array_compact(
        F.transform(
            local_positions,
            lambda local_position, index: F.when(local_position == 1, index),
        )
    )


def find_last(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the last item that matches `predicate`, or null if none does."""
    return F.try_element_at(F.filter(items, predicate), F.lit(-1))
