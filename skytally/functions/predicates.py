"""Row predicates. Filters use simple comparisons to allow predicate pushdown and partition pruning."""

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_present(*columns: str) -> Column:
    """Return true if all the columns are non-null."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def is_one_of(columns: Iterable[str], combinations: Iterable[Sequence]) -> Column:
    """Build a null-safe, multi-column IN predicate. `None` matches null, and the result is never null.

    Leading values with the same set of suffixes share a predicate, so full years of months need two short IN lists.
    """
    column, *remaining_columns = columns
    suffixes_by_value = defaultdict(set)
    for value, *suffix in combinations:
        suffixes_by_value[value].add(tuple(suffix))
    values_by_suffixes = defaultdict(set)
    for value, suffixes in suffixes_by_value.items():
        values_by_suffixes[frozenset(suffixes)].add(value)

    predicate = F.lit(False)
    for suffixes, values in values_by_suffixes.items():
        is_match = _is_in(F.col(column), values)
        predicate |= (
            is_match & is_one_of(remaining_columns, suffixes)
            if remaining_columns
            else is_match
        )
    return predicate


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def _is_in(column: Column, values: set) -> Column:
    in_values = column.isin(sorted(values - {None}))
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )
