"""Multi-column expressions for unpivoting a row and comparing two versions of it."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a column name to its value in one version of a row.
RowAccessor = Callable[[str], Column]


def row_accessor(alias: str) -> RowAccessor:
    """Return an accessor for the columns of an aliased DataFrame or the fields of a struct column."""
    return lambda name: F.col(f"{alias}.{name}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def differs(old: RowAccessor, new: RowAccessor, column: str) -> Column:
    """Check whether a column differs between two versions of a row, using null-safe equality."""
    return ~old(column).eqNullSafe(new(column))


def differing_columns(
    old: RowAccessor, new: RowAccessor, columns: Iterable[str]
) -> Column:
    """Return the comma-separated names of the changed columns, or an empty string if none changed."""
    return F.concat_ws(
        ",", *[F.when(differs(old, new, column), column) for column in columns]
    )


def stack(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals.

    This scans the input once, whereas a union of selects would scan it once per select.
    """
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )
