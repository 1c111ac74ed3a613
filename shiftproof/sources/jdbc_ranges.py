"""Split a database table into balanced range partitions for parallel JDBC reads."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Range(NamedTuple):
    """A SQL predicate and the number of rows it matched at planning time."""

    condition: str
    rows: int


@dataclass(frozen=True)
class RangePartitioner:
    """Finds ranges of about `part_rows` rows, querying the database to respect its collation.

    `count(predicate)` returns a row count. `value_at(column, predicate, offset)` returns the value
    at that offset in the sorted column as a SQL literal, or None if the offset is past the end.
    """

    count: Callable[[str], int]
    value_at: Callable[[str, str, int], str | None]
    part_rows: int

    def ranges(self, parent: Range, columns: Sequence[str]) -> Iterator[Range]:
        """Yield disjoint ranges that cover `parent`, even if rows are inserted concurrently.

        The first column is split by row count, so its type and any gaps in its values do not
        matter. Nulls and skewed values are split further on the next column.
        """
        if parent.rows <= self.part_rows or not columns:
            yield parent
            return
        column, *next_columns = columns
        yield from self.ranges(
            self._counted(f"{parent.condition} AND {column} IS NULL"), next_columns
        )
        remaining = f"{parent.condition} AND {column} IS NOT NULL"
        while boundary := self.value_at(column, remaining, self.part_rows - 1):
            candidate = self._counted(f"{remaining} AND {column} <= {boundary}")
            if not candidate.rows:
                break
            if candidate.rows > self.part_rows * 5 // 4:
                yield self._counted(f"{remaining} AND {column} < {boundary}")
                skewed_range = self._counted(
                    f"{parent.condition} AND {column} = {boundary}"
                )
                yield from self.ranges(skewed_range, next_columns)
            else:
                yield candidate
            remaining = f"{parent.condition} AND {column} > {boundary}"
        yield self._counted(remaining)

    def parts(self, ranges: Iterable[Range]) -> list[str]:
        """Return one predicate per partition, merging small adjacent ranges to save connections."""
        partitions, cumulative_rows = [[]], 0
        for predicate, row_count in ranges:
            if (
                row_count
                and cumulative_rows + row_count / 2 > len(partitions) * self.part_rows
            ):
                partitions.append([])
            partitions[-1].append(f"({predicate})")
            cumulative_rows += row_count
        return [" OR ".join(predicates) for predicates in partitions if predicates]

    def _counted(self, predicate: str) -> Range:
        return Range(predicate, self.count(predicate))
