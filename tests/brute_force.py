"""Naive single-machine reference implementations used to verify the library's results."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fuelstats.functions.cells import NULL_TOKENS
from fuelstats.schema import RATING_COLUMNS, VALID_RANGES

_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def read_cell(name: str, cell: str | None) -> str | float | None:
    """Normalize a raw cell: map null tokens to None, parse numbers and strip rating text."""
    if cell is None or cell in NULL_TOKENS:
        return None
    if name in VALID_RANGES:
        return float(cell) if _NUMBER.fullmatch(cell) else None
    return cell.strip() if name in RATING_COLUMNS else cell


def clean_row(cells: Sequence) -> tuple | None:
    """Convert a rating's 11 normalized cells to 14 cleaned values, or None if it is invalid."""
    row = dict(zip(RATING_COLUMNS, cells, strict=True))
    if not all(
        row[c] is not None and low <= row[c] <= high
        for c, (low, high) in VALID_RANGES.items()
    ):
        return None
    row.update(year=int(row["year"]), cyl=int(row["cyl"]))
    gallons_per_mile = 0.55 / row["cty"] + 0.45 / row["hwy"]
    band = ["Low", "Moderate", "Efficient", "High"][
        sum(1 / gallons_per_mile > edge for edge in (18, 23, 28))
    ]
    return *row.values(), 1 / gallons_per_mile, 100 * gallons_per_mile, band


class Upload(NamedTuple):
    """A file's validation result. Records hold the rating cells in schema order, then extras."""

    status: str
    missing_columns: str | None = None
    records: tuple[tuple, ...] = ()

    def read_records(self) -> list[tuple]:
        """Return the records with every cell normalized."""
        num_columns = len(RATING_COLUMNS)
        return [
            (
                *map(read_cell, RATING_COLUMNS, cells),
                *(read_cell("", c) for c in cells[num_columns:]),
            )
            for cells in self.records
        ]

    def clean_rows(self) -> list[tuple]:
        """Return the cleaned values of the valid records."""
        rows = (
            clean_row(cells[: len(RATING_COLUMNS)]) for cells in self.read_records()
        )
        return [row for row in rows if row]


def check_upload(content: str | None) -> Upload:
    """Parse a CSV file character by character and validate its structure."""
    records, _, quotes_closed = split_csv(content)
    if not records:
        return Upload("empty")
    header, *body = records
    if missing_columns := sorted(set(RATING_COLUMNS) - set(header)):
        return Upload("missing_columns", ", ".join(missing_columns))
    if not quotes_closed or any(len(cells) > len(header) for cells in body):
        return Upload("malformed")
    indices = [header.index(name) for name in RATING_COLUMNS]
    indices += [index for index in range(len(header)) if index not in indices]
    padded = [cells + [None] * len(header) for cells in body]
    return Upload(
        "ok", None, tuple(tuple(cells[index] for index in indices) for cells in padded)
    )


def find_csv_errors(content: str | None) -> list[tuple]:
    """Return (record number, line number, error, expected cells, actual cells) per bad record."""
    records, line_numbers, quotes_closed = split_csv(content)
    errors = [
        (index, line_numbers[index], "too_many_cells", len(records[0]), len(cells))
        for index, cells in enumerate(records if quotes_closed else records[:-1])
        if len(cells) > len(records[0])
    ]
    if not quotes_closed:
        errors.append(
            (len(line_numbers) - 1, line_numbers[-1], "unclosed_quote", None, None)
        )
    return errors


def split_csv(content: str | None) -> tuple[list[list[str]], list[int], bool]:
    """Return the CSV records, their starting line numbers, and whether all quotes are closed."""
    text = (content or "").removeprefix("\ufeff") + "\n"
    records, line_numbers, cells = [], [], [""]
    pos = line_start = cell_start = 0
    in_quotes = False
    while pos < len(text):
        char, step = text[pos], 1
        if in_quotes and text.startswith('""', pos):
            cells[-1] += '"'
            step = 2
        elif char == '"' and (in_quotes or pos == cell_start):
            in_quotes = not in_quotes
        elif not in_quotes and char == ",":
            cells.append("")
            cell_start = pos + 1
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            step = 1 if char == "\n" else 2
            if pos > line_start:
                records.append(cells)
                line_numbers.append(1 + text.count("\n", 0, line_start))
            cells = [""]
            line_start = cell_start = pos + step
        else:
            cells[-1] += char
        pos += step
    if in_quotes:
        return (
            [*records, cells],
            [*line_numbers, 1 + text.count("\n", 0, line_start)],
            False,
        )
    return records, line_numbers, True


def signed_rank_test(differences: Sequence[float]) -> tuple:
    """Return the Wilcoxon test's pair count, both rank sums, statistic, z-score and p-value."""
    nonzero = [diff for diff in differences if diff]
    magnitudes = sorted(map(abs, nonzero))
    ranks = [
        magnitudes.index(abs(diff)) + (magnitudes.count(abs(diff)) + 1) / 2
        for diff in nonzero
    ]
    w_plus = float(
        sum(rank for rank, diff in zip(ranks, nonzero, strict=True) if diff > 0)
    )
    w_minus = sum(ranks) - w_plus
    if not nonzero:
        return 0, 0.0, 0.0, 0.0, None, None
    z = (min(w_plus, w_minus) - sum(ranks) / 2) / math.sqrt(
        sum(rank**2 for rank in ranks) / 4
    )
    return (
        len(nonzero),
        w_plus,
        w_minus,
        min(w_plus, w_minus),
        z,
        math.erfc(-z / math.sqrt(2)),
    )


def resample_medians(
    values: Sequence[float], num_resamples: int = 100_000
) -> np.ndarray:
    """Draw bootstrap resamples of ``values`` and return the median of each."""
    indices = np.random.default_rng(1).integers(
        len(values), size=(num_resamples, len(values))
    )
    return np.median(np.asarray(values)[indices], axis=1)


def assert_bootstrap_interval(low: float, high: float, values: Sequence[float]) -> None:
    """Assert that both bounds are within one percentile of a naive 95% bootstrap interval."""
    quantiles = np.quantile(resample_medians(values), [0.015, 0.035, 0.965, 0.985])
    assert quantiles[0] <= low <= quantiles[1]
    assert quantiles[2] <= high <= quantiles[3]


def ks_distance(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between two empirical CDFs."""
    grid = np.union1d(sample_a, sample_b)
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(x), grid, side="right") / len(x)
        for x in (sample_a, sample_b)
    )
    return float(np.abs(cdf_a - cdf_b).max())


def is_multiset_subset(subset: Sequence, superset: Sequence) -> bool:
    """Return True if no element occurs more often in ``subset`` than in ``superset``."""
    return Counter(subset) <= Counter(superset)
