"""Slow, independent reference implementations used as test oracles."""

import html
import io
import math
import re
import zipfile
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction


def compute_decile_edges(values: Sequence[float]) -> list[Fraction]:
    """Return the eleven linearly interpolated decile edges, including the minimum and maximum."""
    sorted_values = sorted(map(Fraction, values))
    positions = [Fraction(i * (len(sorted_values) - 1), 10) for i in range(11)]
    return [
        sorted_values[int(p)]
        + p % 1 * (sorted_values[math.ceil(p)] - sorted_values[int(p)])
        for p in positions
    ]


def compute_drift(current: Sequence[float], reference: Sequence[float]) -> tuple:
    """Return both sample sizes, the KL divergence and the PSI, binning at the deciles of the pooled samples."""
    if not current or not reference:
        return len(current), len(reference), None, None
    bin_edges = compute_decile_edges([*current, *reference])[1:-1]

    def compute_bin_proportions(values: Sequence[float]) -> list[float]:
        counts = Counter(bisect_right(bin_edges, Fraction(value)) for value in values)
        return [(counts[bin_index] + 1) / (len(values) + 10) for bin_index in range(10)]

    bins = list(
        zip(compute_bin_proportions(current), compute_bin_proportions(reference))
    )
    kl = sum(ref * math.log(ref / cur) for cur, ref in bins)
    return (
        len(current),
        len(reference),
        kl,
        sum((cur - ref) * math.log(cur / ref) for cur, ref in bins),
    )


def parse_sheet_rows(content: bytes) -> dict[int, dict[str, str | float]]:
    """Parse the first sheet of a simple workbook with regular expressions, returning rows keyed by row number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    def parse_cell(attributes: str, body: str) -> str | float:
        text = re.sub(r"<[^>]*>", "", body)
        if 't="s"' in attributes:
            return parse_cell("inlineStr", shared_strings[int(text)])
        return html.unescape(text) if "inlineStr" in attributes else float(text)

    rows = defaultdict(dict)
    for col_letters, row_number, *cell in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.DOTALL
    ):
        if parse_cell(*cell) != "":
            rows[int(row_number)][col_letters] = parse_cell(*cell)
    header = rows.pop(1)
    return {
        row_number: {
            header.get(col_letters): value for col_letters, value in cells.items()
        }
        for row_number, cells in rows.items()
    }
