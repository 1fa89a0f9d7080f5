"""Front coding of sorted string runs, and merging with a longest common prefix (LCP) loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

import numpy as np
import pyarrow as pa

from dripmeter.llm.strings import ByteStrings

_EXHAUSTED = -1


def front_code(
    strings: ByteStrings, run_starts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Encode sorted runs as each string's LCP length with its predecessor and its remaining bytes."""
    indices = np.arange(len(strings))
    shared = strings.common_prefixes(indices, np.maximum(indices - 1, 0))
    shared[run_starts] = 0
    return shared, strings.parts(strings.offsets[:-1] + shared, strings.offsets[1:])


def merge_runs(
    shared: list[int], tails: list[bytes], run_starts: list[int]
) -> tuple[list[int], list[int], list[bytes]]:
    """Merge concatenated front-coded runs.

    Returns the entry indices in sorted order, each entry's LCP length with its predecessor, and
    the decoded strings.

    Each node stores the loser of its last comparison and its LCP with the winner. All comparisons
    on the path to the root are against strings that lost to the last output, so the longer LCP wins
    without reading any bytes. Bytes are compared only on ties, starting after the common prefix.
    """
    num_runs = len(run_starts)
    cursors = list(run_starts)
    ends = [*run_starts[1:], len(tails)]
    heads = [tails[start] for start in run_starts]
    losers: list[int | None] = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(run: int, prefix: int) -> tuple[int, int]:
        node = (run + num_runs) >> 1
        while node:
            other_run = losers[node]
            other_prefix = loser_lcps[node]
            if other_run is None:
                losers[node] = run
                break
            if prefix < other_prefix:
                losers[node], loser_lcps[node], run, prefix = (
                    run,
                    prefix,
                    other_run,
                    other_prefix,
                )
            elif prefix == other_prefix != _EXHAUSTED:
                loser_lcps[node], is_greater = compare_from(
                    heads[run], heads[other_run], prefix
                )
                if is_greater:
                    losers[node], run = run, other_run
            node >>= 1
        return run, prefix

    winner = prefix = 0
    for run in range(num_runs):
        winner, prefix = sift_up(run, 0)
    order, lcps, strings = [], [], []
    for _ in tails:
        order.append(cursors[winner])
        lcps.append(prefix)
        strings.append(heads[winner])
        cursors[winner] = entry = cursors[winner] + 1
        if entry < ends[winner]:
            heads[winner] = heads[winner][: shared[entry]] + tails[entry]
            winner, prefix = sift_up(winner, shared[entry])
        else:
            winner, prefix = sift_up(winner, _EXHAUSTED)
    return order, lcps, strings


def compare_from(this: bytes, that: bytes, prefix: int) -> tuple[int, bool]:
    """Return the LCP length and whether ``this > that``, given that ``prefix`` bytes already match."""
    limit = min(len(this), len(that))
    this_value = int.from_bytes(this[prefix:limit])
    that_value = int.from_bytes(that[prefix:limit])
    if this_value == that_value:
        return limit, len(this) > limit
    return (
        limit - ((this_value ^ that_value).bit_length() + 7) // 8,
        this_value > that_value,
    )
