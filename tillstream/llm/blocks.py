"""Arrow columns in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def in_blocks(texts: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, list[str | None]]]:
    """A column's texts in runs of about ``size`` characters, each with its first row's number.

    A longer text is a run of its own, with the texts before it.
    """
    start, length, held = 0, 0, []
    for at, text in enumerate(texts):
        held.append(text.as_py())
        length += len(held[-1] or "")
        if length > size or at + 1 == len(texts):
            yield start, held
            start, length, held = at + 1, 0, []
