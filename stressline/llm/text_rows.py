"""Reading text columns inside Arrow functions in runs of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_groups(texts: pa.Array, most_bytes: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of rows of a text column: the first row's number and the UTF-8 texts, NULL as empty.

    A run ends when it holds ``most_bytes``, so it is at most that and one text long.
    """
    first, size, group = 0, 0, []
    for i, text in enumerate(texts.cast(pa.large_binary())):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= most_bytes:
            yield first, group
            first, size, group = i + 1, 0, []
    if group:
        yield first, group
