"""Batches of consecutive documents with their token ids concatenated into one array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class TokenBatch(NamedTuple):
    """A batch of tokenized documents. The tokens of ``doc_ids[i]`` are ``ids[ends[i] - lengths[i] : ends[i]]``."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


def iter_token_batches(
    documents: Iterable[tuple[int | None, np.ndarray]], min_tokens: int
) -> Iterator[TokenBatch]:
    """Group whole documents into batches of at least ``min_tokens`` tokens. The last batch may be smaller."""
    buffer, num_tokens = [], 0
    for doc_id, ids in documents:
        buffer.append((doc_id, ids))
        num_tokens += len(ids)
        if num_tokens >= min_tokens:
            yield _build_token_batch(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield _build_token_batch(buffer)


def _build_token_batch(documents: list[tuple[int | None, np.ndarray]]) -> TokenBatch:
    doc_ids, token_arrays = zip(*documents)
    lengths = np.array([len(ids) for ids in token_arrays])
    return TokenBatch(
        list(doc_ids), lengths, np.cumsum(lengths), np.concatenate(token_arrays)
    )
