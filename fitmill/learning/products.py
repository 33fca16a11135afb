"""Multithreaded matrix multiplication and ``map``, for stages with fewer tasks than the cluster has cores."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np

MatmulFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# A ``map``-like function that may process items concurrently.
MapFn = Callable[..., Iterator]
# Below this many multiplications, thread dispatch overhead outweighs the speedup.
MIN_PARALLEL_WORK = 2**24
# Chunks align with the tiles of common BLAS kernels, so the summation order matches the unchunked product.
TILE_SIZE = 48


@contextmanager
def shared_product(threads: int) -> Iterator[MatmulFn]:
    """Yield a matmul function that splits large products across a thread pool scoped to the ``with`` block."""

    def parallel_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shape = len(left), right.shape[1]
        if (
            threads == 1
            or left.size * shape[1] < MIN_PARALLEL_WORK
            or max(shape) <= TILE_SIZE
        ):
            return left @ right
        result = np.empty(shape, np.result_type(left, right))
        chunk_size = TILE_SIZE * math.ceil(max(shape) / (TILE_SIZE * threads))

        def multiply_chunk(start: int) -> None:
            chunk = slice(start, start + chunk_size)
            rows, columns = (
                (chunk, slice(None)) if shape[0] >= shape[1] else (slice(None), chunk)
            )
            np.matmul(left[rows], right[:, columns], out=result[rows, columns])

        list(pool.map(multiply_chunk, range(0, max(shape), chunk_size)))
        return result

    with ThreadPoolExecutor(threads) as pool:
        yield parallel_matmul


@contextmanager
def shared_loop(threads: int) -> Iterator[MapFn]:
    """Yield a ``map`` backed by a thread pool scoped to the ``with`` block, or the built-in for a single thread."""
    with ThreadPoolExecutor(threads) as pool:
        yield pool.map if threads > 1 else map
