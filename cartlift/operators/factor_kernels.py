"""Linear algebra kernels that ALS tasks run on one block of users or items.

Code ``c`` maps to row ``c // blocks`` of block ``c % blocks``. Arrays are serialised as raw bytes
in messages: rows with the destination ``block``, the ``sender`` and the ``kind`` of their ``data``.
This module is pickled by value for the executors and imports nothing from the package.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# ``places`` holds the vectors' row indices in the receiver's matrix, which has ``size`` rows.
MESSAGE_SCHEMA = (
    "block int, sender int, kind string, size int, places binary, data binary"
)
VECTOR_SCHEMA = "code int, features array<float>"

Batches = Iterable[pa.RecordBatch]

_LAYOUT = {"degrees": np.int32, "partners": np.int32, "confidences": np.float32}
_VECTORS_PER_MESSAGE = 2_048
_PAIRS_PER_TILE = 4_096


def lay_out(blocks: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Serialise a block's ``own, other, confidence`` rows and request the other side's vectors.

    Pairs are sorted by degree (pairs per id), so ids of equal degree can be solved as a batch.
    """
    if not (batches := list(batches)):
        return
    own, other, confidences = (
        c.to_numpy() for c in pa.Table.from_batches(batches).columns
    )
    block, rows = own[0] % blocks, own // blocks
    addresses = (other % blocks).astype(np.int64) << 32 | other // blocks
    required, places = np.unique(addresses, return_inverse=True)
    degrees = np.bincount(rows)
    order = np.lexsort((other, rows, degrees[rows]))
    yield _build_message(block, block, "degrees", degrees.astype(np.int32))
    yield _build_message(block, block, "partners", places[order].astype(np.int32))
    yield _build_message(block, block, "confidences", confidences[order])
    for owner_block, indices in _group_by_block(required >> 32):
        owner_rows = (required[indices] & 0xFFFFFFFF).astype(np.int32)
        yield _build_message(
            owner_block, block, "request", owner_rows, indices, len(required)
        )


def pack_vectors(blocks: int, codes: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Serialise ``code, features`` rows into per-block messages. All codes are below ``codes``."""
    for batch in batches:
        rows, block_ids = np.divmod(batch["code"].to_numpy(), blocks)
        vectors = batch["features"].flatten().to_numpy().reshape(len(rows), -1)
        for block, indices in _group_by_block(block_ids):
            yield _build_message(
                block,
                block,
                "vectors",
                vectors[indices],
                rows[indices],
                codes // blocks + 1,
            )


def unpack_vectors(blocks: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deserialise messages into ``code, features`` rows; the inverse of ``pack_vectors``."""
    for message in _iter_messages(batches):
        rows, vectors = _decode_vectors(message)
        features = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])
        codes = rows * blocks + message["block"]
        yield pa.record_batch(
            {"code": codes, "features": features.cast(pa.list_(pa.float32()))}
        )


def send(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Respond to requests for a block's own vectors."""
    vectors, received = _receive_messages(batches)
    if received:
        yield from _build_responses(vectors, received["request"])


def solve(regularisation: float, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Solve for a block's vectors and send them to any requesting blocks, or else to itself."""
    other_vectors, received = _receive_messages(batches)
    if not received:
        return
    degrees, partners, confidences = (
        np.frombuffer(received[kind][0]["data"], dtype)
        for kind, dtype in _LAYOUT.items()
    )
    grams = sorted(received["gram"], key=lambda message: message["sender"])
    gram = sum(np.frombuffer(message["data"]) for message in grams).reshape(
        other_vectors.shape[1], -1
    )
    vectors = _solve_least_squares(
        other_vectors, gram, degrees, partners, confidences, regularisation
    )
    if received["request"]:
        yield from _build_responses(vectors, received["request"])
        return
    block = received["degrees"][0]["block"]
    for rows in _iter_chunks(np.flatnonzero(degrees), _VECTORS_PER_MESSAGE):
        yield _build_message(block, block, "vectors", vectors[rows], rows, len(vectors))


def _solve_least_squares(
    other_vectors: np.ndarray,
    gram: np.ndarray,
    degrees: np.ndarray,
    partners: np.ndarray,
    confidences: np.ndarray,
    regularisation: float,
) -> np.ndarray:
    """Solve ``(gram + regularisation * degree + Y'CY) x = Y'(1 + c)`` for each id's vector x.

    Y holds the vectors of the ids it is paired with, and the diagonal matrix C their confidences c.
    The first two terms are also diagonal in the eigenbasis of ``gram``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    vectors = np.zeros((len(degrees), len(gram)), np.float32)
    start = 0
    for degree in np.unique(degrees[degrees > 0]).tolist():
        ridge = regularisation * degree
        for rows in _iter_chunks(
            np.flatnonzero(degrees == degree), max(1, _PAIRS_PER_TILE // degree)
        ):
            pair_slice = slice(start, start := start + len(rows) * degree)
            places = partners[pair_slice].reshape(-1, degree)
            weights = confidences[pair_slice].reshape(-1, degree, 1).astype(np.float64)
            if degree < len(gram):
                whitening = eigenvectors / np.sqrt(eigenvalues + ridge)
                vectors[rows] = _solve_woodbury(
                    other_vectors, places, weights, whitening
                )
            else:
                regularised_gram = gram + ridge * np.eye(len(gram))
                vectors[rows] = _solve_normal_equations(
                    other_vectors, places, weights, regularised_gram
                )
    return vectors


def _solve_woodbury(
    other_vectors: np.ndarray,
    places: np.ndarray,
    weights: np.ndarray,
    whitening: np.ndarray,
) -> np.ndarray:
    """Solve low-degree ids with the Woodbury identity, which needs only one equation per pair."""
    whitened = (other_vectors.take(places.ravel(), axis=0) @ whitening).reshape(
        *places.shape, -1
    )
    lhs = whitened @ whitened.swapaxes(1, 2)
    diagonal = np.arange(places.shape[1])
    lhs[:, diagonal, diagonal] += 1 / weights[..., 0]
    coefficients = np.linalg.solve(lhs, 1 + 1 / weights)
    return np.einsum("ip,ipf->if", coefficients[..., 0], whitened) @ whitening.T


def _solve_normal_equations(
    other_vectors: np.ndarray,
    places: np.ndarray,
    weights: np.ndarray,
    regularised_gram: np.ndarray,
) -> np.ndarray:
    """Accumulate the normal equations one tile of pairs at a time, then solve them."""
    lhs, rhs = regularised_gram, 0.0
    for tile in _iter_chunks(np.arange(places.shape[1]), _PAIRS_PER_TILE):
        tile_vectors = other_vectors.take(places[:, tile], axis=0).astype(np.float64)
        lhs = lhs + tile_vectors.swapaxes(1, 2) @ (tile_vectors * weights[:, tile])
        rhs = rhs + tile_vectors.swapaxes(1, 2) @ (1 + weights[:, tile])
    return np.linalg.solve(lhs, rhs)[..., 0]


def _build_responses(
    vectors: np.ndarray, requests: list[dict]
) -> Iterator[pa.RecordBatch]:
    """Yield the requested vectors, or the block's Gram matrix for a request without rows."""
    tiles = (tile.astype(np.float64) for tile in _iter_chunks(vectors, _PAIRS_PER_TILE))
    gram = sum(tile.T @ tile for tile in tiles)
    for request in requests:
        address = request["sender"], request["block"]
        if request["data"] is None:
            yield _build_message(*address, "gram", gram)
        else:
            rows, places = (
                np.frombuffer(request[name], np.int32) for name in ("data", "places")
            )
            yield _build_message(
                *address, "vectors", vectors.take(rows, axis=0), places, request["size"]
            )


def _receive_messages(
    batches: Batches,
) -> tuple[np.ndarray | None, dict[str, list[dict]]]:
    """Return the vector matrix and other messages by kind, or ``(None, {})`` for an empty block."""
    matrix, received = None, defaultdict(list)
    for message in _iter_messages(batches):
        if message["kind"] != "vectors":
            received[message["kind"]].append(message)
            continue
        places, vectors = _decode_vectors(message)
        if matrix is None:
            matrix = np.zeros((message["size"], vectors.shape[1]), np.float32)
        matrix[places] = vectors
    return matrix, {} if matrix is None else received


def _build_message(
    block: int,
    sender: int,
    kind: str,
    data: np.ndarray,
    places: Iterable[int] = (),
    size: int = 0,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "sender": pa.array([sender], pa.int32()),
            "kind": pa.array([kind], pa.string()),
            "size": pa.array([size], pa.int32()),
            "places": _to_binary_value(np.asarray(places, np.int32)),
            "data": _to_binary_value(data),
        }
    )


def _to_binary_value(array: np.ndarray) -> pa.BinaryArray:
    """Wrap the array's bytes in a single binary value without copying."""
    offsets = pa.py_buffer(np.array([0, array.nbytes], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, pa.py_buffer(array)])


def _iter_messages(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _decode_vectors(message: dict) -> tuple[np.ndarray, np.ndarray]:
    places = np.frombuffer(message["places"], np.int32)
    return places, np.frombuffer(message["data"], np.float32).reshape(len(places), -1)


def _group_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block in ``block_ids`` with its indices, in chunks that fit one message."""
    order = np.argsort(block_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
        for chunk in _iter_chunks(indices, _VECTORS_PER_MESSAGE):
            yield block_ids[chunk[0]], chunk


def _iter_chunks(array: np.ndarray, length: int) -> Iterator[np.ndarray]:
    return (array[start : start + length] for start in range(0, len(array), length))
