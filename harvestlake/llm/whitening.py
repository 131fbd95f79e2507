"""Whitening of embeddings: uncorrelated components of unit variance, from the singular values of the centred rows.

Tasks reduce their centred rows to triangular factors by QR decomposition, and
factors to fewer factors, so that covariances are never formed from raw products.
The last factor is small. Reflections make it bidiagonal, qd transforms with shifts
find its singular values, and a factorisation twisted where it is nearest to
singular gives the direction that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestlake.llm.tables import saved

MOST_COMPONENTS = 4
STEPS = 256
FACTORS_AT_ONCE = 32
TINY = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with ``sums`` by dimension; ``directions`` has a column for each component, scaled to unit variance."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector v with x - 2 v (v.x) along the first axis; zero if x has nothing to reflect."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonal(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of a bidiagonal matrix B, and an orthogonal V, with U B V' = ``table`` for some U."""
    b, right = table.copy(), np.eye(len(table))
    for k in range(len(b)):
        v = reflection(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k + 2 < len(b):
            v = reflection(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def transformed(q: list[float], e: list[float], shift: float) -> tuple[tuple[list[float], list[float]], list[float]]:
    """One differential qd step, by which all eigenvalues fall by ``shift``, and its intermediate values."""
    new_q, new_e, d = [], [], [q[0] - shift]
    for here, after in zip(e, q[1:]):
        new_q.append(d[-1] + here)
        ratio = after / new_q[-1]
        new_e.append(here * ratio)
        d.append(d[-1] * ratio - shift)
    return ([*new_q, d[-1]], new_e), d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Of a bidiagonal matrix, largest first."""
    found, parts = [], [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, total = parts.pop()
        least = (100 * TINY) ** 2
        cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= least * (total + q[k + 1]) or e[k] <= least * q[k]), None)
        if len(q) == 1:
            found.append(total + q[0])
        elif cut is not None:
            parts += [(q[: cut + 1], e[:cut], total), (q[cut + 1 :], e[cut + 1 :], total)]
        else:
            # The intermediate values of an unshifted step are the reciprocals of the inverse's diagonal, so the
            # shift taken from them is below the smallest eigenvalue.
            step, d = plain = transformed(q, e, 0.0)
            shift = (1 - 8 * len(q) * TINY) / sum(1 / x for x in d) if min(d) > 0 else 0.0
            if shift > TINY * total:
                step, d = transformed(q, e, shift)
            if min(d) < 0 or shift <= TINY * total:
                (step, _), shift = plain, 0.0
            parts.append((*step, total + shift))
    return np.sort(found)[::-1]


def direction(diagonal: np.ndarray, beside: np.ndarray, value: float, before: np.ndarray) -> np.ndarray:
    """A unit eigenvector for ``value`` of a symmetric tridiagonal matrix, orthogonal to the columns of ``before``."""
    size, smallest = len(diagonal), TINY * max(np.abs(diagonal).max(), 1e-250) / 8
    solid = lambda x: x if abs(x) > smallest else smallest
    down, up = np.empty(size), np.empty(size)
    for i in range(size):
        down[i] = solid(diagonal[i] - value - (beside[i - 1] ** 2 / down[i - 1] if i else 0))
        k = size - 1 - i
        up[k] = solid(diagonal[k] - value - (beside[k] ** 2 / up[k + 1] if i else 0))
    best, least = np.zeros(size), np.inf
    for twist in np.argsort(np.abs(down + up - diagonal + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -beside[i] * z[i + 1] / down[i]
        for i in range(twist, size - 1):
            z[i + 1] = -beside[i] * z[i] / up[i + 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= before @ (before.T @ z)
        if (left := np.linalg.norm(z)) < 1e-3:  # that of an equal value found before
            continue
        z /= left
        wrong = np.abs(diagonal * z + np.r_[beside * z[1:], 0] + np.r_[0, beside * z[:-1]] - value * z).max()
        if wrong < least:
            best, least = z, wrong
        if least <= 1e3 * smallest * size:
            break
    return best


def principal_components(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` unit eigenvectors of factor' factor, as columns, and its eigenvalues, largest first."""
    diagonal, above, right = bidiagonal(factor)
    values = squared_singular_values(diagonal, above)
    squares = diagonal**2 + np.r_[0, above**2]
    found = np.zeros((len(factor), 0))
    for value in values[:most]:
        found = np.column_stack([found, direction(squares, diagonal[:-1] * above, value, found)])
    return right @ found, values


def tables_of(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[np.ndarray]:
    """The vectors of each batch as rows of a table."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in tables_of(batches):
        yield pa.RecordBatch.from_arrays([pa.array(range(table.shape[1]), pa.int32()), pa.array(table.sum(0))], names=["dimension", "total"])


def triangular(tables: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The triangular factor of all rows together."""
    factor = None
    for rows in tables:
        factor = np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), "r")
    if factor is not None:
        yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], names=["row"])


def whole_numbers(vector: str, steps: int) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def fit(vectors: DataFrame, most: int = MOST_COMPONENTS) -> Whitening:
    """Learns from all rows of ``x``, arrays of as many longs each; there must be at least one row."""
    n = vectors.count()
    sums = vectors.mapInArrow(add_up, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = np.array([row.total for row in sums.orderBy("dimension").collect()], np.int64)
    size = len(sums)
    centred = lambda batches: triangular((x * n - sums) / n for x in tables_of(batches))
    factors = saved(vectors.mapInArrow(centred, "row array<double>"), "factors")
    while (rows := factors.count()) > FACTORS_AT_ONCE * size:
        fewer = factors.repartition(-(-rows // (FACTORS_AT_ONCE * size)))
        factors = saved(fewer.mapInArrow(lambda batches: triangular(tables_of(batches, "row")), "row array<double>"), "factors")
    last = np.linalg.qr(np.vstack([np.zeros((size, size)), *(row.row for row in factors.collect())]), "r")
    directions, values = principal_components(last, most)
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.where(values[:most] > size * TINY * values.max(initial=0), directions * np.sqrt(n / values[:most]), np.nan)
        return Whitening(n, sums, scaled, values[:most] / values.sum())


def project(rows: DataFrame, model: Whitening) -> DataFrame:
    """The other columns of ``rows`` with, for its ``x``, ``deviation`` and the array ``whitened``.

    ``deviation`` is the sum over dimensions of (n x - sums)^2, exactly; NULL where it exceeds 64 bits.
    """
    others = [c for c in rows.columns if c != "x"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in tables_of([batch]):
                far = x * model.n - model.sums
                if (far.astype(float) ** 2).sum(1).max(initial=0) < 2.0**62:
                    deviation = pa.array((far**2).sum(1))
                else:
                    exact = (x.astype(object) * model.n - model.sums.astype(object)) ** 2
                    deviation = pa.array([v if v < 2**63 else None for v in exact.sum(1)], pa.int64())
                whitened = pa.array(list(far / model.n @ model.directions), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), deviation, whitened], names=[*others, "deviation", "whitened"])

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(add, f"{kinds}deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariances of the whitened vectors are from those of independent components, at most."""
    valid = np.flatnonzero(np.isfinite(model.directions).all(0)).tolist()
    pairs = [(i, j) for i in valid for j in valid if i <= j]
    if not pairs:
        return None
    found = project(vectors, model).agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", most: int = MOST_COMPONENTS, steps: int = STEPS) -> DataFrame:
    """For each vector and each of up to ``most`` principal components: the component's whitened value.

    Entries count in whole ``steps`` of 1, rounded down. Each distinct vector is learned from once, however often it
    comes up. Columns: the key, ``component`` from 1 by falling variance, ``n`` distinct vectors, ``deviation`` (see
    ``project``), ``whitened``, the share of variance ``explained`` and the ``identity_error`` of all.

    Only the columns ``key`` and ``vector`` are used. Rows whose vector is NULL or has an entry that is NULL or not finite are
    left out; repeated rows stay. Vectors shorter than the longest are filled up with zeros. A component without
    variance has NULL as its value. Without vectors there are no rows.
    """
    schema = (f"`{key}` {rows.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    usable = (rows.where(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
              .select(F.col(key), whole_numbers(vector, steps).alias("x")))
    distinct = saved(usable.select("x").distinct(), "distinct-vectors")
    least, longest = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if not longest:
        return rows.sparkSession.createDataFrame([], schema)
    if least < longest:
        filled = F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), longest)), 1, longest).alias("x")
        usable = usable.select(key, filled)
        distinct = saved(distinct.select(filled).distinct(), "distinct-vectors")
    model = fit(distinct, most)
    error = identity_error(distinct, model)
    component = F.posexplode("whitened").alias("at", "whitened")
    explained = F.array(*(F.lit(None if np.isnan(x) else float(x)).cast("double") for x in model.explained))
    return project(usable, model).select(key, "deviation", component).select(
        key, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"), explained[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
