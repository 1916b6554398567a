"""BagMinHash signatures: weighted Jaccard similarity of multisets.

Every element of a multiset starts Poisson processes over time whose points
carry one of the signature's registers.  Counts are cut into dyadic ranges
(0-1, 1-2, 2-4, 4-8, ...), each a process as fast as its range is wide; a
point falls on one level of its range and belongs to the multiset when the
element's count reaches above that level.  A register keeps its earliest
point.  Two multisets then agree in a register with a probability equal to
their weighted Jaccard similarity, ``sum(min) / sum(max)``.

Points come in order of time, so an element is left as soon as its next point
is later than every register: most elements of a long text cost one point,
whatever the signature's length.
"""

from __future__ import annotations

import numpy as np

from idweave.llm.words import mix64


def count_elements(elements: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(element, owner)`` pairs and how often each occurs."""
    order = np.lexsort((elements, owner))
    elements, owner = elements[order], owner[order]
    new = np.ones(len(elements), dtype=bool)
    new[1:] = (elements[1:] != elements[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return elements[first], owner[first], np.diff(np.append(first, len(elements)))


def _uniform(state: np.ndarray) -> np.ndarray:
    return (state >> np.uint64(11)).astype(np.float64) * 2.0**-53


def signatures(elements: np.ndarray, owner: np.ndarray, n_owners: int, registers: int) -> np.ndarray:
    """One row of ``registers`` point times per owner; infinite for an owner without elements."""
    element, owner, count = count_elements(elements, owner)
    earliest = np.full(n_owners * registers, np.inf)
    if not len(element):
        return earliest.reshape(n_owners, registers)
    weight = np.bincount(owner, weights=count, minlength=n_owners)
    # By this time all registers of an owner are most likely taken.
    horizon = registers * (np.log(registers) + 3.0) / np.maximum(weight, 1)

    # One process per element and range of levels that its count reaches into.
    parts = [(element, owner, count, np.zeros(len(element)), np.ones(len(element)))]
    bottom = 1
    while count.max() > bottom:
        above = count > bottom
        size = int(above.sum())
        parts.append((element[above], owner[above], count[above], np.full(size, float(bottom)), np.full(size, float(bottom))))
        bottom *= 2
    element, owner, count, base, rate = (np.concatenate(c) for c in zip(*parts))
    state = mix64(element ^ mix64(base.astype(np.uint64)))
    time = -np.log1p(-_uniform(state)) / rate

    active = np.arange(len(element))
    while len(active):
        active = active[time[active] <= horizon[owner[active]]]
        while len(active):
            draw = mix64(state[active] ^ np.uint64(0xA5A5A5A5A5A5A5A5))
            level = base[active] + np.floor(_uniform(mix64(draw)) * rate[active])
            inside = level < count[active]
            slot = owner[active] * registers + (draw % np.uint64(registers)).astype(np.int64)
            np.minimum.at(earliest, slot[inside], time[active][inside])
            state[active] = mix64(state[active])
            time[active] += -np.log1p(-_uniform(state[active])) / rate[active]
            active = active[time[active] <= horizon[owner[active]]]
        empty = np.isinf(earliest.reshape(n_owners, registers)).any(axis=1) & (weight > 0)
        horizon[empty] *= 2
        active = np.flatnonzero(empty[owner])
    return earliest.reshape(n_owners, registers)


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Exact weighted Jaccard similarity of two multisets of hashes."""
    a, n = np.unique(left, return_counts=True)
    b, m = np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    total = len(left) + len(right) - shared
    return float(shared / total) if total else 1.0
