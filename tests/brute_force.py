"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Vectors = Mapping[object, np.ndarray]
Ratings = Mapping[tuple, float]


def log_rating(txn: float) -> float:
    return math.log(1 + 10000 * txn)


def transpose_ratings(ratings: Ratings) -> dict[tuple, float]:
    return {(right, left): rating for (left, right), rating in ratings.items()}


def solve_least_squares(
    ratings: Ratings,
    fixed_factors: Vectors,
    reg_lambda: float = 0.1,
    alpha: float = 1.0,
) -> dict:
    """Solve weighted least squares against all fixed factors for each left key in ``ratings``."""
    matrix = np.array(list(fixed_factors.values()))
    factors = {}
    for key in {left for left, _ in ratings}:
        row = np.array(
            [ratings.get((key, fixed_key), 0.0) for fixed_key in fixed_factors]
        )
        weighted = matrix.T * (1 + alpha * row)
        penalty = reg_lambda * max(1, np.count_nonzero(row)) * np.eye(matrix.shape[1])
        factors[key] = np.linalg.solve(
            weighted @ matrix + penalty, weighted @ (row > 0)
        )
    return factors


def objective(
    ratings: Ratings, customers: Vectors, brands: Vectors, reg_lambda: float = 0.1
) -> float:
    rating_matrix = np.array(
        [
            [ratings.get((cust_id, brand_id), 0.0) for brand_id in brands]
            for cust_id in customers
        ]
    )
    left = np.array(list(customers.values()))
    right = np.array(list(brands.values()))
    penalty = (rating_matrix > 0).sum(axis=1) @ (left**2).sum(axis=1) + (
        rating_matrix > 0
    ).sum(axis=0) @ (right**2).sum(axis=1)
    return (
        (1 + rating_matrix) * ((rating_matrix > 0) - left @ right.T) ** 2
    ).sum() + reg_lambda * penalty


def ranking(customer: np.ndarray, brands: Vectors) -> list[tuple[int, float]]:
    scores = {
        brand_id: math.fsum(customer * vector) for brand_id, vector in brands.items()
    }
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))


def mean_rank(
    customers: Vectors, brands: Vectors, purchases: Iterable[tuple], n_selected: int
) -> tuple[int, float]:
    """Return the number of customers with a ranked purchase and their mean normalised rank."""
    rankings = {
        cust_id: [brand_id for brand_id, _ in ranking(vector, brands)]
        for cust_id, vector in customers.items()
    }
    ranks_by_customer = defaultdict(list)
    for cust_id, brand_id in purchases:
        if cust_id in customers and brand_id in brands:
            ranks_by_customer[cust_id].append(rankings[cust_id].index(brand_id))
    return len(ranks_by_customer), float(
        np.mean([np.mean(ranks) / n_selected for ranks in ranks_by_customer.values()])
    )


def greedy_allocation(candidates: Iterable[tuple], capacity: int) -> list[tuple]:
    """Greedily allocate (cust_id, brand_id, ..., score) rows in descending score order."""
    allocations, brand_counts = {}, Counter()
    for row in sorted(candidates, key=lambda row: (-row[-1], row[0], row[1])):
        if row[0] not in allocations and brand_counts[row[1]] < capacity:
            allocations[row[0]] = row
            brand_counts[row[1]] += 1
    return list(allocations.values())


def connected_components(edges: Iterable[tuple[int, int]]) -> list[tuple]:
    neighbours = defaultdict(set)
    for cust_id, brand_id in edges:
        neighbours["customer", cust_id].add(("brand", brand_id))
        neighbours["brand", brand_id].add(("customer", cust_id))
    rows, unvisited = [], set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        customers = [
            node_id for node_type, node_id in component if node_type == "customer"
        ]
        rows += [
            (*node, min(customers), len(customers), len(component) - len(customers))
            for node in component
        ]
    return rows


def random_walk(
    edges: list[tuple[int, int]],
    selected: Iterable[int],
    steps: int = 10,
    top: int = 20,
) -> list[tuple]:
    (cust_ids, rows), (brand_ids, columns) = (
        np.unique(node_ids, return_inverse=True) for node_ids in zip(*edges)
    )
    adjacency = np.zeros((len(cust_ids), len(brand_ids)))
    adjacency[rows, columns] = 1
    to_customers = adjacency / adjacency.sum(axis=0)
    to_brands = adjacency.T / adjacency.sum(axis=1)
    results = []
    for seed in set(selected) & set(brand_ids.tolist()):
        scores = restart_vector = (brand_ids == seed).astype(float)
        for _ in range(steps):
            scores = (
                0.85 * (to_brands @ (to_customers @ scores)) + 0.15 * restart_vector
            )
        candidates = [
            entry
            for entry in zip(brand_ids.tolist(), scores.tolist())
            if entry[0] != seed and entry[1] > 0
        ]
        candidates.sort(key=lambda entry: (-round(entry[1], 12), entry[0]))
        results += [(seed, pos, *entry) for pos, entry in enumerate(candidates[:top])]
    return results


def auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    negative_scores = np.sort(scores[~is_positive])
    n_below, n_at_or_below = (
        np.searchsorted(negative_scores, scores[is_positive], side)
        for side in ("left", "right")
    )
    return float(np.mean(n_below + n_at_or_below) / 2 / len(negative_scores))


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
