"""Naive row-by-row reference implementations for verifying results on small inputs."""

import csv
import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq

from starcast.schema import FACTORS, LISTING_COLUMNS

PENALTY_GRID = np.arange(1601) / 4

Rows = Sequence[dict]


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.I)
    )


def parse_csv_records(lines: Rows) -> list[dict]:
    """Parse the data lines in load order, adding a ``row_id`` and trimmed ``fields`` to each."""
    sorted_lines = sorted(lines, key=lambda line: (line["file_name"], line["line_id"]))
    records = []
    for _, (_, *data_lines) in groupby(
        sorted_lines, key=lambda line: line["file_name"]
    ):
        for line in data_lines:
            text = re.sub("[\r\n]", " ", line["line_text"])
            if text.strip(" \t"):
                fields = [field.strip(" \t") for field in next(csv.reader([text]))]
                records.append(line | {"row_id": len(records) + 1, "fields": fields})
    return records


def parse_csv_listings(lines: Rows) -> list[dict]:
    listings = []
    for record in parse_csv_records(lines):
        row = {"row_id": record["row_id"]} | dict.fromkeys(LISTING_COLUMNS)
        named_fields = zip(LISTING_COLUMNS, record["fields"])
        row |= {name: text for name, text in named_fields if text not in ("", "NA")}
        text = row["rating"] or ""
        listings.append(
            row | {"rating": float(text) if is_number(text) or text == "NaN" else None}
        )
    return listings


def sample_ids_by_hash(ids: Sequence[int], seed: int, sample_size: int) -> set[int]:
    return set(
        sorted(ids, key=lambda id_: hashlib.md5(f"{seed}:{id_}".encode()).digest())[
            :sample_size
        ]
    )


def assign_strata(values: Sequence[float]) -> list[int]:
    cut_points = {
        cut for cut in np.quantile(values, [0.25, 0.5, 0.75]) if cut > min(values)
    }
    return [1 + sum(bool(cut < value) for cut in cut_points) for value in values]


def split(
    rows: Rows, seed: int = 1, percent: int = 10
) -> tuple[list[dict], list[dict]]:
    """Split rows into train and holdout sets, stratified by rating."""
    ids_by_stratum = defaultdict(list)
    for row, stratum in zip(rows, assign_strata([row["rating"] for row in rows])):
        ids_by_stratum[stratum].append(row["row_id"])
    sampled_ids = set()
    for ids in ids_by_stratum.values():
        sampled_ids |= sample_ids_by_hash(
            ids, seed, math.ceil(Fraction(len(ids) * percent, 100))
        )
    train_levels = {
        (name, row[name])
        for row in rows
        if row["row_id"] not in sampled_ids
        for name in FACTORS
    }
    splits = ([], [])
    for row in rows:
        has_known_levels = all((name, row[name]) in train_levels for name in FACTORS)
        splits[row["row_id"] in sampled_ids and has_known_levels].append(row)
    return splits


@dataclass
class Model:
    """A global mean plus factor effects. An array penalty makes all downstream results arrays."""

    mu: float
    effects: dict[str, dict]

    def knows(self, row: dict) -> bool:
        return all(row[factor] in levels for factor, levels in self.effects.items())

    def miss(self, row: dict) -> float | np.ndarray:
        effects = (
            levels.get(row[factor], 0) for factor, levels in self.effects.items()
        )
        return row["rating"] - self.mu - sum(effects)

    def squared_error(self, rows: Rows) -> float | np.ndarray:
        return sum(self.miss(row) ** 2 for row in rows)

    def rmse(self, rows: Rows) -> float | np.ndarray | None:
        return np.sqrt(self.squared_error(rows) / len(rows)) if rows else None


def fit(rows: Rows, penalties: Mapping[str, float | np.ndarray]) -> Model:
    model = Model(math.fsum(row["rating"] for row in rows) / len(rows), {})
    for factor, penalty in penalties.items():
        residuals_by_level = defaultdict(list)
        for row in rows:
            residuals_by_level[row[factor]].append(model.miss(row))
        model.effects[factor] = {
            level: sum(residuals) / (len(residuals) + penalty)
            for level, residuals in residuals_by_level.items()
        }
    return model


def tune_penalties(
    splits: Sequence[tuple[Rows, Rows]], factors: Sequence[str] = FACTORS
) -> tuple[dict[str, float], list[float]]:
    """Return the best penalties and each stage's RMSE, pooled over the holdouts of ``splits``."""
    best_penalties, stage_errors = {}, []
    n_holdout = sum(len(holdout) for _, holdout in splits)
    for factor in factors:
        candidate_penalties = best_penalties | {factor: PENALTY_GRID}
        squared_errors = sum(
            fit(train, candidate_penalties).squared_error(holdout)
            for train, holdout in splits
        )
        best_penalties[factor] = float(PENALTY_GRID[np.argmin(squared_errors)])
        stage_errors.append(math.sqrt(np.min(squared_errors) / n_holdout))
    return best_penalties, stage_errors


def compute_stage_errors(
    train: Rows, holdout: Rows, penalties: Mapping[str, float]
) -> list[float]:
    terms = list(penalties.items())
    return [
        fit(train, dict(terms[:n_terms])).rmse(holdout)
        for n_terms in range(len(terms) + 1)
    ]


def ridge_loss(rows: Rows, model: Model, penalty: float) -> float:
    squared_norm = sum(
        effect**2 for levels in model.effects.values() for effect in levels.values()
    )
    return model.squared_error(rows) + penalty * squared_norm


def fit_ridge(rows: Rows, factors: Sequence[str], penalty: float) -> Model:
    """Fit all factors jointly by closed-form ridge regression on mean-centered ratings."""
    levels = list({(factor, row[factor]) for row in rows for factor in factors})
    design = np.array(
        [[row[factor] == level for factor, level in levels] for row in rows], float
    )
    ratings = np.array([row["rating"] for row in rows])
    gram = design.T @ design + penalty * np.eye(len(levels))
    weights = np.linalg.solve(gram, design.T @ (ratings - ratings.mean()))
    effects = {factor: {} for factor in factors}
    for (factor, level), weight in zip(levels, weights):
        effects[factor][level] = weight
    return Model(ratings.mean(), effects)


def fit_local_quadratic(
    points: Sequence[tuple[float, float]], x0: float
) -> float | None:
    """Evaluate a quadratic LOESS fit (tricube weights, span 0.75) at ``x0`` in exact arithmetic."""
    centered_points = [(Fraction(x) - Fraction(x0), Fraction(y)) for x, y in points]
    n_neighbors = 3 * len(points) // 4
    bandwidth = (
        sorted(abs(x) for x, _ in centered_points)[n_neighbors - 1]
        if n_neighbors
        else 0
    )
    neighbors = [
        (x, y, (1 - (abs(x) / bandwidth) ** 3) ** 3)
        for x, y in centered_points
        if abs(x) < bandwidth
    ]
    if len({x for x, _, _ in neighbors}) < 3:
        return None
    s0, s1, s2, s3, s4 = (
        sum(w * x**power for x, _, w in neighbors) for power in range(5)
    )
    t0, t1, t2 = (sum(w * y * x**power for x, y, w in neighbors) for power in range(3))
    cofactors = (s2 * s4 - s3 * s3, s2 * s3 - s1 * s4, s1 * s3 - s2 * s2)
    return float(np.dot((t0, t1, t2), cofactors) / np.dot((s0, s1, s2), cofactors))
