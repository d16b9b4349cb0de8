"""Folds that track per-card state across transactions. See ``scan`` for how they are executed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import acos, cos, degrees, isnan, radians, sin, sqrt

import numpy as np
import pyarrow as pa

from tillwatch.functions.clock import HOUR
from tillwatch.functions.moments import RECENT_AMOUNT_COUNT, SIGMAS
from tillwatch.functions.travel import KM_PER_DEGREE, NO_SPEED
from tillwatch.operators.scan import RowByRowFold

# A location records where and when a card was used. Each row has its own, plus the one stored in the card's profile.
CURRENT_LOCATION_COLUMNS = ("postcode", "_seconds", "_lat", "_lon")
STORED_LOCATION_COLUMNS = ("last_postcode", "_last_seconds", "_last_lat", "_last_lon")


def _speed_kmh(last: tuple, now: tuple) -> float | None:
    """Compute ``functions.travel.speed_kmh`` for a single pair of locations."""
    _, last_seconds, last_lat, last_lon = last
    _, seconds, lat, lon = now
    if seconds is None or last_seconds is None or seconds == last_seconds:
        return NO_SPEED
    if lat is None or last_lat is None:
        return None
    if lat == last_lat and lon == last_lon:
        return 0.0
    last_lat_rad = radians(last_lat)
    lat_rad = radians(lat)
    cosine = sin(last_lat_rad) * sin(lat_rad) + cos(last_lat_rad) * cos(lat_rad) * cos(
        radians(last_lon - lon)
    )
    return (
        degrees(acos(max(-1.0, min(1.0, cosine))))
        * KM_PER_DEGREE
        / (abs(seconds - last_seconds) / HOUR)
    )


def _speeds_kmh(last: np.ndarray, now: np.ndarray) -> np.ndarray:
    """Vectorized ``_speed_kmh``. Inputs have one location per row and use NaN for null."""
    _, last_seconds, last_lat, last_lon = last.T
    _, seconds, lat, lon = now.T
    last_lat_rad = np.radians(last_lat)
    lat_rad = np.radians(lat)
    cosine = np.sin(last_lat_rad) * np.sin(lat_rad) + np.cos(last_lat_rad) * np.cos(
        lat_rad
    ) * np.cos(np.radians(last_lon - lon))
    km = np.where(
        (lat == last_lat) & (lon == last_lon),
        0,
        np.degrees(np.arccos(cosine.clip(-1, 1))) * KM_PER_DEGREE,
    )
    hours = np.abs(seconds - last_seconds) / HOUR
    return np.divide(km, hours, out=np.full(len(km), NO_SPEED, float), where=hours > 0)


def _to_location_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in names]
    )


def _nan_to_none(location: np.ndarray) -> tuple:
    return tuple(None if isnan(value) else value for value in location.tolist())


def _last_accepted_indices(
    accepted: np.ndarray, starts: np.ndarray, timeline_ids: np.ndarray
) -> np.ndarray:
    """Return the index of each row's previous accepted row in its timeline, or row count + timeline ID if none."""
    last = np.maximum.accumulate(
        np.append(-1, np.where(accepted, np.arange(len(accepted)), -1))
    )[:-1]
    return np.where(last >= starts[timeline_ids], last, len(accepted) + timeline_ids)


@dataclass(frozen=True)
class LastGenuineLocation:
    """Fold that tracks the location of the last candidate row within the speed limit.

    Outputs each row's speed, along with the postcode and time it was measured from.
    """

    max_speed_kmh: float

    inputs = ("_candidate", *CURRENT_LOCATION_COLUMNS, *STORED_LOCATION_COLUMNS)
    outputs = "speed_kmh double, _from_postcode int, _from_seconds bigint"

    def run(
        self, batch: pa.RecordBatch, starts: np.ndarray, states: Mapping[int, tuple]
    ) -> tuple[Sequence, tuple]:
        """See ``scan.Fold``.

        The state is the previous candidate's location unless that candidate was rejected for speed. Speeds are computed
        in bulk assuming no rejections, then recomputed row by row from each rejection to the next accepted candidate.
        """
        current_locations = _to_location_matrix(batch, CURRENT_LOCATION_COLUMNS)
        entry_states = _to_location_matrix(batch, STORED_LOCATION_COLUMNS)[starts]
        for start, state in states.items():
            if state:
                entry_states[np.searchsorted(starts, start)] = state
        locations = np.vstack([current_locations, entry_states])
        ends = np.append(starts[1:], len(current_locations))
        timeline_ids = np.repeat(np.arange(len(starts)), ends - starts)
        accepted = batch["_candidate"].to_numpy(zero_copy_only=False, writable=True)
        origin_indices = _last_accepted_indices(accepted, starts, timeline_ids)
        speeds = _speeds_kmh(locations[origin_indices], current_locations)

        cursor = -1
        for rejected_index in np.flatnonzero(
            accepted & (speeds > self.max_speed_kmh)
        ).tolist():
            if rejected_index <= cursor:
                continue
            accepted[rejected_index], last = False, _nan_to_none(
                locations[origin_indices[rejected_index]]
            )
            for cursor in range(rejected_index + 1, ends[timeline_ids[rejected_index]]):
                origin_indices[cursor], speeds[cursor] = origin_indices[
                    rejected_index
                ], _speed_kmh(last, _nan_to_none(current_locations[cursor]))
                if accepted[cursor] and not speeds[cursor] > self.max_speed_kmh:
                    break
                accepted[cursor] = False
        final_state = (
            current_locations[-1] if accepted[-1] else locations[origin_indices[-1]]
        )
        return (
            speeds,
            locations[origin_indices, 0],
            locations[origin_indices, 1],
        ), _nan_to_none(final_state)

    def likely_states(self, batch: pa.RecordBatch, count: int) -> list[tuple]:
        """See ``scan.Fold``. Any state set by this batch is a candidate's location, whichever rows are accepted."""
        candidate_indices = np.flatnonzero(
            batch["_candidate"].to_numpy(zero_copy_only=False)
        )[-count:]
        return [
            _nan_to_none(location)
            for location in _to_location_matrix(batch, CURRENT_LOCATION_COLUMNS)[
                candidate_indices
            ]
        ]


@dataclass(frozen=True)
class LocationAndRecentAmounts(RowByRowFold):
    """Fold that tracks the last genuine location and the recent genuine amounts.

    Once ``RECENT_AMOUNT_COUNT`` amounts are available, the amount limit is computed from them.
    """

    max_speed_kmh: float

    inputs = (*LastGenuineLocation.inputs, "amount", "ucl", "recent_amounts")
    outputs = f"{LastGenuineLocation.outputs}, _limit double"

    def step(self, state: tuple | None, row: tuple) -> tuple[tuple, tuple]:
        """See ``scan.RowByRowFold``."""
        is_candidate, now, (amount, limit, stored_amounts) = row[0], row[1:5], row[9:]
        last, amounts = state or (
            row[5:9],
            [] if stored_amounts is None else stored_amounts.tolist(),
        )
        if len(amounts) == RECENT_AMOUNT_COUNT:
            total = sum(amounts)
            scaled_variance = (
                RECENT_AMOUNT_COUNT * sum(value * value for value in amounts)
                - total * total
            )
            limit = (total + SIGMAS * sqrt(scaled_variance)) / RECENT_AMOUNT_COUNT
        speed = _speed_kmh(last, now)
        within_speed_limit = speed is None or speed <= self.max_speed_kmh
        is_genuine = (
            is_candidate
            and within_speed_limit
            and (limit is None or float(amount) <= limit)
        )
        state = (
            (now, [*amounts, amount][-RECENT_AMOUNT_COUNT:])
            if is_genuine
            else (last, amounts)
        )
        return state, (speed, last[0], last[1], limit)
