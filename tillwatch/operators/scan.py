"""Ordered, stateful folds per key, where each row's output depends on the outputs before it.

Window functions cannot express these folds, so they run in Python over Arrow batches of partitions that Spark has
shuffled and sorted. Each task holds one batch and one state at a time.

Hot keys are parallelized speculatively (see Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines",
2014). Every slice is first folded from the initial state. Each slice then takes its predecessor's exit state as its
entry state and is folded again, unless that transition is already known. Once no slices are pending, the states match
those of a sequential run. Folds that reset their state, as the card state does at each genuine transaction, converge
in two passes. The last pass also evaluates each unresolved slice from several candidate states, if the fold provides
them. In the worst case only one slice per key resolves in each pass, so after ``MAX_SPECULATIONS`` passes the remaining
slices are folded sequentially in a single pass, continuing from the last resolved slice.
"""

from __future__ import annotations

import itertools
import json
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lit, map_from_arrays, struct, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.operators.slices import SLICE, Slices, isin_numbers

MAX_SPECULATIONS = 3
MAX_CANDIDATE_STATES = 16
_SLICE_START_KEY = "_opens"
_INITIAL_STATE = json.dumps(None)
# The JSON-encoded key and the slice number.
SliceId = tuple[str, int]
# Per-slice mapping from entry state to exit state. States are compared as JSON.
StateTransitions = dict[SliceId, dict[str, str]]


class Fold(Protocol):
    """A fold over the ``inputs`` columns. Its state must be JSON-serializable and is ``None`` before a key's first row.

    Two optional members improve speculation for hot keys without affecting results. ``only_grows`` declares the state
    to be a non-decreasing number. ``likely_states(batch, count)`` returns the last states that ``batch`` could set.
    """

    inputs: Sequence[str]
    outputs: str

    def run(
        self, batch: pa.RecordBatch, starts: np.ndarray, states: Mapping[int, Any]
    ) -> tuple[Sequence, Any]:
        """Return the columns declared in ``outputs`` (a DDL string) and the state after the last row.

        Each row index in ``starts`` begins a timeline, initialized from its entry in ``states`` if there is one.
        """


class RowByRowFold(ABC):
    """Base class for a non-vectorized ``Fold`` that processes one row at a time."""

    inputs: Sequence[str]

    @abstractmethod
    def step(self, state: Any, row: tuple) -> tuple[Any, tuple]:
        """Return the next state and the ``outputs`` values for one row of ``inputs``."""

    def run(
        self, batch: pa.RecordBatch, starts: np.ndarray, states: Mapping[int, Any]
    ) -> tuple[Sequence, Any]:
        """See ``Fold``."""
        input_rows = zip(*(_to_python_list(batch[name]) for name in self.inputs))
        outputs = []
        state = None
        for start, end in itertools.pairwise([*starts.tolist(), len(batch)]):
            state = states.get(start)
            for row in itertools.islice(input_rows, end - start):
                state, output = self.step(state, row)
                outputs.append(output)
        return list(zip(*outputs)), state


def scan(
    sliced: DataFrame, slices: Slices, fold: Fold, spent: Sequence[str] = ()
) -> DataFrame:
    """Append the fold's outputs to a DataFrame with a ``SLICE`` column. Columns in ``spent`` are dropped in Python."""
    entries = (
        _resolve_entry_states(slices.hot_rows(sliced), slices, fold)
        if slices.any_hot
        else {}
    )
    fold_schema = StructType.fromDDL(fold.outputs)
    fold_arrow_schema = to_arrow_schema(fold_schema)

    def append_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in filter(len, batches):
            starts = _slice_start_indices(batch)
            states = {} if batch[_SLICE_START_KEY][0].is_valid else {0: state}
            for start in starts[batch[SLICE].to_numpy()[starts] > 0].tolist():
                states.setdefault(
                    start,
                    json.loads(
                        entries.get(_get_slice_id(batch, start), _INITIAL_STATE)
                    ),
                )
            outputs, state = fold.run(batch, starts, states)
            for field, values in zip(fold_arrow_schema, outputs):
                batch = batch.append_column(
                    field, pa.array(values, field.type, from_pandas=True)
                )
            yield batch.drop_columns([_SLICE_START_KEY, *spent])

    schema = StructType(sliced.drop(*spent).schema.fields + fold_schema.fields)
    return _sort_within_window(sliced, slices, slices.window).mapInArrow(
        append_outputs, schema
    )


def _json_key(slices: Slices) -> Column:
    return to_json(struct(*slices.keys))


def _sort_within_window(
    sliced: DataFrame, slices: Slices, window: WindowSpec
) -> DataFrame:
    """Partition and sort rows by ``window``, and tag the first row of each slice with its key.

    The window function forces Spark to preserve this layout. Spark may optimize away a plain ``repartition`` after a
    join on the same key, and then redistribute the rows when adaptive query execution replans that join.
    """
    is_same_slice = lag(SLICE).over(window).eqNullSafe(col(SLICE))
    return sliced.withColumn(_SLICE_START_KEY, when(~is_same_slice, _json_key(slices)))


def _resolve_entry_states(
    hot: DataFrame, slices: Slices, fold: Fold
) -> dict[SliceId, str]:
    """Compute the exact entry state of every hot-key slice. There are at most about ``MAX_SLICES`` such slices."""
    ordered = (
        _sort_within_window(hot, slices, slices.window)
        .select(_SLICE_START_KEY, SLICE, *fold.inputs)
        .persist()
    )
    entries: dict[SliceId, str] = {}
    tried: StateTransitions = defaultdict(dict)
    likely: dict[SliceId, list[str]] = {}
    try:
        pending, candidate_states = ordered, {}
        for passes_left in reversed(range(MAX_SPECULATIONS)):
            for (
                key,
                slice_number,
                entry_states,
                exit_states,
                likely_states,
            ) in _try_slices(pending, fold, entries, candidate_states):
                tried[key, slice_number].update(zip(entry_states, exit_states))
                likely[key, slice_number] = likely_states
            entries = _hand_on(tried, only_grows=getattr(fold, "only_grows", False))
            untried = [
                slice_id
                for slice_id, transitions in tried.items()
                if entries[slice_id] not in transitions
            ]
            if not untried:
                return entries
            candidate_states = (
                _candidate_entry_states(likely, untried) if passes_left == 1 else {}
            )
            pending = ordered.where(
                isin_numbers(
                    SLICE,
                    {slice_number for _, slice_number in [*untried, *candidate_states]},
                )
            )
    finally:
        ordered.unpersist()
    return entries | _fold_forward(
        hot, slices, fold, {slice_id: entries[slice_id] for slice_id in untried}
    )


def _candidate_entry_states(
    likely: dict[SliceId, list[str]], untried: list[SliceId]
) -> dict[SliceId, list[str]]:
    """Return the latest states that earlier slices could have set, for each key's first untried slice onward."""
    first_untried = dict(sorted(untried, reverse=True))
    candidate_states = {}
    recent_states = defaultdict(list)
    for (key, slice_number), states in sorted(likely.items()):
        if (
            key in first_untried
            and slice_number >= first_untried[key]
            and recent_states[key]
        ):
            candidate_states[key, slice_number] = recent_states[key]
        recent_states[key] = [*recent_states[key], *states][-MAX_CANDIDATE_STATES:]
    return candidate_states


def _fold_forward(
    hot: DataFrame, slices: Slices, fold: Fold, untried: dict[SliceId, str]
) -> dict[SliceId, str]:
    """Compute entry states sequentially, starting at each key's first untried slice.

    That slice's entry state is known to be correct, because all earlier slices are resolved.
    """
    first_untried = dict(sorted(untried, reverse=True))
    first_slice = map_from_arrays(
        lit(list(first_untried)), lit(list(first_untried.values()))
    )[_json_key(slices)]
    key_window = Window.partitionBy(*slices.keys).orderBy(SLICE, *slices.order)
    remaining = _sort_within_window(
        hot.where(col(SLICE) >= first_slice), slices, key_window
    ).select(_SLICE_START_KEY, SLICE, *fold.inputs)
    results = _try_slices(
        remaining,
        fold,
        {slice_id: untried[slice_id] for slice_id in first_untried.items()},
        {},
        chained=True,
    )
    return {
        (key, slice_number): entry_state
        for key, slice_number, [entry_state], *_ in results
    }


def _try_slices(
    ordered: DataFrame,
    fold: Fold,
    entries: dict[SliceId, str],
    others: dict[SliceId, list[str]],
    chained: bool = False,
) -> list[tuple]:
    """Fold each slice in ``ordered`` and collect its ID, entry states, exit states and likely states.

    A slice missing from ``entries`` starts from the initial state or, if ``chained``, from the previous slice's exit
    state. Each slice is also folded from any additional candidate states listed for it in ``others``.
    """
    likely_states = getattr(fold, "likely_states", lambda batch, count: [])

    def compute_exit_state(batch: pa.RecordBatch, entry_state: str) -> str:
        return json.dumps(
            fold.run(batch, np.zeros(1, int), {0: json.loads(entry_state)})[1]
        )

    def fold_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, current_states, likely = [], [_INITIAL_STATE], []
        for batch in filter(len, batches):
            for start, end in itertools.pairwise(
                [*_slice_start_indices(batch).tolist(), len(batch)]
            ):
                (key, slice_number), slice_batch = (
                    _get_slice_id(batch, start),
                    batch[start:end],
                )
                if key is not None:
                    entry_state = entries.get(
                        (key, slice_number),
                        current_states[-1] if chained else _INITIAL_STATE,
                    )
                    current_states, likely = [
                        *sorted(
                            set(others.get((key, slice_number), ())) - {entry_state}
                        ),
                        entry_state,
                    ], []
                    results.append(
                        {"key": key, "number": slice_number, "entered": current_states}
                    )
                current_states = [
                    compute_exit_state(slice_batch, state) for state in current_states
                ]
                likely = [
                    *likely,
                    *map(json.dumps, likely_states(slice_batch, MAX_CANDIDATE_STATES)),
                ][-MAX_CANDIDATE_STATES:]
                results[-1].update(reached=current_states, likely=likely)
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    state_fields_ddl = ", ".join(
        f"{name} array<string>" for name in ("entered", "reached", "likely")
    )
    schema = StructType.fromDDL(f"key string, number bigint, {state_fields_ddl}")
    arrow_schema = to_arrow_schema(schema)
    return ordered.mapInArrow(fold_slices, schema).collect()


def _hand_on(tried: StateTransitions, only_grows: bool = False) -> dict[SliceId, str]:
    """Propagate state through each key's slices and return the entry state of every slice.

    If a slice has not been evaluated from its entry state, it is predicted to repeat its last exit state. If its last
    evaluation left the state unchanged, as with a burst of rejected messages, it is predicted to be a no-op instead.
    With ``only_grows``, the state is never predicted to decrease.
    """
    entries, state_by_key = {}, {}
    for (key, slice_number), transitions in sorted(tried.items()):
        entry_state = entries[key, slice_number] = state_by_key.get(key, _INITIAL_STATE)
        last_entry, last_exit = next(reversed(transitions.items()))
        would_decrease = only_grows and (json.loads(last_exit) or 0) < (
            json.loads(entry_state) or 0
        )
        state_by_key[key] = transitions.get(
            entry_state,
            entry_state if last_exit == last_entry or would_decrease else last_exit,
        )
    return entries


def _slice_start_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the row indices at which slices start, always including index 0."""
    return np.append(
        0,
        np.flatnonzero(
            batch[_SLICE_START_KEY][1:].is_valid().to_numpy(zero_copy_only=False)
        )
        + 1,
    )


def _get_slice_id(batch: pa.RecordBatch, row: int) -> SliceId:
    return batch[_SLICE_START_KEY][row].as_py(), batch[SLICE][row].as_py()


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a Python list via NumPy, which is several times faster than ``to_pylist``."""
    values = np.full(len(column), None, dtype=object)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()
