"""Removal effects for the states of an absorbing Markov chain."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.scratch import checkpointed_with
from tillworks.sources.shipping import ship_code

# Every task holds all distinct transitions in memory, at 16 bytes each. Runtime is
# O(states * transitions), so larger chains are impractical anyway and are rejected.
MAX_CHAIN_SIZE = 20_000_000
TOLERANCE = 1e-13
INITIAL_BASIS_SIZE = 24


def compute_removal_effects(
    states_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Add the baseline success probability, the probability without each state, and its removal effect.

    The chain is estimated from observed paths. ``states_df`` has, for each non-null ``state``, the
    number of ``visits``, how many were path ``starts`` and how many ended in ``successes``.
    ``transitions_df`` has the ``count`` of transitions from each ``origin`` to each ``state``. All
    other visits ended in failure. Removing a state means that any path entering it fails.

    Given the fundamental matrix N, a path reaches state s with probability (start N) / N[s, s] and
    succeeds from there with probability (N success). Removing the state subtracts their product. For
    a chain estimated from complete paths, (start N) is just the mean visits per path. The other terms
    need one row of N, which each executor solves for its states using the sparse transition matrix.
    """
    spark = states_df.sparkSession
    states_df, totals = checkpointed_with(
        states_df, states=F.count("*"), walks=F.sum("starts"), won=F.sum("successes")
    )
    if totals["states"] + transitions_df.count() > MAX_CHAIN_SIZE:
        raise ValueError(
            f"the chain has over {MAX_CHAIN_SIZE} states and distinct moves; group its states first"
        )
    path_count = totals["walks"] or 1
    ship_code(spark)
    broadcast_chain = spark.sparkContext.broadcast(
        MarkovChain.of(states_df.toArrow(), transitions_df.toArrow())
    )

    def add_successes_through(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pc.index_in(
                batch["state"], broadcast_chain.value.states
            ).to_pylist()
            yield batch.append_column(
                "through",
                pa.array(
                    map(broadcast_chain.value.successes_through, indices), pa.float64()
                ),
            )

    partitioned_df = states_df.repartition(
        spark.sparkContext.defaultParallelism, "state"
    )
    solved_df = partitioned_df.mapInArrow(
        add_successes_through, StructType([*states_df.schema]).add("through", "double")
    )
    base_probability = F.lit((totals["won"] or 0) / path_count)
    probability_without = F.greatest(
        base_probability - F.col("through") / path_count, F.lit(0.0)
    )
    return solved_df.select(
        *states_df.columns,
        base_probability.alias("base_probability"),
        probability_without.alias("probability_without"),
        (1 - F.try_divide(probability_without, base_probability)).alias(
            "removal_effect"
        ),
    )


class MarkovChain(NamedTuple):
    """Per-state counts and a sparse transition matrix in coordinate (COO) format."""

    states: pa.Array
    visits: np.ndarray
    successes: np.ndarray
    origins: np.ndarray
    destinations: np.ndarray
    chances: np.ndarray

    @classmethod
    def of(cls, states: pa.Table, transitions: pa.Table) -> Self:
        names = states["state"].combine_chunks()
        visits = states["visits"].to_numpy()
        origins, destinations = (
            pc.index_in(transitions[column], names).to_numpy()
            for column in ("origin", "state")
        )
        probabilities = transitions["count"].to_numpy() / visits[origins]
        return cls(
            names,
            visits,
            states["successes"].to_numpy(),
            origins,
            destinations,
            probabilities,
        )

    def successes_through(self, state_index: int) -> float:
        """Return the expected number of paths that visit a state and then succeed."""
        expected_visits = self._visits_from(state_index)
        return (
            self.visits[state_index]
            / expected_visits[state_index]
            * (expected_visits @ (self.successes / self.visits))
        )

    def _visits_from(self, state_index: int) -> np.ndarray:
        """Solve for one row of the fundamental matrix with restarted GMRES (Saad and Schultz, 1986).

        Unlike iterating the chain step by step, this does not slow down as paths get longer.
        """
        rhs = np.zeros(len(self.visits))
        solution = np.zeros(len(self.visits))
        basis_size = INITIAL_BASIS_SIZE
        rhs[state_index] = 1
        residual = rhs
        while (residual_norm := np.linalg.norm(residual)) > TOLERANCE * np.linalg.norm(
            solution
        ):
            solution += (
                self._correction(residual / residual_norm, basis_size) * residual_norm
            )
            residual = rhs - self._less_arrivals(solution)
            if np.linalg.norm(residual) > residual_norm / 2:
                basis_size *= 2
        return solution

    def _less_arrivals(self, vector: np.ndarray) -> np.ndarray:
        return vector - np.bincount(
            self.destinations, vector.take(self.origins) * self.chances, len(vector)
        )

    def _correction(self, unit_residual: np.ndarray, basis_size: int) -> np.ndarray:
        """Return the least-squares correction for a unit-norm residual within its Krylov subspace."""
        steps = min(basis_size, len(unit_residual))
        basis = np.zeros((steps + 1, len(unit_residual)))
        hessenberg = np.zeros((steps + 1, steps))
        basis[0] = unit_residual
        for step in range(1, steps + 1):
            vector = self._less_arrivals(basis[step - 1])
            hessenberg[:step, step - 1] = basis[:step] @ vector
            vector -= hessenberg[:step, step - 1] @ basis[:step]
            hessenberg[step, step - 1] = norm = np.linalg.norm(vector)
            if norm < TOLERANCE:
                break
            basis[step] = vector / norm
        return np.linalg.lstsq(hessenberg, np.eye(1, steps + 1)[0])[0] @ basis[:steps]
