"""Markov chain model of ticket completion probability, estimated from status transitions between exports."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stageflow.functions.statuses import is_completed, is_lost
from stageflow.operators.joins import lookup_join
from stageflow.operators.tickets import get_status_versions
from stageflow.schemas import SHEET, TEXT, build_schema
from stageflow.sources.literals import create_literal_table
from stageflow.sources.storage import materialize
from stageflow.sources.warehouse import read_table
from stageflow.workflow import COMPLETED, LOST_STATUSES

# Half a year of weekly exports.
HORIZON = 26
# Statuses are free text, so their cardinality is unbounded. Up to this many transitions are processed on the driver.
MAX_IN_MEMORY_TRANSITIONS = 10_000

OUTCOME_PROBABILITY_SCHEMA = build_schema(
    ticket_status=TEXT, p_completed=DoubleType(), p_lost=DoubleType()
)


def status_transitions(sheet_df: DataFrame) -> DataFrame:
    """Return each status's transition count (``moves``) and the probability (``chance``) of each ``next_status``.

    Probabilities sum to one per status. Terminal statuses and those with no observed outgoing transitions are
    absorbing states.
    """
    status = F.col("ticket_status")
    next_status = F.col("next_status")
    ticket_window = Window.partitionBy("ticket_id").orderBy("exported_at")
    keeps_status = is_completed(status) | is_lost(status) | next_status.isNull()
    return (
        get_status_versions(sheet_df)
        .withColumn("next_status", F.lead(status).over(ticket_window))
        .groupBy(
            status,
            F.when(keeps_status, status).otherwise(next_status).alias("next_status"),
        )
        .agg(F.count(next_status).alias("seen"))
        .withColumn("moves", F.sum("seen").over(Window.partitionBy(status)))
        .select(
            status,
            "moves",
            next_status,
            F.coalesce(F.try_divide("seen", "moves"), F.lit(1.0)).alias("chance"),
        )
    )


def compute_outcome_probabilities(
    transitions_df: DataFrame,
    steps: int,
    in_memory_up_to: int = MAX_IN_MEMORY_TRANSITIONS,
) -> DataFrame:
    """Compute the probabilities of being completed and of being lost after ``steps`` transitions from each status.

    Each iteration averages the outcome probabilities of a status's successors, weighted by transition probability.
    """
    edges = transitions_df.select("ticket_status", "next_status", "chance").take(
        in_memory_up_to + 1
    )
    if len(edges) <= in_memory_up_to:
        return create_literal_table(
            transitions_df.sparkSession,
            OUTCOME_PROBABILITY_SCHEMA,
            _propagate_in_memory(edges, steps),
        )
    status = F.col("ticket_status")
    outcome_cols = OUTCOME_PROBABILITY_SCHEMA.names[1:]
    initial_probs = [
        is_completed(status).cast("double"),
        is_lost(status).cast("double"),
    ]
    outcome_probs_df = (
        transitions_df.select(status, *initial_probs)
        .distinct()
        .toDF(*OUTCOME_PROBABILITY_SCHEMA.names)
    )
    weighted_means = [
        F.sum(F.col("chance") * F.col(name)).alias(name) for name in outcome_cols
    ]
    for _ in range(steps):
        successors_df = outcome_probs_df.withColumnRenamed(
            "ticket_status", "next_status"
        )
        joined_df = lookup_join(
            transitions_df, successors_df, "next_status", spread_by="ticket_status"
        )
        outcome_probs_df = materialize(joined_df.groupBy(status).agg(*weighted_means))
    return outcome_probs_df


def _propagate_in_memory(
    edges: list[tuple[str, str, float]], steps: int
) -> list[tuple[str, float, float]]:
    status_index = {
        status: idx for idx, status in enumerate(sorted({edge[0] for edge in edges}))
    }
    sources, targets = (
        np.array([status_index[edge[endpoint]] for edge in edges], dtype=int)
        for endpoint in (0, 1)
    )
    transition_probs = np.array([edge[2] for edge in edges]).reshape(-1, 1)
    outcome_probs = np.array(
        [(status == COMPLETED, status in LOST_STATUSES) for status in status_index],
        dtype=float,
    ).reshape(-1, 2)
    for _ in range(steps):
        weighted_probs, outcome_probs = transition_probs * outcome_probs[
            targets
        ], np.zeros_like(outcome_probs)
        np.add.at(outcome_probs, sources, weighted_probs)
    return [
        (status, *probs)
        for status, probs in zip(status_index, outcome_probs.tolist(), strict=True)
    ]


def status_completion_odds(
    spark: SparkSession, data_dir: str, steps: int = HORIZON
) -> DataFrame:
    """Return, for each status, the probabilities that a ticket is completed or lost after ``steps`` exports."""
    transitions_df = materialize(status_transitions(read_table(spark, data_dir, SHEET)))
    statuses_df = transitions_df.select("ticket_status", "moves").distinct()
    return statuses_df.join(
        compute_outcome_probabilities(transitions_df, steps), "ticket_status"
    )
