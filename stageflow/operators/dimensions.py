"""Build the client, associate and team dimensions and the associate-to-team mapping.

Member names are stored exactly as entered, without trimming or case folding.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.operators.joins import lookup_join
from stageflow.operators.merge import null_safe_anti_join
from stageflow.operators.surrogate_keys import assign_surrogate_keys, get_max_id
from stageflow.schemas import PERSON_COLUMNS
from stageflow.sources.storage import materialize
from stageflow.workflow import UNASSIGNED

# There are far fewer new members than new facts, so fewer salt buckets suffice and keep the ids small.
MEMBER_SALT_BUCKETS = 256


def distinct_associates(tickets: DataFrame) -> DataFrame:
    """Return distinct associate names. Nulls become ``Unassigned``; placeholders with no ASCII letter are dropped.

    The distinct names are materialized first, or Spark would push filters and joins below the deduplication.
    """
    names = materialize(
        tickets.select(
            F.explode(F.array(*PERSON_COLUMNS)).alias("associate_name")
        ).distinct()
    )
    return (
        names.fillna(UNASSIGNED)
        .filter(F.col("associate_name").rlike("[A-Za-z]"))
        .distinct()
    )


def distinct_clients(tickets: DataFrame) -> DataFrame:
    """Return the distinct client names on tickets, including null."""
    return tickets.select(F.col("client").alias("client_name")).distinct()


def roster_teams(roster: DataFrame) -> DataFrame:
    """Return each team with the lead from its first roster line."""
    teams = roster.filter(F.col("team_name").isNotNull()).groupBy("team_name")
    return teams.agg(F.min_by("team_lead", "line_no").alias("team_lead"))


def first_assignments(roster: DataFrame) -> DataFrame:
    """Return the team on each associate's first roster line, even if it is null."""
    by_associate = roster.filter(F.col("associate_name").isNotNull()).groupBy(
        "associate_name"
    )
    return by_associate.agg(F.min_by("team_name", "line_no").alias("team_name"))


def last_assignments(roster: DataFrame) -> DataFrame:
    """Return each associate's last non-null team in the roster."""
    by_associate = roster.dropna(subset=["associate_name", "team_name"]).groupBy(
        "associate_name"
    )
    return by_associate.agg(F.max_by("team_name", "line_no").alias("team_name"))


def team_members(associates: DataFrame, team_map: DataFrame) -> DataFrame:
    """Return the known associates who have a team, along with the team name."""
    return associates.join(
        team_map.filter(F.col("team_name").isNotNull()), "associate_name"
    )


def deduplicate_by_name(
    dimension: DataFrame, name_column: str, id_column: str
) -> DataFrame:
    """Keep the member with the lowest id for each name, so lookup joins never fan out."""
    value_columns = [column for column in dimension.columns if column != name_column]
    return dimension.groupBy(name_column).agg(
        *[F.min_by(column, id_column).alias(column) for column in value_columns]
    )


def associates_with_teams(
    associates: DataFrame, team_map: DataFrame, teams: DataFrame
) -> DataFrame:
    """Add the team id, name and lead to each associate. All three are null if the team is not in ``teams``."""
    assignments = team_map.join(
        deduplicate_by_name(teams, "team_name", "team_id"), "team_name"
    )
    return associates.join(assignments, "associate_name", "left")


def build_new_members(
    existing: DataFrame,
    incoming: DataFrame,
    name_column: str,
    id_column: str,
    *referencing_tables: DataFrame
) -> DataFrame:
    """Return the ``incoming`` members that are missing from a dimension, with new surrogate keys.

    New keys also exceed those used in ``referencing_tables``, so orphaned rows never match a new member.
    """
    new_members = materialize(null_safe_anti_join(incoming, existing, [name_column]))
    max_id = get_max_id(id_column, existing, *referencing_tables)
    return assign_surrogate_keys(
        new_members, id_column, [name_column], max_id, MEMBER_SALT_BUCKETS
    )


def with_client_name(facts: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``client_name`` to facts; null for a null or unknown id."""
    return lookup_join(facts, clients, "client_id", spread_by="fact_id")


def roster_outcomes(
    roster: DataFrame, associates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each roster line's outcome, whether its team is new, and that team's effective lead."""
    first_lines = (
        roster.join(associates, "associate_name", "left_semi")
        .groupBy("associate_name")
        .agg(F.min("line_no").alias("first_line"))
    )
    is_new = F.col("team_id").isNull()
    leads = (
        roster_teams(roster)
        .withColumnRenamed("team_lead", "proposed_lead")
        .join(deduplicate_by_name(teams, "team_name", "team_id"), "team_name", "left")
        .select(
            "team_name",
            is_new.alias("new_team"),
            F.when(is_new, F.col("proposed_lead"))
            .otherwise(F.col("team_lead"))
            .alias("team_lead"),
        )
    )
    outcome = (
        F.when(F.col("first_line").isNull(), "unknown_associate")
        .when(F.col("line_no") > F.col("first_line"), "ignored")
        .when(F.col("team_name").isNull(), "no_team")
        .otherwise("assigned")
    )
    lines = lookup_join(
        roster.drop("team_lead"), first_lines, "associate_name", spread_by="line_no"
    )
    return (
        lookup_join(lines, leads, "team_name", spread_by="line_no", keys_from=roster)
        .select(
            "line_no",
            "associate_name",
            "team_name",
            outcome.alias("outcome"),
            "new_team",
            "team_lead",
        )
        .fillna(False, ["new_team"])
    )
