"""Test that task reassignment balances each team's workload with the fewest moves."""

from collections import Counter
from itertools import combinations

from stageflow.reports import sql
from stageflow.reports.workload import rebalance_open_tasks
from tests.support.tables import assert_matches_sql, load_into_duckdb, write_tables


def brute_force_min_moves(loads: list[int]) -> int:
    """Return the minimum move count over all combinations of members who get one extra task."""
    base_load, remainder = divmod(sum(loads), len(loads))
    return min(
        sum(
            max(load - base_load - (member in extra_task_members), 0)
            for member, load in enumerate(loads)
        )
        for extra_task_members in combinations(range(len(loads)), remainder)
    )


def assert_balanced_with_fewest_moves(spark, source_dir: str) -> None:
    connection = load_into_duckdb(source_dir)
    assignments_df = rebalance_open_tasks(spark, source_dir)
    current_assignments_sql = f"""SELECT fact_id, team_name, associate_id AS from_associate_id
               FROM ({sql.OPEN_TASKS}) JOIN ({sql.TEAM_MEMBERS}) USING (associate_id)"""
    assert_matches_sql(
        assignments_df.select(assignments_df.columns[:3]),
        connection,
        current_assignments_sql,
    )
    rows = assignments_df.collect()
    teams = connection.execute(
        f"SELECT team_name, list(associate_id) FROM ({sql.TEAM_MEMBERS}) GROUP BY ALL"
    )
    for team, members in teams.fetchall():
        tasks = [row for row in rows if row.team_name == team]
        loads_before, loads_after = Counter(
            row.from_associate_id for row in tasks
        ), Counter(row.to_associate_id for row in tasks)
        move_count = sum(row.from_associate_id != row.to_associate_id for row in tasks)
        assert set(loads_after) <= set(members)
        assert (
            max(loads_after[member] for member in members)
            - min(loads_after[member] for member in members)
            <= 1
        )
        assert move_count == brute_force_min_moves(
            [loads_before[member] for member in members]
        )
        assert all(row.team_moves == move_count for row in tasks)


def test_rebalances_edge_case_and_empty_datasets(
    spark, awkward_dir, empty_dir, unhelpful_session
):
    assert_balanced_with_fewest_moves(spark, awkward_dir)
    assert_balanced_with_fewest_moves(spark, empty_dir)


def test_rebalances_teams_with_overloaded_idle_and_balanced_members(spark, tmp_path):
    loads_by_team = {
        "hot": [5_000, 900, 3, 0, 0, 0, 1],
        "two givers": [700, 650, 0],
        "even": [4, 5, 4],
        "few": [2, 0, 0, 0],
        "solo": [9],
    }
    members = list(
        enumerate(
            (team, load) for team, loads in loads_by_team.items() for load in loads
        )
    )
    assignee_ids = [member for member, (_, load) in members for _ in range(load)]
    source_dir = write_tables(
        tmp_path,
        dim_catalog_associates=[
            {"associate_id": member, "associate_name": f"P{member}"}
            for member, _ in members
        ],
        team_roster=[
            {"line_no": member, "associate_name": f"P{member}", "team_name": team}
            for member, (team, _) in members
        ],
        fact_catalog_activity=[
            {"fact_id": fact_id, "associate_id": assignee_id, "ticstatus_id": 1}
            for fact_id, assignee_id in enumerate(assignee_ids)
        ],
    )
    assert_balanced_with_fewest_moves(spark, source_dir)
