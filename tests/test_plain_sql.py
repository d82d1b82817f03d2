"""Test that every query with an exact plain SQL equivalent returns the same rows as that SQL."""

import re

import pytest

from rankdrift import cli, plans
from rankdrift.operators import sizing
from rankdrift.plain_sql import get_plain_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [
    query for query in cli.discover_commands().values() if get_plain_sql(query)
]


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=name_of)
def test_query_matches_plain_sql(spark, mixed_dir, capsys, query):
    result_df = query(spark, mixed_dir)
    assert_matches_sql(result_df, get_plain_sql(query), mixed_dir)

    result_df.explain()
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


def test_ranks_and_totals_match_plain_sql_when_groups_are_split(
    spark, mixed_dir, configure
):
    configure({sizing.TASK_ROWS_CONF: 20})
    master_df = plans.master_table(spark, mixed_dir)
    assert_matches_sql(master_df, get_plain_sql(plans.master_table), mixed_dir)
