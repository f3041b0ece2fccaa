"""Tests that skew joins are used when one join key holds a third of the rows and neither side can be broadcast."""

import pytest

from tests.compare import assert_scalable_plan, get_physical_plan
from tests.sessions import SCALED_DOWN_CONF, new_session_with_conf
from tillhouse.llm.chat import format_chats
from tillhouse.llm.mixing import mix_sources, weights_in_turn
from tillhouse.llm.near_dedup import mark_near_duplicates
from tillhouse.sources.workspace import ScratchSpace

OPERATORS = {
    "source": lambda df: mix_sources(df, weights_in_turn([1]), shard_words=100),
    "conversation": format_chats,
    "text": mark_near_duplicates,
}


@pytest.fixture(autouse=True)
def scalable_steps(spark, monkeypatch) -> None:
    """Also check the plans of intermediate tables, since materialising them hides them from the final plan."""

    def check_plan(df):
        assert_scalable_plan(df)
        return df

    df_class = type(spark.range(0))
    write = ScratchSpace.table
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        ScratchSpace,
        "table",
        lambda scratch, df, *path: write(scratch, check_plan(df), *path),
    )
    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(check_plan(df)))


@pytest.mark.parametrize("key", OPERATORS)
def test_hot_key_triggers_skew_join(spark, key):
    session = new_session_with_conf(
        spark, SCALED_DOWN_CONF | {"spark.sql.shuffle.partitions": "12"}
    )
    skewed_df = session.range(9_000).selectExpr(
        "id AS doc_id",
        "id AS turn",
        "if(id % 3 = 0, 0, id) AS conv_id",
        "md5(string(id)) AS role",
    )
    result = OPERATORS[key](
        skewed_df.selectExpr(
            "*", "string(conv_id) AS source", "string(conv_id) AS text"
        )
    )
    result.toArrow()
    assert "Join(skew=true)" in get_physical_plan(result)
