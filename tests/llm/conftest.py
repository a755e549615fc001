import re

import pytest

from tests.compare import get_physical_plan


@pytest.fixture
def native_only(spark, monkeypatch):
    """Fail if the plan of a checkpointed or collected DataFrame runs Python on the executors."""

    def with_plan_check(action):
        def check_and_run(df):
            assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))
            return action(df)

        return check_and_run

    dataframe_cls = type(spark.range(0))
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )
