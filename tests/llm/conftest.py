import pytest

from staffspan.llm.frames import BROADCAST_ROWS_SETTING
from staffspan.operators.skew import ROWS_PER_LANE_SETTING

pytest.register_assert_rewrite("tests.llm.corpus")


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that simulates scale, with broadcast joins off and a low skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    session.conf.set(ROWS_PER_LANE_SETTING, "20")
    return session
