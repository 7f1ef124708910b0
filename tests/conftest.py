import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termtrends-test-"))
    yield session


# The 32 stop words used by every hand-built fixture.
FIXTURE_STOP_WORDS = ("an and are as at be by de der des die en et for from in is it la le of on or que "
                      "that the this to un und was with").split()


@pytest.fixture(scope="session")
def stop(spark):
    return spark.createDataFrame([(w,) for w in FIXTURE_STOP_WORDS], "term string")


POST_SCHEMA = "post_id long, text string, created_at string, platform string, popularity long"

# Invented posts with hand-derived answers for the analyses.
FIXTURE_POSTS = [
    (1, "sopa sopa sopa obama obama veto", "Wed Jan 18 10:00:00 +0000 2012", "Twitter", 100),
    (2, "The sopa, obama. veto web", "Thu Jan 19 11:00:00 +0000 2012", "Twitter", 7),
    (3, "veto veto veto obama obama sopa", "Sat Mar 01 09:30:00 +0000 2014", "Twitter", 0),
    (4, "SOPA Obama veto selfie", "Sat Mar 01 09:31:00 +0000 2014", "Twitter", 1),
    (5, "obama veto sopa sopa blackout", "1326880800", "Reddit", 100),
    (6, "sopa obama senate", "1359529600", "Reddit", 99),
    (7, "[deleted]", "1393666200", "Reddit", 250),
    (8, "obama obama veto", "1393662012", "Reddit", 120),
]


@pytest.fixture(scope="session")
def fixture_posts(spark):
    return spark.createDataFrame(FIXTURE_POSTS, POST_SCHEMA)
