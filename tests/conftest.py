import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tweetscope-tests-")
    os.environ.setdefault("PYTHONPATH", str(ROOT))
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tweetscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
    session.conf.set("spark.tweetscope.outputDir", scratch + "/out")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tweetscope-case-")


TWEET_DDL = (
    "utc_time bigint, country_name string, country_code string, place_type string, place_name string, "
    "language string, username string, user_screen_name string, timezone_offset int, number_of_friends int, "
    "tweet_text string, latitude double, longitude double"
)


def tweet(text="", place="P", code="US", ptype="city", country="United States", user="u", utc=0,
          offset=0, lat=0.0, lon=0.0, language="en"):
    """One made-up message row for a test."""
    return (utc, country, code, ptype, place, language, user, "screen", offset, 1, text, lat, lon)


@pytest.fixture()
def make_tweets(spark):
    def make(rows):
        return spark.createDataFrame(rows, TWEET_DDL)

    return make
