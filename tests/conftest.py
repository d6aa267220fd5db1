import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carrel-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("carrel-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.carrel.codeSecret", "trial-runs-only")
               .config("spark.carrel.passwordPepper", "trial-runs-only")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    # Tests run where no shared checkpoint folder is configured: use a scratch one.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    # Python workers may start outside the repository: give them the package.
    from carrel.session import ship_package
    ship_package(session, os.path.join(scratch, "package"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="carrel-run-")
