"""A local session without ``spark.checkpoint.dir`` gets a checkpoint folder of its own.

The shared test session always has the setting, so this runs a separate
Python process whose Spark configuration folder is empty.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from halfstar.session import checkpoint_root, cut_lineage
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
assert not spark.conf.get("spark.checkpoint.dir", None)
first, second = checkpoint_root(spark), checkpoint_root(spark)
assert first == second, (first, second)
assert cut_lineage(spark.range(5)).count() == 5
print("OK", first)
"""


def test_checkpoint_folder_when_unset():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tempfile.mkdtemp(prefix="halfstar-empty-conf-")
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir,
               PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().startswith("OK ")
