import os
import subprocess
import sys

import churnlens

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from churnlens.session import build_session
spark = build_session(master="local[1]")
name = F.udf(lambda _: __import__("churnlens.functions").__name__)
print("found", spark.range(1).select(name("id")).first()[0])
"""


def test_workers_find_the_package_from_any_folder(tmp_path):
    source = os.path.dirname(os.path.dirname(churnlens.__file__))
    clean = {k: v for k, v in os.environ.items()
             if k != "PYTHONPATH" and not k.startswith(("PYSPARK_", "SPARK_"))}
    run = subprocess.run([sys.executable, "-c", SCRIPT, source], cwd=tmp_path, env=clean,
                         capture_output=True, text=True, timeout=120)
    assert "found churnlens" in run.stdout, run.stderr[-2000:]
