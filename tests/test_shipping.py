"""Worker-side functions reach executors that cannot import the package."""

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_ranking_runs_where_workers_lack_the_package(tmp_path, sf0001):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.checkpoint.dir", {str(tmp_path / "ck")!r}).getOrCreate())
        from cinerank.plans import jobs
        print("ROWS", jobs.recommend_unseen(spark, {sf0001!r}).count(),
              jobs.als_user_solve(spark, {sf0001!r}).count())
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert "ROWS" in out.stdout, out.stderr[-3000:]
