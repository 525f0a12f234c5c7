"""A plain local session, made as the README shows, can store what jobs need."""

import subprocess
import sys

import support

SCRIPT = """
import sys
from cardledger.plans import intake
from cardledger.session import build_session, checkpoint_root
spark = build_session("local[2]")
assert intake.issue_cards(spark, sys.argv[1]).count() > 0
assert checkpoint_root(spark) == checkpoint_root(spark)
"""


def test_a_session_without_a_checkpoint_folder_issues_cards():
    done = subprocess.run([sys.executable, "-c", SCRIPT, support.data_dir("sf0.001")], capture_output=True, text=True, timeout=300,
                          cwd=support.os.path.dirname(support.os.path.dirname(support.__file__)))
    assert done.returncode == 0, done.stderr[-2000:]
