"""The package reaches Python workers although its own folder can't be written to."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import shelfwise

PROGRAM = """
from shelfwise.session import build_session
from shelfwise.llm import language
spark = build_session("local[1]")
docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
print("kept", language.drop_unidentified(docs).count())
"""


def test_an_operator_runs_from_a_read_only_folder(tmp_path):
    copy = tmp_path / "installed" / "shelfwise"
    shutil.copytree(Path(shelfwise.__file__).parent, copy, ignore=shutil.ignore_patterns("__pycache__"))
    folders = [copy, *(p for p in copy.rglob("*") if p.is_dir())]
    for folder in folders:
        folder.chmod(0o555)
    try:
        run = subprocess.run([sys.executable, "-c", PROGRAM], cwd=tmp_path, capture_output=True, text=True, timeout=300,
                             env=os.environ | {"PYTHONPATH": str(copy.parent), "PYTHONDONTWRITEBYTECODE": "1"})
        assert "kept 1" in run.stdout, run.stderr[-2000:]
        assert not list(copy.rglob("__pycache__"))
    finally:
        for folder in folders:
            folder.chmod(0o755)
