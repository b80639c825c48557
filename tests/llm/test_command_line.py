import os
import subprocess
import sys

from pyspark import cloudpickle

from starmart.llm import __main__ as command_line
from starmart.llm.similarity import SimilarityConfig
from starmart.llm.vocabularies import TextEncoder, vocabulary_path


def test_writes_query_result(spark, small_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["license_labels", small_folder, str(tmp_path / "result")])
    documents = spark.read.parquet(f"{small_folder}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "result")).count() == documents.count()


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (TextEncoder(vocabulary_path("byte_bpe_50k.tiktoken")), SimilarityConfig())
    )
    script = """if True:
        import pickle, sys, pyarrow
        sys.modules["starmart"] = None
        encoder, _ = pickle.load(sys.stdin.buffer)
        print(encoder.encode(pyarrow.array(["a a"])).to_pylist())"""
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        capture_output=True,
        cwd=tmp_path,
        timeout=120,
    )
    assert result.stdout.decode() == f"[[64, 257]]{os.linesep}", result.stderr.decode()
