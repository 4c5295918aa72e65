"""Operators run on workers that have no copy of the library."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from moodtick.llm import byte_bpe, packing, phrase_mining, simhash, token_alignment, token_files

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def found(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("moodtick") is not None))

assert spark.range(1).mapInPandas(found, "id long").first()[0] == 0, "workers can import the library"
rows = spark.createDataFrame([(i, "one two three four five " * i, "en") for i in range(6)], "doc_id long, text string, lang string")
assert byte_bpe.encode(rows).count() == simhash.near_duplicates(rows).count() == token_alignment.align(rows).count() == 6
assert packing.pack(packing.token_pieces(rows)).count() == 6
token_files.write(rows, sys.argv[2] + "/tokens")
assert phrase_mining.collocations(rows, least=3).count() > 0 and token_files.read(spark, sys.argv[2] + "/tokens").count() == 6
print("all ran")
"""


def test_workers_need_no_copy_of_the_library(tmp_path):
    root = Path(__file__).parents[2]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(root), str(tmp_path / "shared")], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.stdout.strip().endswith("all ran"), done.stderr[-3000:]
