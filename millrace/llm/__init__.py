"""Operators that prepare a text corpus for training language models.

They share these conventions:

* Null text is treated as empty, texts are never truncated, and an empty input gives an empty result.
* An operator that annotates rows returns every input row once, including duplicates, with all of its columns. A
  column that the operator adds replaces an input column of the same name.
* Ids may be null or duplicated. When the smallest id is preferred, nulls sort last.
* Several operators read their input more than once, so it should be materialized or cheap and deterministic.
  Intermediate results are written to scratch tables under `spark.checkpoint.dir`, which survive executor loss.
"""
