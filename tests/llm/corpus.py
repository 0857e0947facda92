"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\n",
    "word",
    "  two  spaces   and\ttabs \n\n at the end  ",
    "Straße ΟΔΟΣ İstanbul é ́x naïve    gap\x85 \x1c here",
    "日本語のテキスト。 한국어 🙂🙂 \U0010ffff � nul\x00byte",
    "<|endoftext|> a<|startoftext|>b  <|endoftext|> <s></s><unk> ▁mark▁▁ <0x41>",
    "it's  they'RE 12345 3.14!!! ;\r\n});\r\n",
    " " * 70 + "x" + " " * 37,
    "a" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    syllables = (
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "es",
        "or",
        "ing",
        "tion",
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def to_arrow_table(texts: Sequence[str | None]) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(texts))


def write_corpus(folder: Path, texts: Sequence[str | None]) -> str:
    pq.write_table(to_arrow_table(texts), folder / "documents.parquet")
    return str(folder)


def count_text_shuffles(df: DataFrame) -> int:
    """Count the exchanges that shuffle the text (second) column in a plan built on `make_documents_df`."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput .*\b(?:text|_carried_1)#", plan.getvalue())
    )


def load_sample_texts() -> list[str]:
    return pq.read_table(f"{get_data_folder('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
