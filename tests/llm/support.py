"""Small synthetic corpora and pure-Python reference implementations of the text conventions."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

# Synthetic texts covering edge cases other than extreme length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "!!! ... 123",
    "Tabs\tand\r\nbreaks  twice   thrice \n",
    "no\u00a0break\u2003spaces \u00a0 é è ß İ ÄÖÜ",
    "漢字 かな 😀👍🏽 e\u0301 \x00 nul",
    "it's we'll I'm  's ! ? <|endoftext|> a<|endoftext|>b",
    "same line\nsame line\n \n \nsame line\r\nsame line",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int, alphabet: str = "aeioulmnrst") -> str:
    """Generate sentences of random words, up to three sentences per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
        separator = ".\n" if position % 36 == 0 else ". " if position % 12 == 0 else " "
        parts.append((word.capitalize() if position % 12 == 1 else word) + separator)
    return "".join(parts).rstrip(". \n") + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts`` with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def by_id(rows: DataFrame) -> dict[int, Row]:
    collected = rows.collect()
    rows_by_id = {row.doc_id: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id
