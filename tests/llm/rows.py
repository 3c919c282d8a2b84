"""Small made-up documents that the tests of this folder share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and river stone light Garden über café naïve 漢字 walk, under. (over) tree; 42 3.5 x-ray don't a".split()

#: Column names that the operators also use for columns of their own.
CLASHING = "doc_id long, text string, source string, kept boolean, block int, size long, ids string, part string"


def prose(seed: int, words: int = 80) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, very long and unusually spaced texts."""
    long = prose(1, 30_000)
    return [None, "", " ", "\n\t ", "one", "one two three four", prose(2), prose(2), prose(2).upper(), prose(3),
            " leading and  double  spaces ", "tab\tand\nnew line \n end ", "non breaking   wide", "a" * 5000, long, long,
            "<|endoftext|> is ordinary text", "emoji 🙂🙂 and \x1c control"]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with clashing column names and nulls in the columns that may have them."""
    rows = [(k, text, None if k % 5 == 4 else f"s{k % 3}", None, k, None, "x", "y") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING)
