"""Synthetic test documents and helpers for checking results."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from moodtide.llm.queries import WORD_TOKENIZER
from moodtide.llm.token_ids import resolve_tokenizer_path
from moodtide.support.frames import materialize_to_parquet

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row salt kept score length content doc row_key passes sieve_word set_id matches pieces label a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from random syllables. Different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ne", "ru", "sta", "vé"], k=4))
        for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "word"),
    (-5, generate_text(1, 60)),
    (6, generate_text(2, 60)),
    (6, generate_text(2, 60)),
    (6, generate_text(3, 60)),
    (None, generate_text(2, 60)),
    (None, generate_text(4, 60)),
    (None, None),
    (
        7,
        "Ünï cödé\xa0ΣΑΣ İ ﬁ 😀 é \x00 \x1c \x85 中文 ▁mark <|endoftext|>. <|ENDOFTEXT|> <s> it's 3.14, a.'s",
    ),
    (2**62, f"{generate_text(5, 30_000)}\nThe End."),
    (8, "x" * 20_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Materialise ``(doc_id, text)`` rows as a multi-file Parquet table, adding columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return materialize_to_parquet(
        df.repartition(3).select(
            "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: Iterable[str | None], end_id: int, tokenizer_name: str = WORD_TOKENIZER
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
