"""Edge-case texts and builders for small test tables. All text here is synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = """row score kept label held_out count stratum words piece length offset sequence_id digest payload page key
    terms rank outline host n_words predicted component_id good slack token_ids original signs first""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def prose(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "1234 ... 5,6",
    "It's the dog's day; they'RE here.\nIt's the dog's day; they'RE here.\n\n \n \n",
    "İstanbul ΟΔΟΣ ǅ é ß x y\x1cz\x85 日本語のテキスト 😀😀 \x00",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "a" * 20_001,
    "one two three " * 40 + "# * $ % & | < >",
    " ".join(prose(0, 30_000)),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from ``rows``, filling omitted columns with null and adding columns with colliding names."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, quality int, toxic int")


def split_words(text: str | None, lower: bool = True) -> list[bytes]:
    """Split text into words as bytes, so that only ASCII whitespace and lowercasing rules apply."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_tokenizer(name: str = "word_bpe_49k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(vocabulary(name))


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
