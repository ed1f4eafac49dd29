"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pitchside.llm.tokens import default_tokenizer_file

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """row document hash node bucket kept size draw rate shard copy fingerprint lines host verdict digest cohort
    x score toxic component_id content payload col _block _salt a.b""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "naïve Ünïcode İstanbul\xa0glued\u2003words 😀 \x85 日本語。次の文 \x1c \x00 end",
    "it's  spaced   out \n\n and <|endoftext|>  <|endoftext|> marked\r\n ",
    "x" * 5_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed: int, n_words: int, line_words: int = 40) -> str:
    """Generate sentences of synthetic words, with a newline after every `line_words` words."""
    rng = random.Random(seed)
    words = []
    starts_sentence = True
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.1 or position % line_words == 0
        words.append(
            word + "." * starts_sentence + ("\n" if position % line_words == 0 else " ")
        )
    return "".join(words).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from a possibly empty list of rows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).repartition(3)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples, optionally extended with language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def encode_with_library_tokenizer(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()
