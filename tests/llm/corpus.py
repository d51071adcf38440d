"""Small test corpora and naive reference helpers. All texts are synthetic."""

import os
import random
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from parcelval.llm import recipe
from parcelval.sources.tables import create_local_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñe".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "ÉCOLE Ärger İ ǅ",
    "a\u00a0b\u2003c 中文 😀\x00z",
]
# Names that the operators use for intermediate or output columns.
_CONFLICTING_COLUMNS = (
    "a b n at before bucket cell component copies count digest evidence feature fingerprint ids "
    "key line number prefix range row rule run salt score size slice start target vector words"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, words))


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def make_embeddings(spark, rows) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit(name) for name in _CONFLICTING_COLUMNS}
    return df.withColumns(extra_cols | {"dotted.map": create_map(lit("k"), lit(1))})


def split_ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def tokenizer_path(name: str = recipe.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = recipe.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(text: str | None) -> list[int]:
    return [
        *tokenizer().encode(text or "", add_special_tokens=False).ids,
        recipe.END_ID,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
