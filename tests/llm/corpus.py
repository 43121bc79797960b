"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_folder

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es ing ly wh sh".split(),
    "south": "ción os as ar mi ga ñ ue ez ja ll rr do que í ó".split(),
    "east": "ка ло ми ну пре сто жи ва ть ый ра до".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "same text twice",
    "same text twice",
    "  leading and trailing  \n ",
    "it's we'll  I'M 'tis  don't",
    "naïve cafe\u0301 ΟΔΟΣ İstanbul ß 日本語のテキスト 👩‍👩‍👧 🙂",
    "no\u00a0break \u00a0 em\u2003space \u3000 next\u0085line \x1c\x1f \x00 nul \ufeff",
    "a<|endoftext|>b \n <|endoftext|>  <|startoftext|> <|endoftext",
    "1234567890 " * 3 + "!!!???..." * 5,
    "a" * 5_000,
    "word " * 6_000,
]


def generate_text(
    seed: int, n_words: int, language: str = "north", words_per_line: int = 10**9
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_documents_table(rows: Iterable[str | None | tuple]) -> pa.Table:
    """Build an Arrow table from texts (assigned IDs from 0) or `(doc_id, text[, lang[, source]])` tuples."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, record)) for record in records],
        DOCUMENTS_SCHEMA,
    )


def documents(
    spark: SparkSession,
    rows: Iterable[str | None | tuple],
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame from `build_documents_table`, adding the `clashing` columns to test name collisions."""
    return spark.createDataFrame(build_documents_table(rows)).withColumns(
        {name: lit("mine") for name in clashing}
    )


def write_documents(folder, rows: Iterable[str | None | tuple]) -> str:
    pq.write_table(build_documents_table(rows), f"{folder}/documents.parquet")
    return str(folder)


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets: dict[Hashable, set]) -> list[tuple]:
    """Return all key pairs whose sets have a Jaccard similarity of at least 0.8."""
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8
    ]
