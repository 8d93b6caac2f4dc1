"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "  two  spaces,\n\nbreaks\nand\ttabs  ",
    "it's we've 'quoted' 12,345.6 x<|endoftext|> y  <|endoftext|>",
    "naïve café  über  große Жук. é\nÉ ×2 é",
    "数据 🙂🙃 \x00\x1f \U0001d4b3\r\nend",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate ``n_words`` space-separated random words from ``alphabet``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def find_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
