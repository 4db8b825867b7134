"""Test data builders and reference implementations shared by the corpus tests."""

import random
from itertools import combinations

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from branchcast.llm.batches import resolve_tokenizer_path
from branchcast.llm.queries import BYTE_BPE_FILE
from branchcast.schemas import create_small_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """band blob chunk component_id count digest fingerprint group hits hub ids length lot n
n_shingles n_tokens node offset other place point pool rank score set spans start stays tile
versions""".split()


def table(spark, rows, schema_ddl):
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents(spark, rows):
    """Build a DataFrame of (doc_id, text) pairs, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def random_texts(fragments, count, max_fragments, seed=0):
    """Generate ``count`` texts, each made of up to ``max_fragments`` randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def byte_bpe_path():
    return resolve_tokenizer_path(BYTE_BPE_FILE)


def sample_texts(spark, sample_dir):
    return dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
