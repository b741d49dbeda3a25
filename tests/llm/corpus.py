"""Test data builders for the corpus tests. All words, addresses and chat turns in these tests are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.session import create_local_df

SYLLABLES = {
    "north": "ka tu ren sjo vik al de mor fjel".split(),
    "south": "la mi ció al de pe ro qui nta".split(),
    "east": "жа ли ко мир да ност пре".split(),
}


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def random_words(rng: Random, count: int, language: str = "north") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: Random, num_sentences: int, language: str = "north") -> str:
    """Generate random sentences that start with a capital letter and end with a full stop."""
    lengths = [rng.randint(4, 12) for _ in range(num_sentences)]
    return " ".join(
        " ".join(random_words(rng, length, language)).capitalize() + "."
        for length in lengths
    )


def connected_component_ids(adjacency_list: Sequence[Iterable[int]]) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    component_ids: dict[int, int] = {}
    for root in range(len(adjacency_list)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency_list[node])
    return [component_ids[node] for node in range(len(adjacency_list))]
