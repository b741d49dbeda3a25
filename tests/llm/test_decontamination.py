"""Tests for detecting exact and parameterised copies of benchmark items. All questions are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger.llm import queries
from stayledger.llm.decontamination import Decontaminator
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_prose, table

BENCHMARK_SCHEMA = "item_id long, text string"


def make_question(names: str, amount: str = "3 kg") -> str:
    """Fill the word problem template with five space-separated names and an amount."""
    first, second, third, fourth, fifth = names.split()
    return (
        f"{first} buys {amount} of flour and gives half to {second}. Later that evening {third} bakes bread for "
        f"{fourth} with all the rest. How much does {fifth} use? "
    )


ORIGINAL_QUESTION = make_question("Mira Tom Mira Tom Mira", "12 kg")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "Wie groß ist die Straße?"),
    (3, "Compute 17 + 25 * 4 - 9 / 3 + 11 * 6 - 2"),
]
BENCHMARK_ITEMS += [
    (4, None),
    (5, ""),
    (6, "Why not?"),
    (None, "this item has no id at all"),
]

CLEAN_RESULT = (False, [], False)
EXPECTED_RESULTS = {
    f"Before. {ORIGINAL_QUESTION} After.": (True, [1], False),
    ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (True, [1], False),
    ORIGINAL_QUESTION.title(): (True, [1], False),
    " ".join(ORIGINAL_QUESTION.split()[4:18]): (True, [1], False),
    make_question("Élodie Raj Élodie Raj Élodie", "1,250.5 pounds"): (True, [1], True),
    make_question("Mira Tom Mira Tom Mira", "seven cups").lower(): (True, [1], True),
    make_question("Ann Bo Ann Bo Ann")
    + make_question("Cy Di Cy Di Cy"): (True, [1], True),
    make_question("Ann Bo Cy Di Ed"): CLEAN_RESULT,
    make_question("Ann Ann Ann Ann Ann"): CLEAN_RESULT,
    "WIE GROSS IST DIE STRASSE? compute 17+25*4-9/3+11*6-2": (True, [2, 3], False),
    "Table 1 2 3 4 5 6 7 8 9": CLEAN_RESULT,
    "Ann buys 5 kg of flour and gives half to a neighbour. Why not?": CLEAN_RESULT,
    "So this item has no id at all.": (True, [], False),
    random_prose(Random(1), 10_000) + ORIGINAL_QUESTION: (True, [1], False),
    "": CLEAN_RESULT,
    None: CLEAN_RESULT,
}


@pytest.mark.parametrize("huge", [False, True])
def test_detects_copies_and_consistent_variants(request, spark, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    result_df = Decontaminator().judge(
        make_documents_df(spark, EXPECTED_RESULTS),
        table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    )
    assert [
        row[1:] for row in sorted(collect_rows(result_df.drop("coverage")))
    ] == list(EXPECTED_RESULTS.values())


def test_questions_with_many_slots_require_full_template_match(spark):
    items = [(1, "Tom has 3 kg, Ann has 5 kg, Bob has 7 kg. How much in all?")]
    items += [(2, "Uma ran 2 km, Kai swam 4 km, Lee rode 6 km, Pia rowed 8 km.")]
    expected = {
        "Tom has 4 kg, Ann has 6 kg, Bob has 9 kg. How much in all?": ([1], 1, True),
        "Try this. Cy has two cups, Di has 1 cups, Ed has 8 cups. How much in all? Easy.": (
            [1],
            1,
            True,
        ),
        "Cy has 4 kg, Cy has 6 kg, Cy has 9 kg. How much in all?": ([], 0, False),
        "Bob has 9 kg. How much in all?": ([], 0, False),
        "Tom has 4 kg, Ann has 6 kg, Bob has 9 kg. So they went home.": ([], 0, False),
        "Tom lost 4 kg, Ann lost 6 kg, Bob has 9 kg. How much in all?": ([], 0, False),
        "Al ran 1 miles, Bo swam 3 miles, Cy rode 5 miles, Di rowed 7 miles.": (
            [2],
            1,
            True,
        ),
        "Al ran 1 miles, Bo swam 3 miles, Cy rode 5 miles, Di slept.": ([], 0, False),
    }
    result_df = Decontaminator().judge(
        make_documents_df(spark, expected), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert [row[2:] for row in sorted(collect_rows(result_df))] == list(
        expected.values()
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, "Clean."),
        (None, ORIGINAL_QUESTION),
        (None, "Clean."),
        (None, "Clean."),
    ]
    documents_df = table(spark, "doc_id long, text string", rows).withColumns(
        dict.fromkeys(["text_key", "row"], F.lit("x"))
    )
    clean_df = Decontaminator().remove(
        documents_df,
        table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS).withColumn("words", F.lit("x")),
    )
    assert_same_rows(
        collect_rows(clean_df), [(*row, "x", "x") for row in rows if row[1] == "Clean."]
    )


def test_handles_empty_tables(spark):
    assert not collect_rows(
        Decontaminator().judge(
            make_documents_df(spark, []),
            table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        )
    )
    result_df = Decontaminator().judge(
        make_documents_df(spark, [ORIGINAL_QUESTION]),
        table(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_rows(result_df) == [(0, False, [], 0, False)]


def test_contamination_query_matches_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        rows = collect_rows(queries.read_table(spark, sample_dir, table_name))
        return [
            (row_id, " ".join(["", *re.findall(r"\w+", text.upper()), ""]))
            for row_id, text, *_ in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = {
        doc_id: sorted(item_id for item_id, item in items if item in text)
        for doc_id, text in read_normalized_texts("documents")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                queries.benchmark_contamination(spark, sample_dir).select(
                    "doc_id", "item_ids"
                )
            )
        )
        == expected
    )
