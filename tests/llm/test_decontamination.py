"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re

import pytest

from shopgrade.llm.decontamination import build_contamination_report, drop_contaminated
from shopgrade.llm.runs import run_contamination_check
from shopgrade.llm.runtime import store
from tests.helpers import make_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

ITEM_COLUMNS = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then meets {} on the bridge, so how far from home is {} if {} walks back "
    "{} {} along the same road?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "km", "Ana", "Tom", "he", 5, "km"
)
GERMAN_TEXT = "Die große Straße führt über den Fluß bis zu einer weißen Mühle am Rand der alten Stadt"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, GERMAN_TEXT),
    (3, "What is 17 times 23?"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (5, "the"),
]

# Case name -> (text, expected item IDs, whether any match is reparameterised).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "capitals": (f"{GERMAN_TEXT.upper()} {ORIGINAL_QUESTION.lower()}", [1, 2], False),
    "other layout": (
        ORIGINAL_QUESTION.replace(" ", "*** \n").replace("k", "ｋ"),
        [1],
        False,
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Eva", "3.5", "miles", "Li", "Eva", "she", "1,200", "miles"
        ),
        [1],
        True,
    ),
    "longer values": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "twenty-one", "m", "Jo", "Mary Ann", "she", "two", "m"
        ),
        [1],
        True,
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Eva", 3, "miles", "Eva", "Li", "she", 3, "kg"),
        [],
        False,
    ),
    "a long part": (" ".join(ORIGINAL_QUESTION.split()[4:19]), [1], False),
    "a short part": (" ".join(ORIGINAL_QUESTION.split()[4:13]), [], False),
    "a short item": ("what is 17 times 23", [3], False),
    "a short item with other numbers": ("What is 18 times 24?", [3], True),
    "only numbers": (BENCHMARK_ITEMS[3][1], [4], False),
    "other numbers alone": (" ".join(map(str, range(50, 80))), [], False),
    "clean": ("the market", [], False),
}


@pytest.fixture(scope="module")
def report(spark):
    texts = [
        f"{random_text(name, 50)} {text} {random_text(text, 50)}"
        for name, (text, *_) in CASES.items()
    ]
    report_df = build_contamination_report(
        make_corpus_df(spark, make_documents(texts)),
        make_df(spark, ITEM_COLUMNS, BENCHMARK_ITEMS),
    )
    return dict(zip(CASES, collect_rows(report_df.orderBy("doc_id")), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_flags_only_expected_items(report, case):
    row, (_, item_ids, reparameterised) = report[case], CASES[case]
    assert (row["contaminated"], row["item_ids"], row["reparameterised"]) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_items_with_many_slots_match_on_full_template(spark):
    distance_template = "{0} ran {1} km on Monday, {2} km on Tuesday and {3} km on Friday. How far did {0} run?"
    weight_template = "{} has {} kg, {} {} kg, {} {} kg and {} {} kg, {} {} kg together"
    mean_template = "find the mean of {}"
    short_template = "How many apples are in {} baskets?"

    def format_numbers(start, count=20):
        return ", ".join(map(str, range(start, start + count)))

    items = [
        distance_template.format("Tom", 5, 7, 9),
        weight_template.format("Tom", 1, "Ana", 2, "Li", 3, "Jo", 4, "Max", 5),
        mean_template.format(format_numbers(1)),
        short_template.format(12),
    ]
    cases = [
        (distance_template.format("Eva", 3, 4, 6), [0], 1),
        (distance_template.format("Eva", 3, 4, 6).partition(".")[0], [0], 0.75),
        (
            weight_template.format("Eva", 9, "Bo", 8, "Al", 7, "Ida", 6, "Kim", 11),
            [1],
            1,
        ),
        (mean_template.format(format_numbers(50)), [2], 1),
        (short_template.format(7), [3], 1),
        (mean_template.format(", ".join(["7"] * 20)), [], 0),
        (
            f"{mean_template.format(format_numbers(50, 4))} {'or ' * 20} {format_numbers(50)}",
            [],
            0,
        ),
        (f"a table of {format_numbers(50)}", [], 0),
    ]
    benchmark_df = make_df(spark, ITEM_COLUMNS, list(enumerate(items)))
    documents_df = make_corpus_df(
        spark, make_documents([f"it says {text} so far" for text, *_ in cases])
    )
    actual = collect_sorted_tuples(
        build_contamination_report(documents_df, benchmark_df),
        "doc_id",
        "item_ids",
        "coverage",
    )
    assert actual == [
        (doc_id, item_ids, coverage)
        for doc_id, (_, item_ids, coverage) in enumerate(cases)
    ]
    null_id_df = make_df(
        spark, "doc_id bigint, text string", [(None, text) for text, *_ in cases]
    )
    clean_texts = {
        row["text"] for row in collect_rows(drop_contaminated(null_id_df, benchmark_df))
    }
    assert clean_texts == {text for text, item_ids, _ in cases if not item_ids}


def get_flagged_item_ids(spark, items, texts):
    report_df = build_contamination_report(
        make_corpus_df(spark, make_documents(texts)),
        make_df(spark, ITEM_COLUMNS, list(enumerate(items))),
    )
    return [
        item_ids
        for _, item_ids in collect_sorted_tuples(report_df, "doc_id", "item_ids")
    ]


def test_short_items_match_only_when_standalone(spark):
    items = [
        "Who wrote Hamlet?",
        "Convert 9 km to miles.",
        "Photosynthesis",
        "How many apples are in 12 baskets?",
    ]
    cases = {
        "Who wrote Hamlet?": [0],
        "a quiz\nwho wrote hamlet\nand more": [0],
        "the man who wrote Hamlet died": [],
        "First task: Convert 2.5 km to miles. Then rest.": [1],
        'She asked "photosynthesis?" and left': [2],
        "plants live by Photosynthesis.": [],
        "Too many apples are in 3 baskets.": [],
        "How many apples are in 3 baskets?": [3],
    }
    assert get_flagged_item_ids(spark, items, list(cases)) == list(cases.values())


def test_instruction_shared_by_many_items_is_not_flagged(spark, monkeypatch):
    def store_and_count(df, *args):
        row_counts.append((stored_df := store(df, *args)).count())
        return stored_df

    instruction = random_text("instruction", 16)
    prefix = random_text("other", 20)
    row_counts = []
    monkeypatch.setattr("shopgrade.llm.decontamination.store", store_and_count)
    items = [f"{instruction} {random_text(i, 10)}" for i in range(200)]
    items += [f"{prefix} what is {i} plus {i + 500}" for i in range(200)] + [prefix]
    cases = {
        f"{random_text(-i, 20)} {instruction} {random_text(i + 0.5, 20)}": []
        for i in range(500, 700)
    }
    cases |= {
        items[7]: [7],
        random_text(8, 10): [8],
        f"{prefix} what is 1 plus 2": [200, 400],
        prefix: [400],
        prefix[9:]: [],
    }
    assert get_flagged_item_ids(spark, items, list(cases)) == list(cases.values())
    assert max(row_counts) < 50 * len(items)


def test_random_reparameterised_copies_agree_with_reference_matcher(spark):
    rng = random.Random(4)
    slot_values = {"#": ["3", "12", "7.5", "40"], "@": ["Tom", "Ana", "Li", "Jo"]}

    def fill_template(template):
        return [rng.choice(slot_values.get(word, [word])) for word in template]

    def is_copy(words, item):
        covered = {
            i + k
            for i in range(len(item) - 7)
            if words[i : i + 8] == item[i : i + 8]
            for k in range(8)
        }
        if len(covered) >= min(13, 0.7 * len(item)):
            return True
        pairs = set(zip(item, words, strict=False))
        slot_pairs = {
            pair
            for pair in pairs
            if any(set(pair) <= set(choices) for choices in slot_values.values())
        }
        one_to_one = min(
            len({old for old, _ in slot_pairs}), len({new for _, new in slot_pairs})
        )
        return (
            all(old == new for old, new in pairs - slot_pairs)
            and one_to_one / len(slot_pairs) >= 0.8
        )

    def random_template():
        phrases = [
            f"{random_text(rng.random(), 3, 'uvwxy')} {rng.choice('#@')}"
            for _ in range(rng.randint(2, 7))
        ]
        return " ".join(phrases).split()

    templates = [random_template() for _ in range(25)]
    items = list(map(fill_template, templates))
    copies = [fill_template(rng.choice(templates)) for _ in range(200)]
    expected = [
        [item_id for item_id, item in enumerate(items) if is_copy(words, item)]
        for words in copies
    ]
    texts = [
        f"{random_text(i, 9)} {' '.join(words)} zzz" for i, words in enumerate(copies)
    ]
    assert get_flagged_item_ids(spark, list(map(" ".join, items)), texts) == expected
    assert 40 < expected.count([]) < 160


def test_handles_edge_case_documents_and_items(spark, odd):
    tail = " ".join(EDGE_CASE_ROWS[5]["text"].split()[-20:])
    items = [
        (1, tail),
        (1, tail),
        (None, random_text(9, 40)),
        (2, random_text(10, 30)),
        (3, None),
        (4, ""),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, "key bigint, text string", items)
    ).drop("item_id")
    benchmark_df = benchmark_df.withColumnRenamed("key", "item_id")
    report_df = build_contamination_report(odd, benchmark_df)
    assert report_df.count() == len(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        report_df.filter("contaminated"), "doc_id", "item_ids"
    ) == [(None, [2]), (6, [1]), (9, []), (9, [])]
    clean_df = drop_contaminated(odd, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd.columns,
        len(EDGE_CASE_ROWS) - 4,
    )


def test_empty_tables_match_nothing(spark, empty):
    assert build_contamination_report(
        empty, make_df(spark, ITEM_COLUMNS, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_corpus_df(spark, make_documents([ORIGINAL_QUESTION, None])),
            make_df(spark, ITEM_COLUMNS, []),
        ).count()
        == 2
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(row):
        return " ".join(
            ["", *re.findall(r"[^\W_]+", (row["text"] or "").casefold()), ""]
        )

    items = list(map(normalize_text, read_table_rows(data_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(data_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_tuples(
            run_contamination_check(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
